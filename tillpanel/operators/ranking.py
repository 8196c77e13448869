"""Top-k, best-and-worst and reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``order`` must end in a unique tie-break.  The limit plans as a partial
    top-k in every task followed by a merge of at most k rows per task, so
    nothing but k rows per task is shuffled; the rank is then numbered over
    those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their rank.

    Plans as a group limit before and after the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def best_and_worst(df: DataFrame, value: str, keys: Sequence[str], k: int) -> DataFrame:
    """``side`` 'top' for the k largest ``value`` and 'bottom' for the k smallest.

    Ties go to the lower key on both sides.
    """
    tie = [F.col(c).asc() for c in keys]
    top = top_k(df, [F.col(value).desc(), *tie], k).withColumn("side", F.lit("top"))
    bottom = top_k(df, [F.col(value).asc(), *tie], k).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom)


HASH_BUCKETS_BITS = 16


def sample_rows(df: DataFrame, keys: Sequence[str], n: int = 5000, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` distinct rows: those with the smallest seeded hash of their key.

    The choice depends only on the key values and the seed, not on how the
    data is split or ordered.  Rows are counted per hash bucket; buckets below
    the one where the count reaches ``n`` are taken whole, and only that one is
    ranked, so no task sorts more than one bucket's rows, whatever ``n`` is.
    The cut is found inside Spark, by a subquery over the 65,536 counts.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    tagged = df.withColumns({"_h": h, "_b": F.shiftrightunsigned(h, 64 - HASH_BUCKETS_BITS)})
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    reached = counts.where((F.col("_before") < n) & (F.col("_before") + F.col("_n") >= n))
    cut = reached.agg(F.max(F.struct("_b", "_before"))).scalar()
    below = tagged.where(F.col("_b") < F.coalesce(cut["_b"], F.lit(1 << HASH_BUCKETS_BITS)))
    order = Window.partitionBy("_b").orderBy("_h", *keys)
    edge = tagged.where(F.col("_b") == cut["_b"]).withColumn("_rank", F.row_number().over(order))
    edge = edge.where(F.col("_rank") <= n - cut["_before"]).drop("_rank")
    return below.unionByName(edge).drop("_h", "_b")
