"""Exact search for the vectors with the largest inner products.

Vectors are quantised to integers and dealt into blocks of bounded size.  Each
block of candidates has an impact-ordered index: for every dimension, posting
segments of the vectors that share a quantised level.  A query adds up
segments in the order of their impact on its scores, keeps bounds on what the
remaining ones can still change, and stops as soon as the bounds prove which
vectors can be among the best.  Those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpanel.sources.files import checkpoint_table

SCALE = 256
BLOCK, QUERIES = 8192, 512
#: Components are grouped by levels this wide in the index; they stay exact in the scores.
LEVEL = 8
#: Segments are added in so many steps, each followed by a check of the bounds.
STEPS = 8


class ImpactIndex:
    """Posting segments of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        level = vectors // LEVEL
        order = np.argsort(level, axis=0, kind="stable")
        ranked = np.take_along_axis(level, order, 0).T.ravel()
        dimension = np.repeat(np.arange(vectors.shape[1]), len(vectors))
        change = np.append(True, (ranked[1:] != ranked[:-1]) | (dimension[1:] != dimension[:-1]))
        self.postings = order.T.ravel()
        self.begin = np.flatnonzero(change)
        self.end = np.append(self.begin[1:], len(ranked))
        self.dimension, self.low = dimension[self.begin], ranked[self.begin] * LEVEL

    def best(self, query: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(members, scores) that hold the ``k`` best of all vectors outside ``skip``, ties included."""
        n, weight = len(self.vectors), query[self.dimension].astype(np.float64)
        a, b = weight * self.low, weight * (self.low + LEVEL - 1)
        least, most = np.minimum(a, b), np.maximum(a, b)
        order = np.argsort(-np.maximum(np.abs(least), np.abs(most)), kind="stable")
        known, slack = np.zeros(n), np.abs(query).sum() * float(LEVEL - 1)
        members = np.arange(n)
        for step in range(1, STEPS + 1):
            cut = [len(order) * x // STEPS for x in (step - 1, step)]
            chosen, rest = order[cut[0] : cut[1]], order[cut[1] :]
            if not len(chosen):
                continue
            ids = np.concatenate([self.postings[x:y] for x, y in zip(self.begin[chosen], self.end[chosen], strict=True)])
            known += np.bincount(ids, np.repeat(least[chosen], self.end[chosen] - self.begin[chosen]), n)
            above, below = np.zeros(len(query)), np.zeros(len(query))
            np.maximum.at(above, self.dimension[rest], most[rest])
            np.minimum.at(below, self.dimension[rest], least[rest])
            known[skip] = -np.inf
            bound = np.partition(known, n - k)[n - k] + below.sum() if n > k else -np.inf
            members = np.flatnonzero(known + slack + above.sum() >= bound)
            if len(members) <= 8 * k:
                break
        members = np.setdiff1d(members, skip)
        return members, self.vectors[members] @ query


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            block, own = (row["width"], row["block"]), np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(own), -1)
            if not row["asked"]:
                indexed, ids, index = block, own, ImpactIndex(vectors)
            elif indexed == block:
                found = []
                for number, query in zip(own, vectors, strict=True):
                    members, scores = index.best(query, k, np.flatnonzero(ids == number))
                    first = np.lexsort((ids[members], -scores))[:k]
                    found.append((np.full(len(first), number), ids[members][first], scores[first]))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def _pack(table: pa.Table) -> pa.Table:
    """One row with all vectors of a block."""
    table = table.sort_by("vec_id")
    vectors = np.concatenate([np.asarray(v.values, np.int64) for v in table["vector"]])
    return pa.table(
        {
            "width": table["width"].slice(0, 1),
            "block": table["block"].slice(0, 1),
            "ids": pa.array([table["vec_id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
        }
    )


def _blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``vectors`` in blocks of about ``size``, and how many blocks there are for each width."""
    count = max(1, -(-vectors.count() // size))
    blocks = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    schema = "width int, block long, ids binary, vectors binary"
    return checkpoint_table(blocks.groupBy("width", "block").applyInArrow(_pack, schema), "vectors"), count


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, width) with integer components, floor(256 x).

    Rows whose id or vector is null, whose vector is empty, or holds a null or
    a value that isn't finite, are left out; repeated rows count once.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
            F.size("embedding").alias("width"),
        )
        .dropDuplicates(["vec_id", "vector"])
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``vectors`` for each of ``queries``.

    Both hold (vec_id, embedding).  A vector is never compared with one of its
    own id, nor with one of another number of components.  Ties go to the
    smaller ``vec_id``; with fewer candidates all are returned.  Empty tables
    give an empty result; other columns are ignored.
    """
    blocks, count = _blocks(quantised(vectors), BLOCK)
    asked, _ = _blocks(quantised(queries), QUERIES)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("block")
    asked = asked.select("width", every, F.lit(True).alias("asked"), "ids", "vectors")
    both = blocks.select("width", "block", F.lit(False).alias("asked"), "ids", "vectors").union(asked)
    # A block comes before the queries that are sent to it, so its index is built once.
    dealt = both.repartition(max(8, 4 * count), "width", "block").sortWithinPartitions("width", "block", "asked")
    found = dealt.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best neighbours of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
