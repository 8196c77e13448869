"""Mixing of sources to target sizes.

The words of each source are summed, its target divided by that sum is the
source's rate, and each document is taken floor(rate) times plus once more
with a probability equal to the fraction.  That draw is a hash of a seed and
the document, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillpanel.llm.text import WORD, read_documents
from tillpanel.sources.files import checkpoint_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the number of words of each text and its draw from 0 to 1."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), F.lit(1 << 52)) / float(1 << 52)
    return docs.withColumns({"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "draw": draw})


def ranked_sources(totals: DataFrame) -> DataFrame:
    """``totals`` with the position of each source by code point, null last.

    The positions come from a distributed sort, so the number of sources may
    be large.
    """
    ordered = totals.select("source", "source_size").orderBy(F.col("source").asc_nulls_last())
    schema = StructType(
        [StructField("source", StringType()), StructField("source_size", LongType()), StructField("position", LongType())]
    )
    return totals.sparkSession.createDataFrame(
        ordered.rdd.zipWithIndex().map(lambda row: (row[0][0], row[0][1], row[1])), schema
    )


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with the ``target`` of each.

    ``share`` times all sizes is dealt out by weight.  A source gets at most
    ``most`` times its own size; what it can't take goes to the others by
    weight, until no target is above its bound.
    """
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    bound = F.col("source_size") * most
    per_weight = 0.0
    while True:
        full = F.col("weight") * per_weight >= bound
        given, weight = sources.agg(F.sum(F.when(full, bound)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", bound)
        now = (total - (given or 0.0)) / weight
        if now <= per_weight:
            return sources.withColumn("target", F.least(bound, F.col("weight") * per_weight))
        per_weight = now


def source_rates(sized: DataFrame, share: float, most: float, weights: tuple[float, ...]) -> DataFrame:
    """(source, source_size, target) for the sources of ``sized``."""
    totals = checkpoint_table(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ranked = checkpoint_table(ranked_sources(totals), "sources")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.get(cycle, F.pmod("position", F.lit(len(weights))).cast("int")))
    return checkpoint_table(source_targets(weighted, share, most).select("source", "source_size", "target"), "sources")


def with_copies(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """``sized`` with its source's size and target, and how often each row is taken."""
    rates = rates.withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        sized.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("copies", (F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")).cast("long"))
    )


def mixture(
    docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS, seed: int = 17
) -> DataFrame:
    """How many words of each document the mixture takes, one row per row of ``docs``.

    A null text has no words and is never counted; a null source is a source
    of its own, the last.  A document's words are taken 0 to ``most`` times.
    Rows that are equal in id, source and text share their draw.  An empty
    table gives an empty result; other columns are ignored.
    """
    sized = checkpoint_table(
        measured(docs.select("doc_id", "source", "text"), seed).select("doc_id", "source", "size", "draw"), "sizes"
    )
    return with_copies(sized, source_rates(sized, share, most, weights)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(
    docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS, seed: int = 17
) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = measured(docs.select(row, "doc_id", "source", "text"), seed).select("row", "source", "size", "draw")
    taken = with_copies(sized, source_rates(sized, share, most, weights))
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents at 150% of their words, no source above twice its size."""
    return mixture(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
