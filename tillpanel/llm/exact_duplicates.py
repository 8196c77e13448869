"""Exact deduplication by a tree merge of digest runs.

Each partition reduces its texts to a run: one row per digest with the number
of copies and the identifier to keep.  Runs of neighbouring partitions then
meet in rounds and are merged, ``fan_in`` runs at a time, until one run is
left, which is spread over the cluster by digest.  A text that fills a third
of the table shrinks to one row per run before it first moves, and the answer
travels back down to the rows by way of the first runs, so that no task
gathers a large group of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpanel.llm.text import read_documents
from tillpanel.sources.files import checkpoint_table

#: Two texts count as equal when SHA-256, length and a second, unrelated hash agree.
DIGEST = ["sha", "size", "check"]


def digested(docs: DataFrame) -> DataFrame:
    """``docs`` with the digest of each text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {"sha": F.unhex(F.sha2(text, 256)), "size": F.octet_length(text), "check": F.xxhash64(text)}
    )


def merged_runs(rows: DataFrame, fan_in: int = 16) -> tuple[DataFrame, DataFrame]:
    """(the runs of single partitions, the one run left after all rounds).

    ``rows`` has ``run``, ``doc_id`` and the digest columns.
    """
    first = checkpoint_table(
        rows.groupBy("run", *DIGEST).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "runs"
    )
    runs, left = first, (first.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        left = -(-left // fan_in)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *DIGEST)
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return first, runs.drop("run")


def exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs``: which of its equal texts stays.

    Texts are compared whole and unchanged; null equals the empty text.  The
    largest ``doc_id`` of equal texts stays; a null id stays only if the group
    has no other.  Rows that repeat both text and id are all marked as kept,
    and :func:`drop_exact_duplicates` leaves one of them.  An empty table
    gives an empty result; other columns are ignored.
    """
    rows = checkpoint_table(
        digested(docs.select("doc_id", "text")).drop("text").withColumn("run", F.spark_partition_id()), "digests"
    )
    first, last = merged_runs(rows, fan_in)
    answers = first.select("run", *DIGEST).join(last, DIGEST)
    return rows.join(answers, ["run", *DIGEST]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """``docs`` with one row for each different text, all columns unchanged."""
    answers = exact_duplicates(docs, fan_in)
    kept = checkpoint_table(
        answers.where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("same")), "kept"
    )
    sha = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", sha.alias("sha"))
    rows = rows.join(
        kept.select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"), "same"),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("sha") == F.col("digest")),
    )
    single = rows.where("same = 1").select("row.*")
    return single.union(rows.where("same > 1").dropDuplicates(["doc_id", "sha"]).select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates(read_documents(spark, folder))
