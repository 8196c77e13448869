"""Removal of lines that many documents share, by bitmaps of the lines that stay.

Texts never move.  Each long line becomes a hash with the place it comes from,
and these narrow rows are dealt by ranges of the hash and sorted by document
and position within it, so that one pass meets the first occurrence of every
line.  What comes back for a document is a bitmap of its lines, compressed to
runs of kept ones.  The places of a line are split by document into slices, as
many as the table has partitions, which meet as one row each, so that a line
may fill a third of the table.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpanel.llm.text import BREAKS, read_documents
from tillpanel.sources.files import checkpoint_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Two lines count as equal when two unrelated 64-bit hashes of their keys agree.
LINE = ["hash", "check"]
#: A document is told by its id and its text, so that a repeated id does no harm.
DOCUMENT = ["doc_id", "version"]
RUNS = "array<struct<first:int,lines:int>>"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _with_version(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))


def line_places(docs: DataFrame, least_chars: int = 40) -> DataFrame:
    """One row for each line whose key has ``least_chars`` code points or more: its hashes and its place.

    The key is the line without white space at both ends and with A-Z in lower case.
    """
    lines = _with_version(docs).select(*DOCUMENT, F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    keys = lines.select(*DOCUMENT, "position", F.btrim("line", F.lit(BREAKS.decode())).alias("key")).where(F.length("key") >= least_chars)
    low = F.translate("key", UPPER, UPPER.lower())
    return keys.select(F.xxhash64(low).alias("hash"), F.xxhash64(F.lit(1), low).alias("check"), *DOCUMENT, "position")


def repeated_lines(places: DataFrame, least_documents: int = 5) -> DataFrame:
    """(hash, check, keep_id) of the lines found in ``least_documents`` or more.

    ``keep_id`` is the largest ``doc_id`` that holds the line.
    """
    part, slices = [*LINE, "slice"], max(64, places.rdd.getNumPartitions())
    places = places.withColumn("slice", F.pmod(F.xxhash64(*DOCUMENT), F.lit(slices)))
    order = [F.desc_nulls_last("doc_id"), F.asc("version"), F.asc("position")]
    sorted_places = places.repartitionByRange(*part).sortWithinPartitions(*part, *order)
    before = Window.partitionBy(*part).orderBy(*order)
    again = F.lit(True)
    for name in DOCUMENT:
        again = again & F.lag(name).over(before).eqNullSafe(F.col(name))
    first = sorted_places.withColumn("first", ~again)
    found = first.groupBy(*part).agg(F.max("doc_id").alias("keep_id"), F.count_if("first").alias("documents"))
    lines = found.groupBy(*LINE).agg(F.max("keep_id").alias("keep_id"), F.sum("documents").alias("documents"))
    return lines.where(F.col("documents") >= least_documents).drop("documents")


def keep_bitmaps(docs: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """One row for each document that loses lines: (doc_id, version, dropped, keep).

    A line goes if ``least_documents`` documents or more hold its key, except
    in the one with the largest ``doc_id``, which keeps all of them.  ``keep``
    is the bitmap of the lines that stay as runs (first line from 0, number of
    lines), the last of them open, and ``dropped`` the positions of the others;
    ``version`` is a hash of the text.  Null counts as an empty text, rows equal in id and text are one
    document, and a null id is smaller than any other.  Very long texts are
    handled whole, an empty table has no bitmaps, other columns are ignored.
    """
    places = checkpoint_table(line_places(docs, least_chars), "line-places")
    repeated = checkpoint_table(repeated_lines(places, least_documents), "repeated-lines")
    gone = places.join(repeated, LINE).where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    found = gone.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    ends = F.lit([2**31 - 1])  # the last run is open: it goes to the end of the text
    gaps = F.zip_with(F.concat(F.lit([-1]), "dropped"), F.concat("dropped", ends), lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("lines")))
    return found.withColumn("keep", F.filter(gaps, lambda run: run["lines"] > 0).cast(RUNS))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the runs of ``keep`` name; all of them where ``keep`` is null."""
    both = F.array(F.struct(_lines(text).alias("lines"), keep.alias("keep")))  # split once, not for each run
    pieces = F.transform(both, lambda x: F.flatten(F.transform(x["keep"], lambda run: F.slice(x["lines"], run["first"] + 1, run["lines"]))))
    return F.when(keep.isNull(), text).otherwise(F.array_join(F.get(pieces, F.lit(0)), "\n"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) of every row of ``docs``, its text without the lines of :func:`keep_bitmaps`."""
    own, bitmaps = _with_version(docs), keep_bitmaps(docs, least_chars, least_documents)
    found = bitmaps.select(F.col("doc_id").alias("id"), F.col("version").alias("own"), F.size("dropped").alias("n"), "keep")
    joined = own.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("own")), "left")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return joined.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_dropped"),
        kept_text(F.col("text"), F.col("keep")).alias("text"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines before and after, and a digest of the text that is left."""
    kept = without_repeated_lines(read_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
