"""Incremental totals over till lines that arrive as a stream of files.

Till lines land as Parquet files in a folder (one file or more per
delivery).  Each job is a Structured Streaming query with its state and
progress in a checkpoint folder, so it can be stopped and restarted at any
point: a restart resumes after the last committed batch and never loses or
repeats one.

Every micro-batch writes into folders of its own and replaces them if it is
run again after a failure, so no write counts twice.  The monthly totals are a
change log: ``read_latest`` keeps each key's row from the latest batch.  The
daily totals and the first lines lie in folders by sale month; a batch looks up
what earlier ones saved in the months it touches, so neither holds state that
grows with the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpanel.functions.dates import parse_day_first, strict_day_first
from tillpanel.functions.shops import SHOP_MERGES, merge_shop_ids
from tillpanel.operators.cleaning import dedupe_first, filter_years
from tillpanel.operators.grid import dealt
from tillpanel.sources.tables import SALES_COLUMNS, ddl

DAILY_KEY = ("date", "shop_id", "item_id")


def sales_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Till lines from the Parquet files landing in ``landing``, with the declared schema."""
    reader = spark.readStream.schema(ddl(SALES_COLUMNS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _changelog_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a change log: each key's row from its latest batch."""
    log = spark.read.parquet(output)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def _start(df: DataFrame, checkpoint: str, write, once: bool, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


SALE_MONTH = "sale_month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the folder name Spark gives a null partition value
# The stored columns, with the two folder levels that every table of batches has.
_FOLDERS = f", {SALE_MONTH} string, batch_id bigint"
_KEY = "date date, shop_id bigint, item_id bigint"
STORED_FIRST_LINES = f"{_KEY}, date_block_num bigint, item_price double, item_cnt_day double, line_no bigint{_FOLDERS}"
SEEN_LINES = f"{_KEY}, item_cnt_day double, line_no bigint{_FOLDERS}"
ADDED_TOTALS = f"{_KEY}, units double, lines bigint{_FOLDERS}"


def _months(batch: DataFrame) -> list[str]:
    """The names of the month folders that a batch touches."""
    months = batch.select(F.date_format("date", "yyyy-MM")).distinct().collect()
    return sorted(NO_MONTH if m is None else m for (m,) in months)


def _saved(spark: SparkSession, path: str, schema: str, months: list[str]) -> DataFrame | None:
    """Rows that batches saved, listing and reading only the month folders in ``months``."""
    if not months:
        return None
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{SALE_MONTH}={{{','.join(months)}}}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # none of these months written yet


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Save ``rows`` in this batch's own folder of each sale month, replacing only those."""
    stored = rows.withColumns({SALE_MONTH: F.date_format("date", "yyyy-MM"), "batch_id": F.lit(batch_id)})
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        SALE_MONTH, "batch_id"
    ).parquet(path)


def _new_lines_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        where = (batch.sparkSession, f"{output}/lines", SEEN_LINES, _months(batch))
        new, seen = dealt(batch, batch.count(), "line_no").dropDuplicates(["line_no"]), _saved(*where)
        if seen is not None:
            new = new.join(seen.where(F.col("batch_id") < batch_id).select("line_no"), "line_no", "left_anti")
        _write_batch(new, f"{output}/lines", batch_id)
        saved = _saved(*where)
        if saved is not None:
            own = saved.where(F.col("batch_id") == batch_id)
            totals = dealt(own, own.count(), *DAILY_KEY).groupBy(*DAILY_KEY).agg(F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("lines"))
            _write_batch(totals, f"{output}/totals", batch_id)

    return write


def daily_sales_query(
    lines: DataFrame,
    checkpoint: str,
    output: str,
    merges: dict[int, int] | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Net units and distinct lines per (day, merged shop, item), kept up to date.

    Re-sent copies (same ``line_no``, so the same day) count once, however
    late they come: each micro-batch drops the lines that earlier batches
    saved, reading only the sale months it touches, and adds what the others
    sum to.  No line numbers are held in the stream's state, and a batch that
    is run again replaces only what it wrote itself.
    """
    staged = merge_shop_ids(lines, "shop_id", SHOP_MERGES if merges is None else merges)
    staged = staged.withColumn("date", strict_day_first("date")).select(*DAILY_KEY, "item_cnt_day", "line_no")
    return _start(staged, checkpoint, _new_lines_writer(output), once, "append")


def read_daily_sales(spark: SparkSession, output: str) -> DataFrame:
    """The current table: the sums that the batches added to each key."""
    added = spark.read.schema(ADDED_TOTALS).parquet(f"{output}/totals")
    return dealt(added, added.count(), *DAILY_KEY).groupBy(*DAILY_KEY).agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"), F.sum("lines").alias("lines")
    )


def block_totals_query(lines: DataFrame, checkpoint: str, output: str, once: bool = True) -> StreamingQuery:
    """Net units per month block, every line as given; late lines update old blocks."""
    totals = lines.groupBy("date_block_num").agg(F.sum("item_cnt_day").alias("total_units"))
    return _start(totals, checkpoint, _changelog_writer(output), once)


def read_block_totals(spark: SparkSession, output: str) -> DataFrame:
    latest = read_latest(spark, output, ["date_block_num"])
    return latest.select("date_block_num", F.coalesce(F.col("total_units"), F.lit(0.0)).alias("total_units"))


FIRST_LINE_COLUMNS = ("date", "shop_id", "item_id", "date_block_num", "item_price", "item_cnt_day", "line_no")


def _first_lines_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = dedupe_first(dealt(batch, batch.count(), *DAILY_KEY), DAILY_KEY)
        emitted = _saved(batch.sparkSession, output, STORED_FIRST_LINES, _months(batch))
        if emitted is not None:
            emitted = emitted.where(F.col("batch_id") < batch_id)
            same_key = [firsts[k].eqNullSafe(emitted[k]) for k in DAILY_KEY]
            firsts = firsts.join(emitted, same_key[0] & same_key[1] & same_key[2], "left_anti")
        _write_batch(firsts, output, batch_id)

    return write


def first_lines_query(
    lines: DataFrame,
    checkpoint: str,
    output: str,
    merges: dict[int, int] | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Append-only table of the first line per (day, merged shop, item).

    Lines must arrive in ``line_no`` order across batches; within a batch the
    lowest line number of a key wins.  Each micro-batch keeps its first line
    per key, drops the keys that earlier batches already wrote (read back from
    the output, listing only the sale months the batch touches) and writes
    the rest into its own ``sale_month=<yyyy-MM>/batch_id=<n>`` folders.  Earlier
    batches' files are never touched; a batch re-run after a failure replaces
    only its own folder and ignores it when looking for earlier keys, so a
    restart neither repeats nor loses a key.  All of it runs in the JVM: no
    per-key Python state.
    """
    staged = merge_shop_ids(lines, "shop_id", SHOP_MERGES if merges is None else merges)
    staged = staged.withColumn("date", strict_day_first("date")).select(*FIRST_LINE_COLUMNS)
    return _start(staged, checkpoint, _first_lines_writer(output), once, "append")


def read_first_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(STORED_FIRST_LINES).parquet(output).select(*FIRST_LINE_COLUMNS)


def selling_days_query(lines: DataFrame, checkpoint: str, output: str, once: bool = True) -> StreamingQuery:
    """Store the days on which each shop sent lines, as they arrive.

    A batch adds at most one row for each shop and day, so what is stored
    doesn't grow with the number of lines.
    """
    days = merge_shop_ids(lines).select("shop_id", parse_day_first("date").alias("day"))
    days = filter_years(days, "day")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _start(days, checkpoint, write, once, "append")


def read_silences(spark: SparkSession, output: str, least_days: int = 7) -> DataFrame:
    """Every time a shop sent no line for ``least_days`` days or more, as far as is known now.

    A silence that still lasts has no ``resumed_on`` and is counted up to the
    latest day of any shop.  Lines that arrive late change, split or remove
    silences at the next reading.
    """
    days = spark.read.schema("shop_id bigint, day date").parquet(output).select("shop_id", "day").distinct()
    resumed = F.lead("day").over(Window.partitionBy("shop_id").orderBy("day"))
    silent = F.coalesce(F.date_diff("resumed_on", "day") - 1, F.date_diff(days.agg(F.max("day")).scalar(), "day")).cast("bigint")
    found = days.withColumn("resumed_on", resumed).select("shop_id", F.col("day").alias("last_day"), "resumed_on", silent.alias("silent_days"))
    return found.where(F.col("silent_days") >= least_days)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, surfacing its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
