"""File sources and sinks: headed CSV exports, Parquet outputs, checkpoint tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpanel.session import new_work_path


#: Quotes are doubled within quotes, white space is part of a value, and lines end in a line feed.
CSV_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_scan(spark: SparkSession, path: str, columns: dict[str, str] | None = None, line_breaks: bool = False) -> DataFrame:
    """Read a headed CSV export.

    Every field is read as text (no inference pass over the data), quotes are
    escaped by doubling as spreadsheet tools write them, and the declared
    columns are then picked by header name, not by position.  Casting of ids
    and dates is left to the cleaning steps, which count what does not parse.
    With ``line_breaks`` values may hold some; each file is then read by one
    task, so leave it out for large exports.  A missing file raises
    ``FileNotFoundError``.
    """
    own = CSV_FORMAT | {"multiLine": True} if line_breaks else {"header": True, "escape": '"'}
    try:
        df = spark.read.options(**own).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input file not found: {path}") from exc
        raise
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df.select(
        *[
            (F.col(f"`{c}`") if t == "string" else F.col(f"`{c}`").try_cast(t)).alias(c)
            for c, t in columns.items()
        ]
    )


def csv_sink(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as a new folder of headed CSV files that :func:`csv_scan` reads back unchanged.

    ``compression`` (such as ``gzip``) suits wide rows with repeated names; each
    file is then read by one task.
    """
    df.write.options(**CSV_FORMAT).csv(path, compression=compression)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet folder at ``path``, in place of whatever was there.

    The new folder is complete before the old one is touched, and the old one
    is moved to ``path.replaced-<id>``, so a failed write loses nothing.
    """
    spark, own = df.sparkSession, uuid4().hex
    new = f"{path.rstrip('/')}.new-{own}"
    df.write.partitionBy(*partition_by or ()).parquet(new)
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    target = to_path(path.rstrip("/"))
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(target) and not files.rename(target, to_path(f"{target}.replaced-{own}")):
        raise OSError(f"can't replace {path}; the new table is in {new}")
    if not files.rename(to_path(new), target):
        raise OSError(f"can't move {new} to {path}")


def checkpoint_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Save ``df`` as Parquet in the shared folder and read it back.

    The reloaded table keeps its types, cuts the lineage (a lost executor
    re-reads the saved files instead of recomputing the whole plan) and lets
    later stages start from a compact columnar copy.
    """
    spark = df.sparkSession
    target = path or new_work_path(spark, name)
    df.write.parquet(target)
    return spark.read.parquet(target)
