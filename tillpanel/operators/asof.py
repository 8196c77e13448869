"""The value in force on a day: the latest one recorded on or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(facts: DataFrame, asked: DataFrame, keys: Sequence[str], day: str, order: str, value: str) -> DataFrame:
    """``keys`` and ``day`` of ``asked``, each once, with ``value`` and ``since``, the day it comes from.

    The value is that of the fact with the latest day on or before the asked
    one, and of those of that day the one with the highest ``order``; both
    columns are null if there is none.  Facts and questions are first reduced to
    one row for each key and day, before they are shuffled.  The pass over the
    days of a key then reads no more rows than there are days, even if one key
    has most of the facts.
    """
    known = facts.select(*keys, day, F.struct(order, F.col(value).alias("value")).alias("fact"), F.lit(False).alias("asked"))
    open_days = asked.select(*keys, day, F.lit(None).cast(known.schema["fact"].dataType).alias("fact"), F.lit(True).alias("asked"))
    days = known.union(open_days).groupBy(*keys, day).agg(F.max("fact").alias("fact"), F.bool_or("asked").alias("asked"))
    so_far = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("fact").isNotNull(), F.struct("fact.value", F.col(day).alias("since"))), ignorenulls=True).over(so_far)
    return days.withColumn("latest", latest).where("asked").select(*keys, day, F.col("latest.value").alias(value), "latest.since")
