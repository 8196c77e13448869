"""Unbroken runs of months or days, and the gaps between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spells(df: DataFrame, keys: Sequence[str], step: str, total: Column) -> DataFrame:
    """One row for each longest run of ``step`` values without a gap: ``first``, ``last``, ``total`` over its rows, and ``gap``.

    Each key has a step once at most.  A run is known by the difference of
    step and row number, which stays the same until one is missing.  ``gap``
    is the number of steps missing before the key's next run, null for its last.
    """
    own = Window.partitionBy(*keys).orderBy(step)
    runs = df.withColumn("_run", F.col(step) - F.row_number().over(own)).groupBy(*keys, "_run").agg(
        F.min(step).alias("first"), F.max(step).alias("last"), total.alias("total")
    )
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("first"))
    return runs.withColumn("gap", following - F.col("last") - 1).drop("_run")
