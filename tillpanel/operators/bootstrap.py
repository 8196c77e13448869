"""Confidence bands of straight lines, for all groups at once.

A row that is drawn with replacement appears about as often as a Poisson
variable says, independent of the other rows.  Each task can therefore draw for
its own rows, and what a line needs of them are five sums for each draw, which
Spark adds up.  Rows are read once and never brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("n", "x", "y", "xx", "xy")
#: Rows whose draws are held at once.
ROWS = 2000


def drawn_sums(points: DataFrame, draws: int, seed: int) -> DataFrame:
    """(key, draw, *SUMS) for the columns key, x and y of ``points``."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            for key, rows in batch.groupby("key"):
                values = np.stack([np.ones(len(rows)), rows.x, rows.y, rows.x**2, rows.x * rows.y], axis=1)
                sums = sum(rng.poisson(1.0, (len(part), draws)).T @ part for part in np.split(values, range(ROWS, len(values), ROWS)))
                yield pd.DataFrame(sums, columns=SUMS).assign(key=key, draw=np.arange(draws))[["key", "draw", *SUMS]]

    found = points.mapInPandas(draw, f"key bigint, draw int, {', '.join(f'{s} double' for s in SUMS)}")
    return found.groupBy("key", "draw").agg(*[F.sum(s).alias(s) for s in SUMS])


def line_bands(df: DataFrame, key: str, x: str, y: str, draws: int = 2000, steps: int = 100, seed: int = 1) -> DataFrame:
    """(key, point, at, low, high): the 95% band of the least-squares line of ``y`` on ``x``, at ``steps`` equal steps of ``x``.

    Groups with a single ``x`` have no line and are left out, and so are draws
    with a single one.
    """
    ends = df.groupBy(key).agg(F.min(x).alias("from"), F.max(x).alias("to")).where(F.col("from") < F.col("to"))
    share = (F.col(x) - F.col("from")) / (F.col("to") - F.col("from"))  # from 0 to 1, which keeps the sums exact enough
    sums = drawn_sums(df.join(ends, key).select(F.col(key).alias("key"), share.alias("x"), F.col(y).cast("double").alias("y")), draws, seed)
    spread = F.expr("n * xx - x * x")
    lines = sums.where(spread > 1e-9).withColumn("slope", F.expr("n * xy - x * y") / spread)
    lines = lines.select("key", "slope", ((F.col("y") - F.col("slope") * F.col("x")) / F.col("n")).alias("start"))
    at = F.col("point") / F.lit(steps - 1)
    values = lines.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    band = F.percentile(F.col("start") + F.col("slope") * at, F.array(F.lit(0.025), F.lit(0.975)))
    found = values.groupBy("key", "point").agg(band.alias("band")).withColumnRenamed("key", key).join(ends, key)
    price = F.col("from") + (F.col("to") - F.col("from")) * at
    return found.select(key, "point", price.alias("at"), F.get("band", F.lit(0)).alias("low"), F.get("band", F.lit(1)).alias("high"))
