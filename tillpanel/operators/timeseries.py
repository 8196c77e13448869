"""Series operators applied to every series of a keyed table at once.

A series is the rows of one group of ``by`` (no ``by`` means the whole table
is one series) in ``order``; positions are counted by row.  The series here
are monthly totals, so one series holds at most one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(by: Sequence[str], order: str):
    return (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(order)


def moving_average(series: DataFrame, by: Sequence[str], order: str, value: str, window: int = 3, out: str = "moving_avg") -> DataFrame:
    """Mean of the current row and the ``window - 1`` before it; null until that many exist."""
    w = _window(by, order).rowsBetween(1 - window, 0)
    return series.withColumn(
        out, F.when(F.count(F.col(value)).over(w) == window, F.avg(value).over(w))
    )


def seasonal_decompose(series: DataFrame, by: Sequence[str], order: str, value: str, period: int = 12) -> DataFrame:
    """Additive trend, seasonal and residual parts (classical moving averages).

    The trend is the centred moving average: for an even period the mean of
    two period-long windows one row apart (rows -p/2..p/2-1 and
    -p/2+1..p/2), for an odd one the plain centred mean; it is null for the
    first and last half period.  The seasonal part is the mean detrended
    value of each phase (position mod period), centred on the mean of the
    phase means.  A series shorter than two periods gets null parts.
    """
    ordered = _window(by, order)
    whole = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0)))
    half = period // 2
    x = F.col(value)
    staged = series.withColumns(
        {
            "_t": F.row_number().over(ordered) - 1,
            "_n": F.count(F.lit(1)).over(whole),
        }
    )
    if period % 2 == 0:
        s1 = F.sum(x).over(ordered.rowsBetween(-half, half - 1))
        s2 = F.sum(x).over(ordered.rowsBetween(-half + 1, half))
        centred = (s1 + s2) / (2.0 * period)
    else:
        centred = F.avg(x).over(ordered.rowsBetween(-half, half))
    inside = (F.col("_t") >= half) & (F.col("_t") <= F.col("_n") - 1 - half) & (F.col("_n") >= 2 * period)
    staged = staged.withColumn("trend", F.when(inside, centred))
    staged = staged.withColumn("_phase", F.pmod(F.col("_t"), F.lit(period)))
    phase_w = Window.partitionBy(*by, "_phase")
    staged = staged.withColumns(
        {
            "_pmean": F.avg(x - F.col("trend")).over(phase_w),
            "_pcount": F.count(F.lit(1)).over(phase_w),
        }
    )
    centre = F.sum(F.col("_pmean") / F.col("_pcount")).over(whole) / F.lit(float(period))
    staged = staged.withColumn(
        "seasonal", F.when(F.col("_n") >= 2 * period, F.col("_pmean") - centre)
    )
    staged = staged.withColumn("residual", x - F.col("trend") - F.col("seasonal"))
    return staged.drop("_t", "_n", "_phase", "_pmean", "_pcount")


def autocorrelation(series: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """Autocorrelation at lags 1..n of every series, with 95% and 99% bands.

    acf(h) = sum_t (x[t]-m)(x[t+h]-m) / sum_t (x[t]-m)^2 with m the series
    mean; acf(n) = 0; all null for a constant series.  Each series (one row
    per month, so bounded) is gathered into one ordered array and every lag
    is a higher-order sum over that array inside the JVM; one output row
    per lag.
    """
    gathered = series.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).cast("double").alias("v")))).alias("_s")
    )
    xs = gathered.select(*by, F.transform("_s", lambda s: s["v"]).alias("_x"))
    xs = xs.withColumn("_n", F.size("_x"))
    xs = xs.withColumn("_m", F.aggregate("_x", F.lit(0.0), lambda a, v: a + v) / F.col("_n"))
    xs = xs.withColumn("_c", F.transform("_x", lambda v: v - F.col("_m")))
    xs = xs.withColumn("_den", F.aggregate("_c", F.lit(0.0), lambda a, v: a + v * v))
    lags = xs.select(*by, "_c", "_n", "_den", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("lag"))
    numerator = F.when(
        F.col("lag") < F.col("_n"),
        F.aggregate(
            F.sequence(F.lit(0), F.col("_n") - F.col("lag") - 1),
            F.lit(0.0),
            lambda a, t: a + F.get(F.col("_c"), t) * F.get(F.col("_c"), t + F.col("lag")),
        ),
    ).otherwise(F.lit(0.0))
    root_n = F.sqrt(F.col("_n").cast("double"))
    return lags.select(
        *by,
        F.col("lag").cast("int").alias("lag"),
        F.when(F.array_max("_c") > F.array_min("_c"), numerator / F.col("_den")).alias("acf"),
        (F.lit(1.959964) / root_n).alias("band95"),
        (F.lit(2.575829) / root_n).alias("band99"),
    )
