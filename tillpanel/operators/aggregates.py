"""Aggregations over sales lines and the tables derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpanel.operators.quantiles import exact_quantiles


def net_units(qty: str = "item_cnt_day"):
    """Sum of quantities with nulls ignored; 0 when every quantity is null."""
    return F.coalesce(F.sum(qty), F.lit(0.0))


def totals_by(df: DataFrame, keys: Sequence[str], qty: str = "item_cnt_day", out: str = "total_units") -> DataFrame:
    """Net units per group (partial sums map-side, then one shuffle of the groups)."""
    return df.groupBy(*keys).agg(net_units(qty).alias(out))


def price_volume(df: DataFrame) -> DataFrame:
    """Mean price and net units per (block, item)."""
    return df.groupBy("date_block_num", "item_id").agg(
        F.avg("item_price").alias("avg_price"), net_units().alias("total_units")
    )


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    p: float = 0.95,
    names: Sequence[str] | None = None,
    relative_error: float | None = None,
) -> DataFrame:
    """One row: the ``p`` quantile of each column over its non-null values.

    Exact quantiles interpolate linearly at (n-1)p and read ``df`` several
    times; with ``relative_error`` they are values of the column within that
    rank error.
    """
    names = list(names or [f"p{int(round(p * 100))}_{c}" for c in cols])
    if relative_error is None:
        exact = exact_quantiles(df, cols, [p])
        return df.sparkSession.range(1).select(*[F.lit(exact[c][0]).cast("double").alias(n) for c, n in zip(cols, names)])
    accuracy = max(1, math.ceil(1.0 / relative_error))
    return df.agg(*[F.percentile_approx(c, F.lit(p), accuracy).cast("double").alias(n) for c, n in zip(cols, names)])


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over complete rows.

    Null for a pair when there are fewer than two rows or a column is
    constant (rather than the error or NaN of a plain ``corr``).
    """
    complete = df
    for c in cols:
        complete = complete.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs.append(F.var_pop(c).alias(f"_v_{c}"))
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            aggs.append(F.covar_pop(a, b).alias(f"_c_{a}_{b}"))
    stats = complete.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            if a == b:
                cov = F.col(f"_v_{a}")
            else:
                first, second = (a, b) if cols.index(a) < cols.index(b) else (b, a)
                cov = F.col(f"_c_{first}_{second}")
            denom = F.sqrt(F.col(f"_v_{a}") * F.col(f"_v_{b}"))
            value = F.when(
                (F.col("_n") >= 2) & (F.col(f"_v_{a}") > 0) & (F.col(f"_v_{b}") > 0),
                F.least(F.greatest(cov / denom, F.lit(-1.0)), F.lit(1.0)) if a != b else F.lit(1.0),
            )
            entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), value.cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*entries)))


def group_mean_std(df: DataFrame, key: str, value: str, names=("mean", "std")) -> DataFrame:
    """Mean and sample standard deviation of the non-null values per group."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias(names[0]), F.stddev_samp(value).alias(names[1]))
    )


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over rows where both are present.

    One row, or one for each group of ``by``: slope, intercept and n.  Slope and intercept are null when
    n < 2 or every x is equal.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(y, x).alias("_cov"),
        F.var_pop(x).alias("_var"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("_var") > 0), F.col("_cov") / F.col("_var"))
    return stats.select(
        *by,
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.col("n").cast("bigint").alias("n"),
    )


def pivot_long(totals: DataFrame, row_key: str, col_key: str, value: str, fill: float = 0.0) -> DataFrame:
    """Every (row_key, col_key) pair of the values present, with ``fill`` for empty cells.

    ``totals`` holds one row per non-empty cell (already aggregated, so it is
    at most rows x columns).  The pairs are formed by exploding the distinct
    column values over the distinct rows, and the cells are joined to them,
    so the number of columns has no limit.
    """
    values = totals.agg(F.array_sort(F.collect_set(col_key))).scalar()
    pairs = totals.select(F.col(row_key).alias("_row")).distinct().select("_row", F.explode(values).alias("_col"))
    match = F.col("_row").eqNullSafe(F.col(row_key)) & (F.col("_col") == F.col(col_key))
    return pairs.join(totals, match, "left").select(
        F.col("_row").alias(row_key), F.col("_col").alias(col_key), F.coalesce(value, F.lit(fill)).alias(value)
    )


def monthly_profile(df: DataFrame, key: str, month: str, value: str, prefix: str = "m_") -> DataFrame:
    """Mean ``value`` per ``key`` in each calendar month 1-12, one column per month, 0 if empty."""
    wide = df.groupBy(key).pivot(month, list(range(1, 13))).agg(F.avg(value))
    return wide.select(
        key, *[F.coalesce(F.col(f"`{m}`"), F.lit(0.0)).cast("double").alias(f"{prefix}{m}") for m in range(1, 13)]
    )
