"""Cleaning operators for the daily till export.

Each function maps a DataFrame to a DataFrame and adds no action, except the
guards, which run one aggregate so that bad input fails with a count of the
offending rows, and the quantile steps, which find their bounds first and
bind them as literals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpanel.functions.dates import DAY_FIRST_FORMATS, parse_day_first
from tillpanel.operators.quantiles import exact_quantiles

DEDUPE_KEYS = ("date", "shop_id", "item_id")
MEASURES = ("item_cnt_day", "item_price")


def parse_dates(df: DataFrame, col: str = "date", formats: tuple[str, ...] = DAY_FIRST_FORMATS) -> DataFrame:
    """Replace day-first text in ``col`` by a DATE (null where it does not parse)."""
    if isinstance(df.schema[col].dataType, T.DateType):
        return df
    return df.withColumn(col, parse_day_first(col, formats))


def integer_value(c: Column) -> Column:
    """BIGINT from an id column given as integer, decimal or text.

    ``"3"`` and ``"3.0"`` are accepted; ``"3.5"``, ``"abc"`` and null give null.
    """
    as_long = c.cast("string").try_cast("bigint")
    as_double = c.try_cast("double")
    whole = F.when(as_double == F.floor(as_double), F.floor(as_double).try_cast("bigint"))
    return F.coalesce(as_long, whole)


def coerce_ids(df: DataFrame, cols: Sequence[str] = ("item_id", "shop_id", "date_block_num")) -> DataFrame:
    """Cast id columns to BIGINT; values that are not integers become null.

    Columns that already hold integers are cast without the text fallback.
    """
    out = {}
    for c in cols:
        if isinstance(df.schema[c].dataType, T.IntegralType):
            out[c] = F.col(c).cast("bigint")
        else:
            out[c] = integer_value(F.col(c))
    return df.withColumns(out)


def check_parsed(
    raw: DataFrame,
    date_col: str = "date",
    id_cols: Sequence[str] = ("item_id", "shop_id", "date_block_num"),
    formats: tuple[str, ...] = DAY_FIRST_FORMATS,
) -> dict[str, int]:
    """Guard: count null or unparsable dates and null or non-integer ids.

    Runs one aggregate over the raw columns (a pruned scan, no shuffle) and
    raises ``ValueError`` naming the first failing column and its bad-row
    count.  Returns the counts, with ``lines`` for the total.
    """
    date_type = raw.schema[date_col].dataType
    date_value = F.col(date_col) if isinstance(date_type, T.DateType) else parse_day_first(date_col, formats)
    aggs = [F.count(F.lit(1)).alias("lines"), F.count_if(date_value.isNull()).alias(date_col)]
    aggs += [
        F.count_if((F.col(c) if isinstance(raw.schema[c].dataType, T.IntegralType) else integer_value(F.col(c))).isNull()).alias(c)
        for c in id_cols
    ]
    row = raw.agg(*aggs).first()
    counts = row.asDict()
    if counts[date_col]:
        raise ValueError(f"{counts[date_col]} rows have a null or unparsable {date_col}")
    for c in id_cols:
        if counts[c]:
            raise ValueError(f"{counts[c]} rows have a null or non-integer {c}")
    return counts


def dedupe_first(df: DataFrame, keys: Sequence[str] = DEDUPE_KEYS, order: str = "line_no") -> DataFrame:
    """Keep the first line in file order per key; quantities are not summed.

    Lines without a number come last.  One aggregate keeps the values of the
    first line, so nothing is sorted and a repeated key needs no more memory
    than a single one.
    """
    place = F.coalesce(F.col(order).cast("bigint"), F.lit(2**63 - 1))
    values = [F.min_by(c, place).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*values).select(*df.columns)


def non_negative(cols: Iterable[str] = MEASURES) -> Column:
    """True where every column is non-null and >= 0 (NaN fails)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) >= 0)
    return cond


def filter_non_negative(df: DataFrame, cols: Iterable[str] = MEASURES) -> DataFrame:
    """Drop returns, negative prices and missing measures; zeros stay."""
    return df.where(non_negative(cols))


def in_years(col: str = "date", lo: int = 2013, hi: int = 2015) -> Column:
    return F.col(col).between(F.make_date(F.lit(lo), F.lit(1), F.lit(1)), F.make_date(F.lit(hi), F.lit(12), F.lit(31)))


def filter_years(df: DataFrame, col: str = "date", lo: int = 2013, hi: int = 2015) -> DataFrame:
    """Keep dates in the inclusive year range (a range predicate on the date)."""
    return df.where(in_years(col, lo, hi))


def fill_nulls(df: DataFrame, cols: Iterable[str], value: float = 0) -> DataFrame:
    """Zero-fill the listed columns that exist; absent ones are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.fillna(value, subset=present) if present else df


def quantile_bounds(
    df: DataFrame,
    cols: Sequence[str],
    lo: float = 0.01,
    hi: float = 0.99,
    relative_error: float | None = None,
) -> dict[str, tuple[float | None, float | None]]:
    """Per column, the ``lo`` and ``hi`` quantiles over its values that are neither null nor NaN.

    Exact quantiles interpolate linearly at position (n-1)p.  With
    ``relative_error`` the bounds are values of the column within that rank
    error instead, found in one reading of ``df``.
    """
    if relative_error is None:
        return {c: tuple(bounds) for c, bounds in exact_quantiles(df, cols, (lo, hi)).items()}
    probs, accuracy = F.array(F.lit(lo), F.lit(hi)), max(1, math.ceil(1.0 / relative_error))
    values = [F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols]
    row = df.agg(*[F.percentile_approx(v, probs, accuracy).alias(c) for c, v in zip(cols, values, strict=True)]).first()
    return {c: tuple(row[c] or (None, None)) for c in cols}


def clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; a null stays null and a missing bound is not applied."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def winsorize(
    df: DataFrame,
    cols: Sequence[str] = MEASURES,
    lo: float = 0.01,
    hi: float = 0.99,
    relative_error: float | None = None,
) -> DataFrame:
    """Clip each column to its own global ``lo``/``hi`` quantiles.

    The bounds are found first (see ``quantile_bounds``) and applied as
    literals in one projection; the row count is unchanged.
    """
    bounds = quantile_bounds(df, cols, lo, hi, relative_error)
    return df.withColumns({c: clip(F.col(c), *bounds[c]) for c in cols})


def filter_positive(df: DataFrame, col: str = "item_price") -> DataFrame:
    """Keep rows with ``col`` strictly above 0; nulls are dropped."""
    return df.where(F.col(col) > 0)


def cap_upper(df: DataFrame, col: str = "item_price", cap: float = 50000.0) -> DataFrame:
    """Fixed upper clip."""
    return df.withColumn(col, F.when(F.col(col) > F.lit(cap), F.lit(float(cap))).otherwise(F.col(col)))


def derive_returns(df: DataFrame, qty: str = "item_cnt_day", out: str = "returns") -> DataFrame:
    """``returns`` = -quantity where it is negative, else 0 (null quantity gives 0)."""
    return df.withColumn(out, F.when(F.col(qty) < 0, -F.col(qty)).otherwise(F.lit(0.0)))


_INT_TYPES = [("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1), ("int", -(2**31), 2**31 - 1)]


def narrowest_types(df: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """(column_name, from_type, to_type, narrows) for every column of ``df``.

    Integers go to the smallest signed type holding all values, doubles to
    FLOAT when no value moves by more than ``tolerance``; other types stay.
    Nulls fit every type.  One aggregate decides all columns.
    """
    found = []
    for f in df.schema.fields:
        own, c = f.dataType.simpleString(), F.col(f"`{f.name}`")
        to = F.lit(own)
        if isinstance(f.dataType, T.IntegralType):
            names = [n for n, _, _ in _INT_TYPES]
            low, high = F.coalesce(F.min(c), F.lit(0)), F.coalesce(F.max(c), F.lit(0))
            for name, least, most in reversed(_INT_TYPES[: names.index(own) if own in names else None]):
                to = F.when((low >= least) & (high <= most), name).otherwise(to)
        elif isinstance(f.dataType, T.DoubleType):
            narrow = c.cast("float").cast("double")
            moved = F.max(F.when(narrow == c, 0.0).otherwise(F.abs(narrow - c)))
            to = F.when(F.coalesce(moved, F.lit(0.0)) <= tolerance, "float").otherwise(to)
        found.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(own).alias("from_type"), to.alias("to_type")))
    return df.agg(F.array(*found).alias("found")).select(F.inline("found")).withColumn("narrows", F.col("to_type") != F.col("from_type"))


def downcast_fit(df: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """``df`` with each column in the narrowest type that keeps its values."""
    types = narrowest_types(df, tolerance).where("narrows").collect()  # one row for each column
    return df.withColumns({r["column_name"]: F.col(f"`{r['column_name']}`").cast(r["to_type"]) for r in types}) if types else df


def downcast_fixed(df: DataFrame) -> DataFrame:
    """Every BIGINT to INT and every DOUBLE to FLOAT, from the schema alone."""
    casts = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.LongType):
            casts[f.name] = F.col(f"`{f.name}`").cast("int")
        elif isinstance(f.dataType, T.DoubleType):
            casts[f.name] = F.col(f"`{f.name}`").cast("float")
    return df.withColumns(casts) if casts else df
