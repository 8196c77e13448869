"""Shops that were booked under two ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Duplicate shop ids and the id each one is merged into.
SHOP_MERGES = {0: 57, 1: 58, 10: 11, 39: 40}


def merge_shop_ids(df: DataFrame, col: str = "shop_id", mapping: dict[int, int] | None = None) -> DataFrame:
    """Replace duplicate shop ids by their surviving id, in one projection."""
    mapping = SHOP_MERGES if mapping is None else mapping
    if not mapping:
        return df
    return df.withColumn(col, merged_id(F.col(col), mapping))


def merged_id(c: Column, mapping: dict[int, int] | None = None) -> Column:
    """The surviving id for ``c`` (unchanged when it is not a duplicate)."""
    mapping = SHOP_MERGES if mapping is None else mapping
    out = None
    for k, v in mapping.items():
        out = (F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v)))
    return c if out is None else out.otherwise(c)
