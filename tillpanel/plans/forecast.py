"""Forecast of next month's units for given shop-item pairs.

A pair's past months, and those of its item over all shops, make a handful of
averages.  Least squares over the pairs' own earlier months weighs them: Spark
sums the products of all features in one aggregate, and only that small matrix
is solved outside.  The month before is forecast the same way, without looking
at it, as a back-test.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpanel.functions.shops import SHOP_MERGES, merge_shop_ids
from tillpanel.operators.grid import monthly_cells
from tillpanel.plans.cleaning import clean_sales_frame
from tillpanel.sources.files import checkpoint_table
from tillpanel.sources.tables import RetailTables

#: The last month of the export, October 2015.
LAST_BLOCK = 33
#: Months that each feature averages, for the pair and for its item over all shops.
PAIR_MONTHS, ITEM_MONTHS = (1, 3, 6, 12), (1, 3)


def _by_month(cells: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row per key with a map from month to units; its size is the number of months."""
    monthly = cells.groupBy(*keys, "date_block_num").agg(F.sum("item_cnt_month").alias("units"))
    return monthly.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("date_block_num", "units"))).alias(name))


def _units(months: str, block: Column) -> Column:
    return F.coalesce(F.try_element_at(F.col(months), block.cast("bigint")), F.lit(0.0))


def _features(block: Column) -> list[Column]:
    """What is known of a pair before ``block``."""
    return [F.lit(1.0)] + [
        sum((_units(months, block - k) for k in range(2, n + 1)), _units(months, block - 1)) / n
        for months, spans in (("pair_months", PAIR_MONTHS), ("item_months", ITEM_MONTHS))
        for n in spans
    ]


def _weights(history: DataFrame, block: int, months: int) -> np.ndarray:
    """Least-squares weights learned from the ``months`` months before ``block``."""
    past = history.withColumn("block", F.explode(F.sequence(F.lit(block - months), F.lit(block - 1))))
    values = past.select(*[x.alias(f"x{i}") for i, x in enumerate([*_features(F.col("block")), _units("pair_months", F.col("block"))])])
    n = len(values.columns)
    sums = values.agg(*[F.coalesce(F.sum(F.col(f"x{i}") * F.col(f"x{j}")), F.lit(0.0)) for i in range(n) for j in range(n)]).first()
    products = np.array(sums, float).reshape(n, n)
    return np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-9)[0]


def forecast_frame(cells: DataFrame, pairs: DataFrame, last_block: int = LAST_BLOCK, months: int = 6) -> DataFrame:
    """Two rows per row of ``pairs``: the back-test on ``last_block`` and the month after it.

    ``cells`` are the monthly cells of the cleaned sales.  Each forecast is
    learned from earlier months alone, is never negative, and exists for
    pairs and items without any sale.
    """
    merged = merge_shop_ids(pairs.withColumn("_shop", F.col("shop_id")), "shop_id", SHOP_MERGES)
    history = (
        merged.join(_by_month(cells, ["shop_id", "item_id"], "pair_months"), ["shop_id", "item_id"], "left")
        .join(_by_month(cells, ["item_id"], "item_months"), "item_id", "left")
        .select("ID", F.col("_shop").alias("shop_id"), "item_id", "pair_months", "item_months")
    )
    history = checkpoint_table(history, "forecast-history")
    rows = []
    for block in (last_block, last_block + 1):
        learned = _weights(history, block, months)
        forecast = sum((float(w) * x for w, x in zip(learned[1:], _features(F.lit(block))[1:], strict=True)), F.lit(float(learned[0])))
        actual = _units("pair_months", F.lit(block)) if block == last_block else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(block).cast("bigint").alias("date_block_num"), actual.alias("actual"), F.greatest(forecast, F.lit(0.0)).alias("forecast")))
    found = history.select("ID", "shop_id", "item_id", F.inline(F.array(*rows)))
    return found.select("ID", "date_block_num", "shop_id", "item_id", "actual", "forecast")


def forecast_next_month(spark: SparkSession, source: str) -> DataFrame:
    """Forecast units of every pair to score, with a back-test on the last month."""
    t = RetailTables(spark, source)
    cells = checkpoint_table(monthly_cells(clean_sales_frame(t.till_lines())), "forecast-cells")
    return forecast_frame(cells, t.test_pairs())
