"""Prices over time: lasting levels, quantiles of any span of months, and what returns have to do with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpanel.functions.dates import parse_day_first
from tillpanel.operators import levels
from tillpanel.operators.aggregates import linear_fit
from tillpanel.operators.bootstrap import line_bands
from tillpanel.operators.cleaning import filter_years
from tillpanel.plans.cleaning import quality_clean
from tillpanel.sources.files import checkpoint_table
from tillpanel.sources.tables import RetailTables

#: Size of a summary; ranks are then off by about 0.3% of the prices.
SUMMARY = 1000
QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


def price_levels(spark: SparkSession, source: str, change_cost: int = 7) -> DataFrame:
    """The days on which each item's price level changed; a level is worth a change if it saves ``change_cost`` days."""
    lines = RetailTables(spark, source).sales().where("item_price > 0 AND NOT isnan(item_price)")
    lines = filter_years(lines.withColumn("date", parse_day_first("date"))).select("line_no", "item_id", "date", "item_price")
    return levels.price_levels(lines.distinct(), change_cost)


def price_summaries(sales: DataFrame, items: DataFrame) -> DataFrame:
    """(item_category_id, date_block_num, summary): a sketch of the prices of each category and month.

    Its size has a limit, however many lines there are.
    """
    priced = sales.where("item_price IS NOT NULL").join(items.select("item_id", "item_category_id"), "item_id")
    return priced.groupBy("item_category_id", "date_block_num").agg(F.kll_sketch_agg_double("item_price", F.lit(SUMMARY)).alias("summary"))


def quantiles_of_spans(summaries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Price quantiles of each category from any of ``blocks`` to any later one, from the summaries alone.

    For each first month, summaries are merged one after the other.
    """
    months = blocks.agg(F.array_sort(F.collect_set("date_block_num"))).scalar()
    keys = ["item_category_id", "last_block"]
    spans = summaries.select("item_category_id").distinct().withColumn("last_block", F.explode(months))
    spans = spans.join(summaries.withColumnRenamed("date_block_num", "last_block"), keys, "left")
    spans = spans.withColumn("first_block", F.explode(months)).where("first_block <= last_block")
    so_far = Window.partitionBy("item_category_id", "first_block").orderBy("last_block").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.withColumn("any", F.count("summary").over(so_far)).withColumn("merged", F.kll_merge_agg_double("summary").over(so_far)).where("any > 0")
    return merged.select(
        "item_category_id", "first_block", "last_block", F.kll_sketch_get_n_double("merged").alias("prices"),
        *[F.kll_sketch_get_quantile_double("merged", F.lit(p)).alias(name) for name, p in QUANTILES.items()],
    )


def price_quantiles_between(spark: SparkSession, source: str) -> DataFrame:
    """Price quantiles of each category for every span of months, from summaries saved once."""
    t = RetailTables(spark, source)
    summaries = checkpoint_table(price_summaries(t.sales(), t.items()), "price-summaries")
    months = checkpoint_table(t.sales().select("date_block_num").distinct(), "months")
    return quantiles_of_spans(summaries, months)


def returns_price_band(spark: SparkSession, source: str) -> DataFrame:
    """For each category, the line of returned units on price at 100 prices, with its 95% confidence band."""
    rows = quality_clean(spark, source).where("returns > 0 AND item_category_id IS NOT NULL")
    rows = checkpoint_table(rows.select("item_category_id", "item_price", "returns"), "returns")
    lines = linear_fit(rows, "item_price", "returns", by=("item_category_id",))
    bands = line_bands(rows, "item_category_id", "item_price", "returns").withColumnRenamed("at", "price")
    fit = F.col("intercept") + F.col("slope") * F.col("price")
    return bands.join(lines, "item_category_id").select(
        "item_category_id", "point", "price", "slope", "intercept", fit.alias("fit"), "low", "high", "n"
    )
