"""Worked cases for the id guard, samples of any size, wide matrices and the daily tables."""

import pytest
from oracle_check import compare, duck
from pyspark.sql import functions as F

from tillpanel.operators import grid
from tillpanel.operators.aggregates import pivot_long
from tillpanel.operators.cleaning import dedupe_first
from tillpanel.operators.grid import full_grid
from tillpanel.operators.ranking import sample_rows
from tillpanel.plans import analytics, cleaning, features

TYPES = "date string, date_block_num {0}, shop_id {0}, item_id {0}, item_price double, item_cnt_day double, line_no long"


@pytest.mark.parametrize("column", ["date_block_num", "shop_id", "item_id"])
@pytest.mark.parametrize("kind,good,bad", [("string", "57.0", "abc"), ("double", 57.0, 1.7)])
def test_ids_that_are_no_integers_stop_the_cleaning(spark, scratch, column, kind, good, bad):
    """The damaged ids are made up for the test."""
    rows = [("02.01.2013", good, good, good, 5.0, 1.0, i) for i in range(3)]
    table = spark.createDataFrame(rows, TYPES.format(kind))
    table.write.parquet(f"{scratch}/good/sales_train.parquet")
    assert [r.item_id for r in cleaning.clean_sales(spark, f"{scratch}/good").collect()] == [57]
    table.withColumn(column, F.when(F.col("line_no") > 0, F.lit(bad)).otherwise(F.col(column))).write.parquet(f"{scratch}/bad/sales_train.parquet")
    with pytest.raises(ValueError, match=f"2 rows have a null or non-integer {column}"):
        cleaning.clean_sales(spark, f"{scratch}/bad")


def test_samples_grow_by_adding_rows(spark):
    table = spark.range(150_000)
    small, large = (sample_rows(table, ["id"], n) for n in (99_999, 100_001))
    assert small.count() == 99_999 and large.count() == 100_001 and small.join(large, "id", "left_anti").count() == 0
    assert sample_rows(table.limit(7), ["id"], 9).count() == 7


def test_matrix_with_many_columns(spark):
    cells = spark.range(10_001).select(F.lit("a").alias("r"), F.col("id").cast("string").alias("c"), F.lit(1.0).alias("v"))
    out = pivot_long(cells.union(spark.createDataFrame([("b", "5", 2.0)], cells.schema)), "r", "c", "v")
    assert out.count() == 20_002 and out.agg(F.sum("v")).first()[0] == 10_003


def test_full_grid_has_every_combination(spark):
    cells = spark.createDataFrame([(0, 1, 7, 2.0, 9.0), (3, 2, 8, 1.0, 4.0)], "date_block_num long, shop_id long, item_id long, item_cnt_month double, item_price double")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in full_grid(cells).collect()}
    assert len(rows) == 8 and rows[0, 1, 7] == (2.0, 9.0) and rows[3, 2, 8] == (1.0, 4.0) and rows[0, 2, 7] == (0.0, None)


def test_large_grids_are_dealt_to_more_tasks(spark, monkeypatch):
    cells = spark.range(4000).selectExpr("id % 4 date_block_num", "id % 5 shop_id", "id div 20 item_id", "1D item_cnt_month", "2D item_price")
    monkeypatch.setattr(grid, "TASK_ROWS", 100)
    for found in (grid.full_grid(cells), grid.cumulative_grid(cells)):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and len(sizes) > 16 and max(sizes) < 400


def test_first_line_keeps_all_its_values(spark):
    rows = [(1, 5.0, None, 3), (1, None, 2.0, 2), (1, 7.0, 7.0, None), (None, 1.0, 1.0, None)]
    lines = spark.createDataFrame(rows, "item_id long, item_price double, item_cnt_day double, line_no long")
    assert {tuple(r) for r in dedupe_first(lines, ["item_id"]).collect()} == {rows[1], rows[3]}
    assert "Sort [" not in dedupe_first(lines, ["item_id"])._jdf.queryExecution().toString()


def test_daily_item_and_shop_tables(spark, small_dir):
    clean, daily = cleaning.clean_sales(spark, small_dir), cleaning.daily_sales(spark, small_dir)
    total = F.sum("item_cnt_day")
    assert daily.count() == clean.count() and daily.agg(total).first()[0] == pytest.approx(clean.agg(total).first()[0])
    assert features.item_price_stats(spark, small_dir).where("item_min_price > item_max_price or price_range < 0").count() == 0
    shops = analytics.price_volume_by_shop(spark, small_dir).agg(F.sum("total_units")).first()[0]
    assert shops == pytest.approx(analytics.block_totals(spark, small_dir).agg(F.sum(F.col(analytics.block_totals(spark, small_dir).columns[-1]))).first()[0])


def test_category_names_match_sql(spark, small_dir):
    assert compare(analytics.category_names(spark, small_dir), duck(small_dir), analytics.CATEGORY_NAMES_SQL) == []


def test_a_bad_month_in_a_repeated_line_is_counted(spark):
    """The first line of the key is fine."""
    lines = [("1.1.2013", "0", 1, 1, 5.0, 1.0, 1), ("01.01.2013", "x", 1, 1, 5.0, 1.0, 2), ("2.1.2013", None, 1, 1, 5.0, 1.0, 3)]
    sales = spark.createDataFrame(
        lines, "date string, date_block_num string, shop_id long, item_id long, item_price double, item_cnt_day double, line_no long"
    )
    with pytest.raises(ValueError, match="2 rows have a null or non-integer date_block_num"):
        cleaning.clean_sales_frame(sales)
