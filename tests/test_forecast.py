"""Forecasts beat the simple guesses, use earlier months only and exist for every pair."""

import pytest
from pyspark.sql import functions as F

from tillpanel.operators.grid import monthly_cells
from tillpanel.plans.cleaning import clean_sales_frame
from tillpanel.plans.forecast import forecast_frame
from tillpanel.sources.files import checkpoint_table
from tillpanel.sources.tables import RetailTables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    t = RetailTables(spark, small_dir)
    return checkpoint_table(monthly_cells(clean_sales_frame(t.till_lines())), "test-cells"), t.test_pairs()


def test_back_test_beats_last_month_and_half_year_mean(tables):
    cells, pairs = tables
    found = [r for r in forecast_frame(cells, pairs).collect() if r["date_block_num"] == 33]
    merged = {0: 57, 1: 58, 10: 11, 39: 40}
    units = {(r["date_block_num"], r["shop_id"], r["item_id"]): r["item_cnt_month"] for r in cells.collect()}

    def past(r, block):
        return units.get((block, merged.get(r["shop_id"], r["shop_id"]), r["item_id"]), 0.0)

    def error(guess):
        return sum((guess(r) - r["actual"]) ** 2 for r in found)

    assert all(r["actual"] == past(r, 33) for r in found)
    own = error(lambda r: r["forecast"])
    assert own <= error(lambda r: past(r, 32))
    assert own <= error(lambda r: sum(past(r, b) for b in range(27, 33)) / 6)


def test_back_test_does_not_look_at_its_own_month(spark, tables):
    cells, pairs = tables
    pairs = pairs.limit(50).union(spark.createDataFrame([(-1, 0, -1)], pairs.schema))  # an item that never sold
    changed = cells.withColumn("item_cnt_month", F.when(F.col("date_block_num") == 33, 1000.0).otherwise(F.col("item_cnt_month")))
    before, after = ({(r["ID"], r["date_block_num"]): r["forecast"] for r in forecast_frame(c, pairs).collect()} for c in (cells, changed))
    assert len(before) == 2 * 51 and all(0 <= x < float("inf") for x in before.values())
    assert all(after[k] == pytest.approx(x) for k, x in before.items() if k[1] == 33)
