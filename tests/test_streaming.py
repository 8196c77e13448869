"""Streaming jobs survive stops and restarts and end at the batch answer."""

from pathlib import Path

from pyspark.sql import functions as F

from tillpanel.streaming import (
    block_totals_query,
    daily_sales_query,
    first_lines_query,
    read_block_totals,
    read_daily_sales,
    read_first_lines,
    run_to_end,
    sales_stream,
)

DDL = "date string, date_block_num bigint, shop_id bigint, item_id bigint, item_price double, item_cnt_day double, line_no bigint"

# Made-up till lines: a re-sent copy (line 2), a return, a merged shop id (0 -> 57),
# a null quantity and a late line for an old day (line 6).
LINES = [
    ("02.01.2013", 0, 0, 1, 100.0, 2.0, 1),
    ("02.01.2013", 0, 57, 1, 100.0, 1.0, 2),
    ("02.01.2013", 0, 57, 1, 100.0, 1.0, 2),
    ("3.1.2013", 0, 2, 1, 100.0, -1.0, 3),
    ("01.02.2013", 1, 2, 1, 90.0, None, 4),
    ("01.02.2013", 1, 2, 2, 90.0, 4.0, 5),
    ("02.01.2013", 0, 0, 1, 100.0, 5.0, 6),
]


def _deliver(spark, landing, batches, start, checkpoint, output):
    for part in batches:
        spark.createDataFrame(part, DDL).coalesce(1).write.mode("append").parquet(landing)
        run_to_end(start(sales_stream(spark, landing), checkpoint, output))


def test_daily_sales_stream_restarts_and_matches_batch(spark, scratch):
    # Line 2 is sent again in the last delivery, and once more alone.
    batches = [LINES[:3], LINES[3:5], LINES[5:] + LINES[1:2], LINES[1:2]]
    _deliver(spark, f"{scratch}/in", batches, daily_sales_query, f"{scratch}/ck", f"{scratch}/out")
    got = {(str(r["date"]), r["shop_id"], r["item_id"]): (r["units"], r["lines"]) for r in read_daily_sales(spark, f"{scratch}/out").collect()}
    assert got == {
        ("2013-01-02", 57, 1): (8.0, 3),
        ("2013-01-03", 2, 1): (-1.0, 1),
        ("2013-02-01", 2, 1): (0.0, 1),
        ("2013-02-01", 2, 2): (4.0, 1),
    }
    stateful = [d for d in Path(f"{scratch}/ck").rglob("*") if d.name == "state"]
    assert not stateful, "line numbers must not be held as state"


def test_block_totals_stream_updates_old_blocks(spark, scratch):
    batches = [LINES[:4], LINES[4:6], LINES[6:]]
    _deliver(spark, f"{scratch}/in", batches, block_totals_query, f"{scratch}/ck", f"{scratch}/out")
    got = {r["date_block_num"]: r["total_units"] for r in read_block_totals(spark, f"{scratch}/out").collect()}
    assert got == {0: 8.0, 1: 4.0}


def test_first_lines_stream_emits_each_key_once(spark, scratch):
    batches = [LINES[:2], LINES[2:4], LINES[4:]]
    _deliver(spark, f"{scratch}/in", batches, first_lines_query, f"{scratch}/ck", f"{scratch}/out")
    got = read_first_lines(spark, f"{scratch}/out")
    assert got.count() == got.select("date", "shop_id", "item_id").distinct().count() == 4
    first = got.where((F.col("shop_id") == 57) & (F.col("item_id") == 1)).first()
    assert first["line_no"] == 1 and first["item_cnt_day"] == 2.0
