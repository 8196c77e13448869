"""Approximate box statistics against sorted values, and reading CSV exports."""

import bisect
from pathlib import Path

import pytest
from tillpanel.plans import quality
from tillpanel.plans.cleaning import clean_sales_frame
from tillpanel.sources.files import csv_scan
from tillpanel.sources.tables import SALES_COLUMNS, RetailTables


def test_approximate_quartiles_are_within_their_rank_error(spark, small_dir):
    lines = RetailTables(spark, small_dir).sales().select("item_cnt_day", "item_price").collect()
    found = {r["measure"]: r for r in quality.price_box_stats_approx(spark, small_dir).collect()}
    assert set(found) == {"item_cnt_day", "item_price"}
    for measure, r in found.items():
        values = sorted(x[measure] for x in lines if x[measure] is not None)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            first, last = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
            assert first <= last and first <= (p + 0.01) * len(values) + 1 and last >= (p - 0.01) * len(values)
        low, high = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        inside = [x for x in values if low <= x <= high]
        assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (inside[0], inside[-1], len(values) - len(inside))


def test_csv_exports_are_read_by_header_and_cleaned(spark, scratch):
    # A made-up export with its columns in another order and a quoted field.
    Path(f"{scratch}/sales.csv").write_text(
        "line_no,shop_id,date,date_block_num,item_id,item_price,item_cnt_day\n"
        '1,57.0,"02.01.2013",0,1,100.5,2\n'
        "2,57,2.1.2013,0,1,90,1\n"
    )
    columns = {n: "string" if n in ("date_block_num", "shop_id", "item_id") else t for n, t in SALES_COLUMNS.items()}
    rows = clean_sales_frame(csv_scan(spark, f"{scratch}/sales.csv", columns)).collect()
    assert [(str(r["date"]), r["shop_id"], r["item_id"], r["item_cnt_day"], r["item_price"]) for r in rows] == [("2013-01-02", 57, 1, 2.0, 100.5)]
    with pytest.raises(ValueError, match="missing columns"):
        csv_scan(spark, f"{scratch}/sales.csv", {"price": "double"})
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, f"{scratch}/none.csv")
