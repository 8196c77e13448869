"""A till export in CSV files: names with odd characters, spread lines, a missing file."""

from pathlib import Path

import pytest

from tillpanel.plans.cleaning import clean_csv_export
from tillpanel.sources.files import csv_scan, csv_sink

#: Names made up for the test, with everything that CSV files treat in a special way.
NAMES = [
    'a,b', 'say "hi"', '"', '""', "back\\slash\\", 'mixed \\" end', "two\nlines", "\r\nreturn\r", "\ttab\t", "  outer  doubled  ", "NA", "null", "#x", "'", "Я;", ",", " ",
]


@pytest.fixture()
def export(spark, scratch):
    items = spark.createDataFrame([(i, n, i % 2) for i, n in enumerate(NAMES)], "item_id bigint, item_name string, item_category_id bigint")
    lines = [(f"{i % 9 + 1}.01.2013", 0, (0, 57)[i % 2], i, None if i == 3 else 10.0, None if i == 4 else 1.0, 100 - i) for i in range(len(NAMES) + 1)]
    lines += [("1.1.2013", 0, 57, 0, 99.0, 1.0, 1000), ("01.01.2013", 0, 0, 0, 77.0, 1.0, 5)]
    sales = spark.createDataFrame(
        lines, "date string, date_block_num bigint, shop_id bigint, item_id bigint, item_price double, item_cnt_day double, line_no bigint"
    )
    csv_sink(sales.repartition(3), f"{scratch}/sales_train.csv")
    csv_sink(items.repartition(2), f"{scratch}/item_catalog.csv")
    csv_sink(spark.createDataFrame([(0, "x, y")], "item_category_id bigint, item_category_name string"), f"{scratch}/item_categories.csv")
    csv_sink(spark.createDataFrame([(57, NAMES[5]), (0, "old")], "shop_id bigint, shop_name string"), f"{scratch}/shops.csv")
    return scratch


def test_names_come_back_unchanged(spark, export):
    rows = {r.item_id: r for r in clean_csv_export(spark, export, f"{export}/clean.csv").collect()}
    assert sorted(rows) == [i for i in range(len(NAMES) + 1) if i not in (3, 4)]
    for i, row in rows.items():
        assert row.item_name == (NAMES[i] if i < len(NAMES) else None)
        assert row.item_category_name == ("x, y" if i < len(NAMES) and i % 2 == 0 else None)
        assert (row.shop_id, row.shop_name) == (57, NAMES[5])
    assert rows[0].item_price > 50  # line 5 comes first, whatever file it is in
    saved = csv_scan(spark, f"{export}/clean.csv", {"item_id": "bigint", "item_name": "string"}, line_breaks=True)
    assert {r.item_id: r.item_name for r in saved.collect()} == {i: r.item_name for i, r in rows.items()}


def test_the_saved_export_is_compressed(spark, export):
    clean_csv_export(spark, export, f"{export}/clean.csv")
    files = list(Path(f"{export}/clean.csv").glob("part-*"))
    assert files and all(f.name.endswith(".csv.gz") for f in files)


@pytest.mark.parametrize("missing", ["sales_train", "item_catalog", "item_categories", "shops"])
def test_a_missing_file_is_named(spark, export, missing, tmp_path_factory):
    other = tmp_path_factory.mktemp("partial")
    for name in {"sales_train", "item_catalog", "item_categories", "shops"} - {missing}:
        (other / f"{name}.csv").symlink_to(f"{export}/{name}.csv")
    with pytest.raises(FileNotFoundError, match=f"{missing}.csv"):
        clean_csv_export(spark, str(other), f"{other}/clean.csv")
    assert not (other / "clean.csv").exists()
