"""Rankings and summaries of a small chain whose results are worked out by hand."""

import numpy as np
import pytest

from tillpanel.plans import analytics, cleaning

# A made-up chain.  Shops 0 and 57 are one shop; line 6 was sent twice.
LINES = [
    ("01.01.2013", 0, 0, 10, 100.0, 2.0, 1),
    ("01.01.2013", 0, 57, 10, 100.0, -1.0, 2),
    ("05.02.2013", 1, 2, 10, 200.0, 3.0, 3),
    ("05.02.2013", 1, 2, 11, 50.0, 4.0, 4),
    ("6.2.2013", 1, 2, 11, 70.0, -2.0, 5),
    ("07.01.2014", 12, 57, 12, 10.0, 1.0, 6),
    ("07.01.2014", 12, 57, 12, 10.0, 1.0, 6),
    ("07.01.2014", 12, 57, 11, 60000.0, None, 7),
]
TABLES = {
    "sales_train": (
        LINES,
        "date string, date_block_num long, shop_id long, item_id long, item_price double, item_cnt_day double, line_no long",
    ),
    "item_catalog": ([(10, "Chess", 1), (11, "Drum", 2), (12, "Card", 3)], "item_id long, item_name string, item_category_id long"),
    "item_categories": ([(1, "Games"), (2, "Music"), (3, "Gifts")], "item_category_id long, item_category_name string"),
    "shops": ([(0, "North"), (57, "North!"), (2, "South"), (5, "West")], "shop_id long, shop_name string"),
}


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("chain"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    analytics.top_items: [(1, 10, 4.0, "Chess", "Games"), (2, 11, 2.0, "Drum", "Music"), (3, 12, 2.0, "Card", "Gifts")],
    analytics.best_and_worst_items: [
        ("bottom", 1, 11, 2.0), ("bottom", 2, 12, 2.0), ("bottom", 3, 10, 4.0),
        ("top", 1, 10, 4.0), ("top", 2, 11, 2.0), ("top", 3, 12, 2.0),
    ],
    analytics.best_and_worst_shops: [
        ("bottom", 1, 57, "North!", 1.0), ("bottom", 2, 0, "North", 2.0), ("bottom", 3, 2, "South", 5.0),
        ("top", 1, 2, "South", 5.0), ("top", 2, 0, "North", 2.0), ("top", 3, 57, "North!", 1.0),
    ],
    analytics.top_categories: [(1, "Games", 4.0), (2, "Gifts", 2.0), (3, "Music", 2.0)],
    analytics.top_categories_by_price: [(1, "Music", 20040.0), (2, "Games", pytest.approx(400 / 3)), (3, "Gifts", 10.0)],
    analytics.top_categories_per_shop: [
        ("North", 1, "Games", 2.0), ("North!", 1, "Gifts", 2.0), ("North!", 2, "Music", 0.0), ("North!", 3, "Games", -1.0),
        ("South", 1, "Games", 3.0), ("South", 2, "Music", 2.0),
    ],
    analytics.missing_top_categories: [("North", "Gifts"), ("North", "Music"), ("South", "Gifts")],
    analytics.category_shop_pivot: [
        ("Games", "North", 2.0), ("Games", "North!", -1.0), ("Games", "South", 3.0),
        ("Gifts", "North", 0.0), ("Gifts", "North!", 2.0), ("Gifts", "South", 0.0),
        ("Music", "North", 0.0), ("Music", "North!", 0.0), ("Music", "South", 2.0),
    ],
    analytics.seasonal_profile: [
        ("Games", 0.5, 3.0, *[0.0] * 10), ("Gifts", 1.0, 0.0, *[0.0] * 10), ("Music", 0.0, 1.0, *[0.0] * 10),
    ],
    analytics.returns_by_shop: [(2, 1, 2.0, 2, pytest.approx(1 / 3)), (57, 1, 1.0, 3, 0.25)],
    analytics.returns_price_fit: [(pytest.approx(-1 / 30), pytest.approx(13 / 3), 2)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_results_worked_out_by_hand(spark, chain, job):
    assert sorted(map(tuple, job(spark, chain).collect())) == EXPECTED[job]


def test_correlation_and_percentiles_of_price_and_volume(spark, chain):
    price, units = [100.0, 200.0, 60.0, 10.0, 60000.0], [1.0, 3.0, 2.0, 2.0, 0.0]
    corr = {(r.x, r.y): r["corr"] for r in analytics.price_volume_corr(spark, chain).collect()}
    assert corr["avg_price", "total_units"] == corr["total_units", "avg_price"] == pytest.approx(np.corrcoef(price, units)[0, 1])
    assert corr["avg_price", "avg_price"] == corr["total_units", "total_units"] == 1
    assert tuple(analytics.price_volume_p95(spark, chain).first()) == pytest.approx((np.quantile(price, 0.95), np.quantile(units, 0.95)))


def test_quality_cleaning_sums_copies_and_caps_prices(spark, chain):
    got = {r.line_no: (r.shop_id, r.item_price, r.item_cnt_day, r.returns) for r in cleaning.quality_clean(spark, chain).collect()}
    assert got == {
        1: (57, 100.0, 2.0, 0.0), 2: (57, 100.0, -1.0, 1.0), 3: (2, 200.0, 3.0, 0.0), 4: (2, 50.0, 4.0, 0.0),
        5: (2, 70.0, -2.0, 2.0), 6: (57, 10.0, 2.0, 0.0), 7: (57, 50000.0, None, 0.0),
    }
    assert [r.line_no for r in analytics.rows_at_max_returns(spark, chain).collect()] == [5]
