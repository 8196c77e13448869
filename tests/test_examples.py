"""Worked examples: small inputs built here, with results derived by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tillpanel.operators import grid as G
from tillpanel.operators import timeseries as TS
from tillpanel.plans.cleaning import clean_sales_frame, clean_sales_legacy_frame, cleaning_audit_frame
from tillpanel.plans.features import panel_features

SALES_DDL = (
    "date string, date_block_num bigint, shop_id bigint, item_id bigint, "
    "item_price double, item_cnt_day double, line_no bigint"
)

# Eight till lines exercising the shop merge, the dedupe order, returns,
# missing prices, a stray year and clipping (line_no = export position).
CLEANING_ROWS = [
    ("02.01.2013", 0, 0, 1, 100.0, 1.0, 1),
    ("02.01.2013", 0, 57, 1, 120.0, 3.0, 2),
    ("03.01.2013", 0, 2, 1, 100.0, -1.0, 3),
    ("03.01.2013", 0, 2, 1, 100.0, 2.0, 4),
    ("01.02.2013", 1, 2, 1, 200.0, 2.0, 5),
    ("05.02.2013", 1, 2, 2, None, 1.0, 6),
    ("31.12.2012", 0, 2, 2, 50.0, 1.0, 7),
    ("10.03.2013", 2, 10, 2, 300.0, 11.0, 8),
]


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_packaged_cleaning_merges_dedupes_then_clips(spark):
    out = clean_sales_frame(spark.createDataFrame(CLEANING_ROWS, SALES_DDL))
    got = rows_of(out, "date", "shop_id", "item_id", "item_cnt_day", "item_price")
    want = [
        (dt.date(2013, 1, 2), 57, 1, 1.02, 102.0),
        (dt.date(2013, 2, 1), 2, 1, 2.0, 200.0),
        (dt.date(2013, 3, 10), 11, 2, 10.82, 298.0),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert g[3] == pytest.approx(w[3]) and g[4] == pytest.approx(w[4])


def test_legacy_cleaning_filters_before_the_dedupe(spark):
    out = clean_sales_legacy_frame(spark.createDataFrame(CLEANING_ROWS, SALES_DDL))
    got = rows_of(out, "date", "shop_id", "item_id", "item_cnt_day", "item_price")
    assert got == [
        (dt.date(2013, 1, 2), 0, 1, 1.0, 100.0),
        (dt.date(2013, 1, 2), 57, 1, 3.0, 120.0),
        (dt.date(2013, 1, 3), 2, 1, 2.0, 100.0),
        (dt.date(2013, 2, 1), 2, 1, 2.0, 200.0),
        (dt.date(2013, 3, 10), 10, 2, 11.0, 300.0),
    ]


def test_cleaning_audit_counts_every_line_once(spark):
    audit = {r["reason"]: r["rows"] for r in cleaning_audit_frame(spark.createDataFrame(CLEANING_ROWS, SALES_DDL)).collect()}
    assert audit == {"duplicate": 2, "negative": 2, "outside_years": 1, "kept": 3}


@pytest.mark.parametrize(
    "bad",
    [
        ("31.02.2013", "0", "2", "1", 10.0, 1.0, 9),
        ("03.01.2013", "0", "2", "abc", 10.0, 1.0, 9),
    ],
)
def test_unparsable_date_or_id_fails_with_a_count(spark, bad):
    text_rows = [(r[0], str(r[1]), str(r[2]), str(r[3]), r[4], r[5], r[6]) for r in CLEANING_ROWS] + [bad]
    ddl = "date string, date_block_num string, shop_id string, item_id string, item_price double, item_cnt_day double, line_no bigint"
    with pytest.raises(ValueError, match="1 rows"):
        clean_sales_frame(spark.createDataFrame(text_rows, ddl))


# Daily rows of one item: (block, shop, price, qty).
FEATURE_DAYS = [(0, 2, 10.0, 1.0), (0, 2, 20.0, 2.0), (1, 2, 20.0, 5.0), (3, 2, 20.0, 2.0), (4, 2, 25.0, 4.0), (2, 3, 30.0, 6.0)]
DAILY_DDL = "date_block_num bigint, shop_id bigint, item_id bigint, item_price double, item_cnt_day double"


def _daily(spark, days):
    return spark.createDataFrame([(b, s, 1, p, q) for b, s, p, q in days], DAILY_DDL)


def test_cumulative_panel_features(spark):
    panel = panel_features(G.cumulative_grid(G.monthly_cells(_daily(spark, FEATURE_DAYS))))
    got = rows_of(
        panel, "shop_id", "date_block_num", "item_cnt_month", "item_price", "item_cnt_month_lag_1",
        "rolling_median_3", "price_change", "price_increasing",
    )
    assert got == [
        (2, 0, 3.0, 15.0, 0.0, 0.0, 0.0, False),
        (2, 1, 5.0, 20.0, 3.0, 0.0, 5.0, True),
        (2, 2, 0.0, 0.0, 5.0, 0.0, -20.0, False),
        (2, 3, 2.0, 20.0, 0.0, 3.0, 20.0, True),
        (2, 4, 4.0, 25.0, 2.0, 2.0, 5.0, True),
        (3, 2, 6.0, 30.0, 0.0, 0.0, 0.0, False),
        (3, 3, 0.0, 0.0, 6.0, 0.0, -30.0, False),
        (3, 4, 0.0, 0.0, 0.0, 0.0, 0.0, False),
    ]
    for r in panel.collect():
        assert r["item_avg_sales_month_lag1"] == pytest.approx(20 / 7)
        assert r["item_min_price"] == 0.0 and r["item_max_price"] == 30.0


def test_a_month_without_sales_is_skipped_by_the_lags(spark):
    days = [d for d in FEATURE_DAYS if d[1] != 3]
    panel = panel_features(G.cumulative_grid(G.monthly_cells(_daily(spark, days))))
    lag = {r["date_block_num"]: r["item_cnt_month_lag_1"] for r in panel.collect()}
    assert 2 not in lag and lag[3] == 5.0


def _series(spark, values, by=None):
    rows = [((by or 0), dt.date(2013 + t // 12, t % 12 + 1, 1), float(v)) for t, v in enumerate(values)]
    return spark.createDataFrame(rows, "k bigint, month date, total_units double")


def test_moving_average(spark):
    out = TS.moving_average(_series(spark, [1, 2, 3, 4]), [], "month", "total_units", 3)
    assert [r["moving_avg"] for r in out.orderBy("month").collect()] == [None, None, 2.0, 3.0]


def test_seasonal_decompose_recovers_trend_and_season(spark):
    season_part = [11.0] + [-1.0] * 11
    values = [t + season_part[t % 12] for t in range(24)]
    out = TS.seasonal_decompose(_series(spark, values), [], "month", "total_units", 12).orderBy("month").collect()
    for t, r in enumerate(out):
        assert r["seasonal"] == pytest.approx(season_part[t % 12])
        if 6 <= t <= 17:
            assert r["trend"] == pytest.approx(t) and r["residual"] == pytest.approx(0.0, abs=1e-9)
        else:
            assert r["trend"] is None and r["residual"] is None


def test_short_series_gets_null_parts(spark):
    out = TS.seasonal_decompose(_series(spark, range(23)), [], "month", "total_units", 12).collect()
    assert all(r["trend"] is None and r["seasonal"] is None for r in out)


def test_autocorrelation(spark):
    out = TS.autocorrelation(_series(spark, [1, 2, 3, 4]), [], "month", "total_units").orderBy("lag").collect()
    assert [round(r["acf"], 6) for r in out] == [0.25, -0.3, -0.45, 0.0]
    assert out[0]["band95"] == pytest.approx(1.959964 / 2)
    flat = TS.autocorrelation(_series(spark, [5, 5, 5]), [], "month", "total_units").collect()
    assert all(r["acf"] is None for r in flat)


def test_log_of_minus_one_is_missing(spark):
    assert spark.range(1).select(F.log1p(F.lit(-1.0))).first()[0] is None
    assert math.isclose(spark.range(1).select(F.log1p(F.lit(1.0))).first()[0], math.log(2))
