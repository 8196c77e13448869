"""Similar names, prices in force, spells, line history, price levels, spans and bands on small tables made up here."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpanel.operators.asof import in_force
from tillpanel.operators.bootstrap import line_bands
from tillpanel.operators.levels import best_levels, price_levels
from tillpanel.operators.similarity import name_pieces, similar_names, words_only
from tillpanel.operators.spells import spells
from tillpanel.plans.prices import QUANTILES, price_summaries, quantiles_of_spans
from tillpanel.streaming import read_silences, run_to_end, sales_stream, selling_days_query

DAY = dt.date(2013, 1, 1)
SALES = "date string, date_block_num bigint, shop_id bigint, item_id bigint, item_price double, item_cnt_day double, line_no bigint"


def day(n):
    return DAY + dt.timedelta(n)


def test_similar_names_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    towns, kinds = ["Alder", "Birch", "Cedar Hill", "ёлка"], ["Mall", "mall!", "Market", "TC \"North\"", "tc north"]
    names = [f"{rng.choice(towns)}  {rng.choice(kinds)} {rng.integers(1, 4)}" for _ in range(60)] + ["", None, "ab", "AB!", "---", "Abcd", "abc-d"]
    shops = spark.createDataFrame(list(enumerate(names)), "shop_id long, shop_name string")
    rows = shops.select("shop_id", name_pieces(words_only("shop_name")).alias("p")).collect()
    sets = {r.shop_id: set(r.p or []) for r in rows}
    assert sets[len(names) - 2] == {"abc", "bcd"} and sets[len(names) - 1] == {"abc", "bc ", "c d"}
    for least in (0.25, 0.65, 1.0):
        want = {}
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] | sets[b])
            if both and len(sets[a] & sets[b]) / both >= least:
                want[a, b] = len(sets[a] & sets[b]) / both
        assert {(r.id, r.other_id): r.similarity for r in similar_names(shops, "shop_id", "shop_name", least).collect()} == want


def test_price_in_force_is_the_latest_known_on_the_day(spark):
    facts = [(1, day(0), 1, 10.0), (1, day(0), 2, 11.0), (1, day(5), 1, 12.0), (2, day(3), 9, 20.0)]
    facts = spark.createDataFrame(facts, "item_id int, date date, line_no int, item_price double")
    asked = [(1, day(-1)), (1, day(0)), (1, day(4)), (1, day(4)), (1, day(9)), (2, day(2)), (3, day(2))]
    found = in_force(facts, spark.createDataFrame(asked, "item_id int, date date"), ["item_id"], "date", "line_no", "item_price")
    assert sorted((r.item_id, r.date, r.item_price, r.since) for r in found.collect()) == [
        (1, day(-1), None, None), (1, day(0), 11.0, day(0)), (1, day(4), 11.0, day(0)), (1, day(9), 12.0, day(5)), (2, day(2), None, None), (3, day(2), None, None),
    ]


def test_spells_are_cut_at_gaps(spark):
    cells = spark.createDataFrame([(1, b, 1.0) for b in (3, 4, 7)] + [(2, 0, 5.0)], "item_id int, b int, units double")
    found = spells(cells, ["item_id"], "b", F.sum("units"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 3, 4, 2.0, 2), (1, 7, 7, 1.0, None), (2, 0, 0, 5.0, None)]


def test_levels_are_the_best_of_all_choices():
    rng = np.random.default_rng(6)
    for _ in range(150):
        prices, cost = rng.integers(1, 4, rng.integers(1, 7)).astype(float), int(rng.integers(0, 4))
        choices = itertools.product(sorted(set(prices)), repeat=len(prices))
        total = lambda c: sum(a != b for a, b in zip(c, prices)) + cost * sum(a != b for a, b in itertools.pairwise(c))
        assert tuple(best_levels(prices, cost)) == min(choices, key=lambda c: (total(c), c))


def test_levels_of_a_long_series_need_no_table_of_days_and_prices():
    """A number for each day and price would take 300 GB here."""
    prices = np.arange(200_000.0)
    prices[:20], prices[150_000:] = 0.0, 150_000.0
    assert best_levels(prices, 7).tolist() == [0.0] * 150_000 + [150_000.0] * 50_000


def test_short_discounts_leave_the_level(spark):
    prices = [10.0] * 9 + [7.0] * 3 + [10.0] * 9 + [12.0] * 8
    lines = [(1, day(2 * i), p) for i, p in enumerate(prices)] + [(1, day(0), 8.0), (1, day(2), 99.0), (1, day(2), 10.0), (2, day(1), 1.0)]
    found = price_levels(spark.createDataFrame(lines, "item_id long, date date, item_price double")).collect()
    assert sorted(tuple(r) for r in found) == [(1, day(0), day(40), 10.0, 21, 4), (1, day(42), day(56), 12.0, 8, 0), (2, day(1), day(1), 1.0, 1, 0)]


def test_spans_are_answered_from_summaries(spark):
    rng = np.random.default_rng(7)
    lines = [(int(i), int(b), float(p)) for i, b, p in zip(rng.integers(0, 3, 30_000), rng.choice([1, 2, 5], 30_000), rng.gamma(2, 300, 30_000))]
    lines = [x for x in lines if (x[0], x[1]) != (2, 1)] + [(9, 1, 1.0), (1, 1, None)]
    sales = spark.createDataFrame(lines, "item_id long, date_block_num long, item_price double")
    items = spark.createDataFrame([(i, i) for i in range(3)], "item_id long, item_category_id long")
    found = quantiles_of_spans(price_summaries(sales, items), sales).collect()
    assert len(found) == 6 + 6 + 5
    for r in found:
        own = np.array([p for i, b, p in lines if i == r.item_category_id and r.first_block <= b <= r.last_block and p is not None])
        assert r.prices == len(own)
        for name, p in QUANTILES.items():
            assert (own < r[name]).mean() <= p + 0.01 and (own <= r[name]).mean() >= p - 0.01


def test_bands_match_lines_fitted_to_drawn_rows(spark):
    rng = np.random.default_rng(8)
    x = rng.gamma(2, 400, 300).round(2)
    y = 1 + x / 1000 + rng.exponential(1, 300)
    rows = [(1, float(a), float(b)) for a, b in zip(x, y)] + [(2, 5.0, 1.0), (2, 5.0, 3.0)]
    found = line_bands(spark.createDataFrame(rows, "c long, x double, y double"), "c", "x", "y").orderBy("point").collect()
    at = np.linspace(x.min(), x.max(), 100)
    lines = []
    for _ in range(4000):
        drawn = rng.integers(0, 300, 300)
        lines.append(np.polyval(np.polyfit(x[drawn], y[drawn], 1), at))
    low, high = np.quantile(lines, [0.025, 0.975], axis=0)
    assert [r.c for r in found] == [1] * 100
    np.testing.assert_allclose([r["at"] for r in found], at)
    assert (np.abs([r.low for r in found] - low) < 0.2 * (high - low)).all()
    assert (np.abs([r.high for r in found] - high) < 0.2 * (high - low)).all()


def test_late_lines_split_a_reported_silence(spark, scratch):
    def send(*days):
        lines = [(f"{day(d):%d.%m.%Y}", 0, shop, 1, 1.0, 1.0, d) for shop, d in days]
        spark.createDataFrame(lines, SALES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_to_end(selling_days_query(sales_stream(spark, f"{scratch}/in"), f"{scratch}/progress", f"{scratch}/out"))
        return sorted(tuple(r) for r in read_silences(spark, f"{scratch}/out").collect())

    assert send((0, 0), (2, 0), (2, 20)) == [(2, day(0), day(20), 19), (57, day(0), None, 20)]
    assert send((2, 12), (57, 8)) == [(2, day(0), day(12), 11), (2, day(12), day(20), 7), (57, day(0), day(8), 7), (57, day(8), None, 12)]


@pytest.mark.parametrize("rows", [[], [(1, "x")]])
def test_names_without_a_partner_give_no_pairs(spark, rows):
    assert similar_names(spark.createDataFrame(rows, "shop_id long, shop_name string"), "shop_id", "shop_name", 0.5).count() == 0
