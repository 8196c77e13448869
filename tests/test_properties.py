"""Laws the panels and series must satisfy, checked on the shipped tables."""

from pyspark.sql import functions as F

from tillpanel.operators import grid as G
from tillpanel.operators import timeseries as TS
from tillpanel.operators.ranking import sample_rows
from tillpanel.plans import analytics, features
from tillpanel.plans.cleaning import clean_sales_frame
from tillpanel.sources.tables import RetailTables


def _cells(spark, folder):
    return G.monthly_cells(clean_sales_frame(RetailTables(spark, folder).sales()))


def test_grids_have_unique_keys_and_keep_every_unit(spark, odd_dir):
    cells = _cells(spark, odd_dir)
    total = cells.agg(F.sum("item_cnt_month")).first()[0]
    for grid in (G.cumulative_grid(cells), G.full_grid(cells)):
        assert grid.count() == grid.select(*G.CELL_KEY).distinct().count()
        assert abs(grid.agg(F.sum("item_cnt_month")).first()[0] - total) < 1e-6
        assert grid.join(cells, list(G.CELL_KEY), "left_anti").count() == grid.count() - cells.count()


def test_full_grid_is_the_product_of_its_keys(spark, odd_dir):
    cells = _cells(spark, odd_dir)
    n = 1
    for k in G.CELL_KEY:
        n *= cells.select(k).distinct().count()
    assert G.full_grid(cells).count() == n


def test_panel_does_not_depend_on_input_partitioning(spark, small_dir):
    t = RetailTables(spark, small_dir)
    clean = clean_sales_frame(t.sales())
    a = features.build_features_frame(clean, t.items(), t.categories(), t.shops())
    b = features.build_features_frame(clean.repartition(3, "date"), t.items(), t.categories(), t.shops())
    # Sums of doubles depend on their order in the last bits only.
    a, b = (x.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in x.dtypes]) for x in (a, b))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_decomposition_adds_up(spark, odd_dir):
    out = analytics.decompose_by_category(spark, odd_dir)
    bad = out.where(F.col("trend").isNotNull() & (F.abs(F.col("trend") + F.col("seasonal") + F.col("residual") - F.col("total_units")) > 1e-6))
    assert bad.count() == 0


def test_series_per_shop_equal_the_single_series_of_that_shop(spark, odd_dir):
    sales = RetailTables(spark, odd_dir).sales()
    by_shop = TS.autocorrelation(analytics.monthly_series_frame(sales, ["shop_id"]), ["shop_id"], "month", "total_units")
    shop = by_shop.select("shop_id").first()[0]
    alone = TS.autocorrelation(analytics.monthly_series_frame(sales.where(F.col("shop_id") == shop)), [], "month", "total_units")
    picked = by_shop.where(F.col("shop_id") == shop).drop("shop_id")
    assert picked.exceptAll(alone).count() == 0


def test_sample_is_fixed_by_seed_not_by_layout(spark, odd_dir):
    pv = analytics.price_volume_frame(RetailTables(spark, odd_dir).sales())
    keys = ["date_block_num", "item_id"]
    a = sample_rows(pv, keys, 500, 42)
    b = sample_rows(pv.repartition(7).orderBy(F.rand(3)), keys, 500, 42)
    c = sample_rows(pv, keys, 500, 7)
    assert a.count() == 500 and a.select(*keys).distinct().count() == 500
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0
    assert sample_rows(pv, keys, 10**9, 42).count() == pv.count()


def test_approximate_quantiles_stay_within_their_rank_error(spark, odd_dir):
    pv = analytics.price_volume_frame(RetailTables(spark, odd_dir).sales())
    row = analytics.price_volume_p95_approx(spark, odd_dir).first()
    for col, value in (("avg_price", row["p95_avg_price"]), ("total_units", row["p95_total_units"])):
        vals = pv.where(F.col(col).isNotNull())
        n = vals.count()
        below = vals.where(F.col(col) < value).count()
        at_most = vals.where(F.col(col) <= value).count()
        assert below - 0.01 * n <= 0.95 * n <= at_most + 0.01 * n


def test_approximate_clip_keeps_rows_and_keys(spark, odd_dir):
    exact = clean_sales_frame(RetailTables(spark, odd_dir).sales())
    approx = clean_sales_frame(RetailTables(spark, odd_dir).sales(), relative_error=0.001)
    keys = ["date", "shop_id", "item_id", "date_block_num"]
    assert exact.select(*keys).exceptAll(approx.select(*keys)).count() == 0
    assert exact.count() == approx.count()
