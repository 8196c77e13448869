"""Exploratory analytics over the raw till export.

These questions look at the export as delivered: every line counts, copies
and returns included, shop ids unmerged.  Where a question needs names, the
lines are first summed per id (partial aggregation map-side) and only the
per-id totals meet the dimension tables, so the joins move a few rows per
item or shop instead of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpanel.functions.dates import month_start, strict_day_first
from tillpanel.functions.names import name_token
from tillpanel.functions.shops import merge_shop_ids
from tillpanel.operators import aggregates as A
from tillpanel.operators import ranking as R
from tillpanel.operators import timeseries as TS
from tillpanel.operators.profiling import box_stats, rows_at_max
from tillpanel.plans.cleaning import QUALITY_CLEAN_SQL, quality_clean_frame
from tillpanel.sources.files import checkpoint_table
from tillpanel.sources.tables import RetailTables


def _item_categories(t: RetailTables) -> DataFrame:
    """item_id -> item_category_id, item_category_name (null when the category is unlisted)."""
    return t.items().select("item_id", "item_category_id").join(
        t.categories().select("item_category_id", "item_category_name"), "item_category_id", "left"
    )


def _item_shop_units(sales: DataFrame) -> DataFrame:
    """Net units per (item, shop) of the raw lines."""
    return A.totals_by(sales, ["item_id", "shop_id"])


def _category_shop_units(t: RetailTables) -> DataFrame:
    """Net units per (category name, shop name); lines lacking either name are left out."""
    cats = _item_categories(t).where(F.col("item_category_name").isNotNull())
    shops = t.shops().where(F.col("shop_name").isNotNull())
    per = _item_shop_units(t.sales()).join(cats, "item_id").join(shops, "shop_id")
    return A.totals_by(per, ["item_category_name", "shop_name"], "total_units")


def _category_name_units(t: RetailTables) -> DataFrame:
    cats = _item_categories(t).where(F.col("item_category_name").isNotNull())
    per = A.totals_by(t.sales(), ["item_id"]).join(cats, "item_id")
    return A.totals_by(per, ["item_category_name"], "total_units")


# Totals ----------------------------------------------------------------------


def block_totals(spark: SparkSession, source: str) -> DataFrame:
    """Net units sold in each month block, every line as given."""
    return A.totals_by(RetailTables(spark, source).sales(), ["date_block_num"])


def category_totals_above(spark: SparkSession, source: str, threshold: float = 10000) -> DataFrame:
    """Categories whose net units exceed ``threshold``, with their names as given."""
    t = RetailTables(spark, source)
    per_item = A.totals_by(t.sales(), ["item_id"])
    per_cat = A.totals_by(per_item.join(t.items().select("item_id", "item_category_id"), "item_id"), ["item_category_id"], "total_units")
    return (
        per_cat.where(F.col("total_units") > F.lit(threshold))
        .join(t.categories().select("item_category_id", "item_category_name"), "item_category_id", "left")
        .select("item_category_id", "item_category_name", "total_units")
    )


def monthly_series_frame(sales: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Net units per calendar month of the sale date (optionally per ``by``); gaps not filled."""
    by = by or []
    lines = sales.withColumn("month", month_start(strict_day_first("date")))
    return A.totals_by(lines, [*by, "month"])


def monthly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Net units per calendar month, as one series."""
    return monthly_series_frame(RetailTables(spark, source).sales())


def item_totals(spark: SparkSession, source: str) -> DataFrame:
    """Net units per item that has lines, with the item's name as given."""
    t = RetailTables(spark, source)
    per_item = A.totals_by(t.sales(), ["item_id"])
    return per_item.join(t.items().select("item_id", "item_name"), "item_id", "left").select(
        "item_id", "item_name", "total_units"
    )


def shop_name_totals(spark: SparkSession, source: str) -> DataFrame:
    """Net units per shop name, raw shop ids, names compared exactly."""
    t = RetailTables(spark, source)
    per_shop = A.totals_by(t.sales(), ["shop_id"])
    return A.totals_by(per_shop.join(t.shops(), "shop_id"), ["shop_name"], "total_units")


def price_volume_frame(sales: DataFrame) -> DataFrame:
    return A.price_volume(sales)


def price_volume(spark: SparkSession, source: str) -> DataFrame:
    """Mean price and net units per month block and item."""
    return A.price_volume(RetailTables(spark, source).sales())


def price_volume_p95(spark: SparkSession, source: str) -> DataFrame:
    """Exact 95th percentile of mean price and of net units over the price-volume table."""
    pv = checkpoint_table(A.price_volume(RetailTables(spark, source).sales()), "price-volume")
    return A.column_quantiles(pv, ["avg_price", "total_units"], 0.95, ["p95_avg_price", "p95_total_units"])


def price_volume_p95_approx(spark: SparkSession, source: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate 95th percentiles of the price-volume table, within ``relative_error`` in rank."""
    pv = A.price_volume(RetailTables(spark, source).sales())
    return A.column_quantiles(
        pv, ["avg_price", "total_units"], 0.95, ["p95_avg_price", "p95_total_units"], relative_error=relative_error / 2
    )


def price_volume_corr(spark: SparkSession, source: str) -> DataFrame:
    """Pearson correlation matrix of mean price and net units."""
    pv = A.price_volume(RetailTables(spark, source).sales())
    return A.corr_matrix(pv, ["avg_price", "total_units"])


def shop_quantity_mean_std(spark: SparkSession, source: str) -> DataFrame:
    """Mean and sample standard deviation of line quantity per raw shop id."""
    return A.group_mean_std(RetailTables(spark, source).sales(), "shop_id", "item_cnt_day", ("mean_units", "std_units"))


def category_shop_pivot(spark: SparkSession, source: str) -> DataFrame:
    """Category x shop-name matrix of net units in long form, 0 for empty cells."""
    totals = _category_shop_units(RetailTables(spark, source))
    return A.pivot_long(totals, "item_category_name", "shop_name", "total_units").select(
        "item_category_name", "shop_name", F.col("total_units").cast("double")
    )


def seasonal_profile(spark: SparkSession, source: str) -> DataFrame:
    """Mean line quantity per category name in each calendar month (m_1..m_12), 0 where none."""
    t = RetailTables(spark, source)
    lines = t.sales().withColumn("_month", F.month(strict_day_first("date")))
    per = lines.groupBy("item_id", "_month").agg(
        F.sum("item_cnt_day").alias("_sum"), F.count("item_cnt_day").alias("_cnt"), F.count(F.lit(1)).alias("_lines")
    )
    cats = _item_categories(t).where(F.col("item_category_name").isNotNull())
    joined = per.join(cats, "item_id")
    by_month = joined.groupBy("item_category_name", "_month").agg(
        F.try_divide(F.sum("_sum"), F.sum("_cnt").cast("double")).alias("_mean")
    )
    return A.monthly_profile(by_month, "item_category_name", "_month", "_mean")


def category_shop_presence(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct (category name, shop name) with a sale line."""
    t = RetailTables(spark, source)
    pairs = t.sales().select("item_id", "shop_id").distinct()
    cats = _item_categories(t).where(F.col("item_category_name").isNotNull())
    shops = t.shops().where(F.col("shop_name").isNotNull())
    return pairs.join(cats, "item_id").join(shops, "shop_id").select("item_category_name", "shop_name").distinct()


def shop_cities_and_types(spark: SparkSession, source: str) -> DataFrame:
    """Distinct cities and shop types found in shop names."""
    shops = RetailTables(spark, source).shops()
    parts = shops.select(
        F.explode(
            F.array(
                F.struct(F.lit("city").alias("kind"), name_token("shop_name", 0).alias("value")),
                F.struct(F.lit("type").alias("kind"), name_token("shop_name", 1).alias("value")),
            )
        ).alias("p")
    )
    return parts.select("p.kind", "p.value").distinct()


def returns_by_shop(spark: SparkSession, source: str) -> DataFrame:
    """Return lines, returned units, sale lines and return rate per merged shop id."""
    sales = merge_shop_ids(RetailTables(spark, source).sales())
    q = F.col("item_cnt_day")
    out = sales.groupBy("shop_id").agg(
        F.count_if(q < 0).cast("bigint").alias("return_lines"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0.0)).alias("returned_units"),
        F.count_if(q > 0).cast("bigint").alias("sale_lines"),
    )
    return out.withColumn(
        "return_rate",
        F.try_divide(F.col("return_lines").cast("double"), (F.col("return_lines") + F.col("sale_lines")).cast("double")),
    )


def price_box_stats_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Price quartiles, whiskers and outlier counts for every category at once.

    Lines are first counted per (item, price), so the category join and the
    quantiles see one row per distinct price of an item, weighted by its count.
    """
    t = RetailTables(spark, source)
    counted = (
        t.sales().where(F.col("item_price").isNotNull())
        .groupBy("item_id", "item_price")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    joined = counted.join(t.items().select("item_id", "item_category_id"), "item_id")
    per_cat = joined.groupBy("item_category_id", "item_price").agg(F.sum("_w").alias("_w"))
    return box_stats(per_cat, ["item_category_id"], "item_price", weight="_w")


# Returns on quality-cleaned sales ---------------------------------------------


def _quality(t: RetailTables) -> DataFrame:
    return quality_clean_frame(t.sales(), t.items(), t.categories(), t.shops())


def returns_price_fit(spark: SparkSession, source: str) -> DataFrame:
    """Least-squares line of returned units on price over the return rows."""
    q = _quality(RetailTables(spark, source))
    return A.linear_fit(q.where(F.col("returns") > 0), "item_price", "returns")


def rows_at_max_returns(spark: SparkSession, source: str) -> DataFrame:
    """Rows of the quality-cleaned sales with the most returned units."""
    q = _quality(RetailTables(spark, source))
    return rows_at_max(q, "returns").select(
        "line_no", "date", "shop_id", "item_id", "item_price", "item_cnt_day", "returns", "item_name", "shop_name"
    )


# Rankings --------------------------------------------------------------------


def top_categories_by_price(spark: SparkSession, source: str, k: int = 30) -> DataFrame:
    """The ``k`` category names with the highest mean line price."""
    t = RetailTables(spark, source)
    per_item = t.sales().where(F.col("item_price").isNotNull()).groupBy("item_id").agg(
        F.sum("item_price").alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    cats = _item_categories(t).where(F.col("item_category_name").isNotNull())
    per_name = per_item.join(cats, "item_id").groupBy("item_category_name").agg(
        (F.sum("_s") / F.sum("_n")).alias("avg_price")
    )
    ranked = R.top_k(per_name, [F.col("avg_price").desc(), F.col("item_category_name").asc()], k)
    return ranked.select("rank", "item_category_name", "avg_price")


def top_items(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items by net units, with item and category names."""
    t = RetailTables(spark, source)
    per_item = A.totals_by(t.sales(), ["item_id"])
    ranked = R.top_k(per_item, [F.col("total_units").desc(), F.col("item_id").asc()], k)
    names = t.items().select("item_id", "item_name", "item_category_id").join(
        t.categories().select("item_category_id", "item_category_name"), "item_category_id", "left"
    )
    return ranked.join(names, "item_id", "left").select("rank", "item_id", "total_units", "item_name", "item_category_name")


def best_and_worst_items(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the most and the ``k`` with the fewest net units."""
    per_item = A.totals_by(RetailTables(spark, source).sales(), ["item_id"])
    return R.best_and_worst(per_item, "total_units", ["item_id"], k).select("side", "rank", "item_id", "total_units")


def best_and_worst_shops(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` shops with the most and the ``k`` with the fewest net units, raw ids."""
    t = RetailTables(spark, source)
    per_shop = A.totals_by(t.sales(), ["shop_id"]).join(t.shops(), "shop_id")
    return R.best_and_worst(per_shop, "total_units", ["shop_id"], k).select(
        "side", "rank", "shop_id", "shop_name", "total_units"
    )


def top_categories_frame(t: RetailTables, k: int = 10) -> DataFrame:
    per_name = _category_name_units(t)
    return R.top_k(per_name, [F.col("total_units").desc(), F.col("item_category_name").asc()], k).select(
        "rank", "item_category_name", "total_units"
    )


def top_categories(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling category names over the whole export."""
    return top_categories_frame(RetailTables(spark, source), k)


def top_categories_per_shop(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """For every shop name, its ``k`` best-selling category names."""
    totals = _category_shop_units(RetailTables(spark, source))
    ranked = R.top_k_per_group(
        totals, ["shop_name"], [F.col("total_units").desc(), F.col("item_category_name").asc()], k
    )
    return ranked.select("shop_name", "rank", "item_category_name", "total_units")


def missing_top_categories(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """For each shop name, the chain-wide top-``k`` categories it has never sold."""
    t = RetailTables(spark, source)
    top = top_categories_frame(t, k).agg(F.collect_list("item_category_name").alias("_top"))
    pairs = t.sales().select("item_id", "shop_id").distinct()
    shops = t.shops().where(F.col("shop_name").isNotNull())
    cats = _item_categories(t)
    with_names = pairs.join(shops, "shop_id").join(cats, "item_id", "left")
    shop_names = with_names.select("shop_name").distinct()
    assortment = with_names.where(F.col("item_category_name").isNotNull()).select("shop_name", "item_category_name").distinct()
    wanted = shop_names.select("shop_name", F.explode(top.scalar()).alias("item_category_name"))
    return wanted.join(assortment, ["shop_name", "item_category_name"], "left_anti")


def sample_sales(spark: SparkSession, source: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` price-volume rows drawn without replacement."""
    pv = A.price_volume(RetailTables(spark, source).sales())
    return R.sample_rows(pv, ["date_block_num", "item_id"], n, seed)


# Series ----------------------------------------------------------------------


def monthly_moving_average(spark: SparkSession, source: str, window: int = 3) -> DataFrame:
    """Trailing moving average of the chain's monthly net units."""
    series = monthly_series_frame(RetailTables(spark, source).sales())
    return TS.moving_average(series, [], "month", "total_units", window)


def moving_average_by_shop(spark: SparkSession, source: str, window: int = 3) -> DataFrame:
    """Trailing moving average of every shop's monthly net units, raw shop ids."""
    series = monthly_series_frame(RetailTables(spark, source).sales(), ["shop_id"])
    return TS.moving_average(series, ["shop_id"], "month", "total_units", window).select(
        "shop_id", "month", "total_units", "moving_avg"
    )


def monthly_seasonal_decompose(spark: SparkSession, source: str, period: int = 12) -> DataFrame:
    """Trend, seasonal and residual parts of the chain's monthly net units."""
    series = monthly_series_frame(RetailTables(spark, source).sales())
    return TS.seasonal_decompose(series, [], "month", "total_units", period).select(
        "month", "total_units", "trend", "seasonal", "residual"
    )


def decompose_by_category(spark: SparkSession, source: str, period: int = 12) -> DataFrame:
    """Seasonal decomposition of every item category's monthly net units."""
    t = RetailTables(spark, source)
    per_item = monthly_series_frame(t.sales(), ["item_id"])
    per_cat = A.totals_by(
        per_item.join(t.items().select("item_id", "item_category_id"), "item_id"),
        ["item_category_id", "month"],
        "total_units",
    )
    return TS.seasonal_decompose(per_cat, ["item_category_id"], "month", "total_units", period).select(
        "item_category_id", "month", "total_units", "trend", "seasonal", "residual"
    )


def monthly_autocorrelation(spark: SparkSession, source: str) -> DataFrame:
    """Autocorrelation of the chain's monthly net units at every lag."""
    series = monthly_series_frame(RetailTables(spark, source).sales())
    return TS.autocorrelation(series, [], "month", "total_units")


def autocorrelation_by_shop(spark: SparkSession, source: str) -> DataFrame:
    """Autocorrelation at every lag of each shop's monthly net units."""
    series = monthly_series_frame(RetailTables(spark, source).sales(), ["shop_id"])
    return TS.autocorrelation(series, ["shop_id"], "month", "total_units")


# Reference SQL (DuckDB, tables as views under their names) --------------------
# Each statement states what the job of the same name returns, written
# independently of the Spark plan, for comparison in the tests.

# Unicode white space, for DuckDB's regular expressions.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NOT_WS = WS.replace("[", "[^", 1)
DAY = "strptime(date, '%d.%m.%Y')"

BLOCK_TOTALS_SQL = """
SELECT date_block_num, CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units
FROM sales_train GROUP BY date_block_num
"""

CATEGORY_TOTALS_ABOVE_SQL = """
WITH t AS (
  SELECT i.item_category_id, CAST(coalesce(sum(s.item_cnt_day), 0) AS DOUBLE) AS total_units
  FROM sales_train s JOIN item_catalog i ON s.item_id = i.item_id
  GROUP BY i.item_category_id)
SELECT t.item_category_id, c.item_category_name, t.total_units
FROM t LEFT JOIN item_categories c ON t.item_category_id = c.item_category_id
WHERE t.total_units > 10000
"""

MONTHLY_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', {DAY}) AS DATE) AS month,
       CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units
FROM sales_train GROUP BY 1
"""

ITEM_TOTALS_SQL = """
WITH t AS (SELECT item_id, CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units
           FROM sales_train GROUP BY item_id)
SELECT t.item_id, i.item_name, t.total_units FROM t LEFT JOIN item_catalog i ON t.item_id = i.item_id
"""

SHOP_NAME_TOTALS_SQL = """
SELECT h.shop_name, CAST(coalesce(sum(s.item_cnt_day), 0) AS DOUBLE) AS total_units
FROM sales_train s JOIN shops h ON s.shop_id = h.shop_id GROUP BY h.shop_name
"""

PRICE_VOLUME_SQL = """
SELECT date_block_num, item_id, avg(item_price) AS avg_price,
       CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units
FROM sales_train GROUP BY date_block_num, item_id
"""

PRICE_VOLUME_BY_SHOP_SQL = PRICE_VOLUME_SQL.replace("item_id", "shop_id")

PRICE_VOLUME_P95_SQL = f"""
WITH pv AS ({PRICE_VOLUME_SQL})
SELECT quantile_cont(avg_price, 0.95) AS p95_avg_price, quantile_cont(total_units, 0.95) AS p95_total_units FROM pv
"""

PRICE_VOLUME_CORR_SQL = f"""
WITH pv AS ({PRICE_VOLUME_SQL}),
c AS (SELECT * FROM pv WHERE avg_price IS NOT NULL AND total_units IS NOT NULL),
s AS (SELECT count(*) AS n, var_pop(avg_price) AS va, var_pop(total_units) AS vt,
             corr(avg_price, total_units) AS r FROM c),
ok AS (SELECT n >= 2 AND va > 0 AND vt > 0 AS good, r FROM s)
SELECT 'avg_price' AS x, 'avg_price' AS y, CASE WHEN good THEN 1.0 END AS corr FROM ok
UNION ALL SELECT 'avg_price', 'total_units', CASE WHEN good THEN r END FROM ok
UNION ALL SELECT 'total_units', 'avg_price', CASE WHEN good THEN r END FROM ok
UNION ALL SELECT 'total_units', 'total_units', CASE WHEN good THEN 1.0 END FROM ok
"""

SHOP_QUANTITY_MEAN_STD_SQL = """
SELECT shop_id, avg(item_cnt_day) AS mean_units, stddev_samp(item_cnt_day) AS std_units
FROM sales_train WHERE item_cnt_day IS NOT NULL GROUP BY shop_id
"""

_NAMED_LINES = """
SELECT s.*, c.item_category_name, h.shop_name
FROM sales_train s
JOIN item_catalog i ON s.item_id = i.item_id
JOIN item_categories c ON i.item_category_id = c.item_category_id
JOIN shops h ON s.shop_id = h.shop_id
WHERE c.item_category_name IS NOT NULL AND h.shop_name IS NOT NULL
"""

CATEGORY_SHOP_PIVOT_SQL = f"""
WITH l AS ({_NAMED_LINES}),
t AS (SELECT item_category_name, shop_name, sum(item_cnt_day) AS u FROM l GROUP BY 1, 2),
cats AS (SELECT DISTINCT item_category_name FROM l),
sh AS (SELECT DISTINCT shop_name FROM l)
SELECT cats.item_category_name, sh.shop_name, CAST(coalesce(t.u, 0) AS DOUBLE) AS total_units
FROM cats CROSS JOIN sh
LEFT JOIN t ON t.item_category_name = cats.item_category_name AND t.shop_name = sh.shop_name
"""

SEASONAL_PROFILE_SQL = f"""
WITH l AS (
  SELECT c.item_category_name, month({DAY}) AS m, s.item_cnt_day AS q
  FROM sales_train s
  JOIN item_catalog i ON s.item_id = i.item_id
  JOIN item_categories c ON i.item_category_id = c.item_category_id
  WHERE c.item_category_name IS NOT NULL)
SELECT item_category_name,
""" + ",\n".join(
    f"  CAST(coalesce(avg(CASE WHEN m = {k} THEN q END), 0) AS DOUBLE) AS m_{k}" for k in range(1, 13)
) + """
FROM l GROUP BY item_category_name
"""

CATEGORY_SHOP_PRESENCE_SQL = f"""
SELECT DISTINCT item_category_name, shop_name FROM ({_NAMED_LINES})
"""

SHOP_CITIES_AND_TYPES_SQL = f"""
WITH t AS (SELECT regexp_extract_all(shop_name, '{NOT_WS}+') AS tok FROM shops)
SELECT DISTINCT 'city' AS kind, coalesce(tok[1], 'unknown') AS value FROM t
UNION
SELECT DISTINCT 'type' AS kind, coalesce(tok[2], 'unknown') AS value FROM t
"""

RETURNS_BY_SHOP_SQL = """
WITH s AS (
  SELECT CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END AS shop_id,
         item_cnt_day AS q
  FROM sales_train),
g AS (
  SELECT shop_id,
         CAST(count(*) FILTER (WHERE q < 0) AS BIGINT) AS return_lines,
         CAST(coalesce(sum(-q) FILTER (WHERE q < 0), 0) AS DOUBLE) AS returned_units,
         CAST(count(*) FILTER (WHERE q > 0) AS BIGINT) AS sale_lines
  FROM s GROUP BY shop_id)
SELECT *, CASE WHEN return_lines + sale_lines > 0
               THEN return_lines / (return_lines + sale_lines) END AS return_rate
FROM g
"""

PRICE_BOX_STATS_BY_CATEGORY_SQL = """
WITH l AS (
  SELECT i.item_category_id, s.item_price AS v
  FROM sales_train s JOIN item_catalog i ON s.item_id = i.item_id
  WHERE s.item_price IS NOT NULL),
q AS (
  SELECT item_category_id, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM l GROUP BY item_category_id),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.item_category_id, f.q1, f.median, f.q3,
       min(l.v) FILTER (WHERE l.v >= f.lo) AS lower_whisker,
       max(l.v) FILTER (WHERE l.v <= f.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS BIGINT) AS outliers
FROM l JOIN f ON l.item_category_id = f.item_category_id
GROUP BY f.item_category_id, f.q1, f.median, f.q3
"""

TOP_CATEGORIES_BY_PRICE_SQL = """
WITH g AS (
  SELECT c.item_category_name, avg(s.item_price) AS avg_price
  FROM sales_train s
  JOIN item_catalog i ON s.item_id = i.item_id
  JOIN item_categories c ON i.item_category_id = c.item_category_id
  WHERE s.item_price IS NOT NULL AND c.item_category_name IS NOT NULL
  GROUP BY c.item_category_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, item_category_name) AS INTEGER) AS rank, * FROM g)
SELECT rank, item_category_name, avg_price FROM r WHERE rank <= 30
"""

TOP_ITEMS_SQL = """
WITH g AS (SELECT item_id, CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units FROM sales_train GROUP BY item_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_units DESC, item_id) AS INTEGER) AS rank, * FROM g)
SELECT r.rank, r.item_id, r.total_units, i.item_name, c.item_category_name
FROM r LEFT JOIN item_catalog i ON r.item_id = i.item_id
LEFT JOIN item_categories c ON i.item_category_id = c.item_category_id
WHERE r.rank <= 10
"""

BEST_AND_WORST_ITEMS_SQL = """
WITH g AS (SELECT item_id, CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units FROM sales_train GROUP BY item_id),
t AS (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY total_units DESC, item_id) AS INTEGER) AS rank, item_id, total_units FROM g),
b AS (SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY total_units ASC, item_id) AS INTEGER) AS rank, item_id, total_units FROM g)
SELECT * FROM t WHERE rank <= 10 UNION ALL SELECT * FROM b WHERE rank <= 10
"""

BEST_AND_WORST_SHOPS_SQL = """
WITH g AS (
  SELECT s.shop_id, h.shop_name, CAST(coalesce(sum(s.item_cnt_day), 0) AS DOUBLE) AS total_units
  FROM sales_train s JOIN shops h ON s.shop_id = h.shop_id GROUP BY s.shop_id, h.shop_name),
t AS (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY total_units DESC, shop_id) AS INTEGER) AS rank, shop_id, shop_name, total_units FROM g),
b AS (SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY total_units ASC, shop_id) AS INTEGER) AS rank, shop_id, shop_name, total_units FROM g)
SELECT * FROM t WHERE rank <= 10 UNION ALL SELECT * FROM b WHERE rank <= 10
"""

_CATEGORY_NAME_TOTALS = """
SELECT c.item_category_name, CAST(coalesce(sum(s.item_cnt_day), 0) AS DOUBLE) AS total_units
FROM sales_train s
JOIN item_catalog i ON s.item_id = i.item_id
JOIN item_categories c ON i.item_category_id = c.item_category_id
WHERE c.item_category_name IS NOT NULL
GROUP BY c.item_category_name
"""

TOP_CATEGORIES_SQL = f"""
WITH g AS ({_CATEGORY_NAME_TOTALS}),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_units DESC, item_category_name COLLATE "C") AS INTEGER) AS rank, * FROM g)
SELECT rank, item_category_name, total_units FROM r WHERE rank <= 10
"""

TOP_CATEGORIES_PER_SHOP_SQL = f"""
WITH l AS ({_NAMED_LINES}),
g AS (SELECT shop_name, item_category_name, CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units
      FROM l GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (PARTITION BY shop_name ORDER BY total_units DESC, item_category_name COLLATE "C") AS INTEGER) AS rank, *
      FROM g)
SELECT shop_name, rank, item_category_name, total_units FROM r WHERE rank <= 10
"""

MISSING_TOP_CATEGORIES_SQL = f"""
WITH top AS (SELECT item_category_name FROM ({TOP_CATEGORIES_SQL})),
l AS (
  SELECT h.shop_name, c.item_category_name
  FROM sales_train s
  JOIN shops h ON s.shop_id = h.shop_id
  LEFT JOIN item_catalog i ON s.item_id = i.item_id
  LEFT JOIN item_categories c ON i.item_category_id = c.item_category_id
  WHERE h.shop_name IS NOT NULL),
sh AS (SELECT DISTINCT shop_name FROM l)
SELECT sh.shop_name, top.item_category_name
FROM sh CROSS JOIN top
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.shop_name = sh.shop_name AND l.item_category_name = top.item_category_name)
"""

_MONTHLY_SERIES = f"""
SELECT CAST(date_trunc('month', {DAY}) AS DATE) AS month, CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units
FROM sales_train GROUP BY 1
"""

_SHOP_MONTHLY_SERIES = f"""
SELECT shop_id, CAST(date_trunc('month', {DAY}) AS DATE) AS month, CAST(coalesce(sum(item_cnt_day), 0) AS DOUBLE) AS total_units
FROM sales_train GROUP BY 1, 2
"""

MONTHLY_MOVING_AVERAGE_SQL = f"""
WITH s AS ({_MONTHLY_SERIES})
SELECT month, total_units,
       CASE WHEN count(*) OVER w = 3 THEN avg(total_units) OVER w END AS moving_avg
FROM s WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGE_BY_SHOP_SQL = f"""
WITH s AS ({_SHOP_MONTHLY_SERIES})
SELECT shop_id, month, total_units,
       CASE WHEN count(*) OVER w = 3 THEN avg(total_units) OVER w END AS moving_avg
FROM s WINDOW w AS (PARTITION BY shop_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def decompose_sql(series: str, by: str | None) -> str:
    """Classical additive decomposition (period 12) of every series, by positions."""
    part = f"PARTITION BY {by}" if by else ""
    key = f"{by}, " if by else ""
    join_on = f"p.{by} = y.{by} AND " if by else ""
    group_phase = f"{by}, phase" if by else "phase"
    return f"""
WITH s AS ({series}),
x AS (
  SELECT *, row_number() OVER ({part} ORDER BY month) - 1 AS t, count(*) OVER ({part}) AS n,
         sum(total_units) OVER ({part} ORDER BY month ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING) AS s1,
         sum(total_units) OVER ({part} ORDER BY month ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING) AS s2
  FROM s),
y AS (
  SELECT *, t % 12 AS phase,
         CASE WHEN n >= 24 AND t >= 6 AND t <= n - 7 THEN (s1 + s2) / 24.0 END AS trend
  FROM x),
p AS (SELECT {key}phase, avg(total_units - trend) AS pm FROM y GROUP BY {group_phase}),
c AS (SELECT {key}avg(pm) AS centre FROM p {"GROUP BY " + by if by else ""}),
z AS (
  SELECT y.*, CASE WHEN y.n >= 24 THEN p.pm - c.centre END AS seasonal
  FROM y JOIN p ON {join_on}p.phase = y.phase
  {"JOIN c ON c." + by + " = y." + by if by else "CROSS JOIN c"})
SELECT {key}month, total_units, trend, seasonal, total_units - trend - seasonal AS residual FROM z
"""


MONTHLY_SEASONAL_DECOMPOSE_SQL = decompose_sql(_MONTHLY_SERIES, None)

DECOMPOSE_BY_CATEGORY_SQL = decompose_sql(
    f"""
SELECT i.item_category_id, CAST(date_trunc('month', strptime(s.date, '%d.%m.%Y')) AS DATE) AS month,
       CAST(coalesce(sum(s.item_cnt_day), 0) AS DOUBLE) AS total_units
FROM sales_train s JOIN item_catalog i ON s.item_id = i.item_id GROUP BY 1, 2
""",
    "item_category_id",
)


def autocorrelation_sql(series: str, by: str | None) -> str:
    """Brute-force autocorrelation: a self join of each series on its positions."""
    part = f"PARTITION BY {by}" if by else ""
    key = f"{by}, " if by else ""
    same = f"a.{by} = b.{by} AND " if by else ""
    same_l = f"l.{by} = x.{by} AND " if by else ""
    return f"""
WITH s AS ({series}),
x AS (SELECT *, row_number() OVER ({part} ORDER BY month) AS t, count(*) OVER ({part}) AS n,
             total_units - avg(total_units) OVER ({part}) AS c,
             max(total_units) OVER ({part}) > min(total_units) OVER ({part}) AS varies
      FROM s),
d AS (SELECT {key}n, any_value(varies) AS varies, sum(c * c) AS den FROM x GROUP BY {key}n),
lags AS (SELECT {key}n, varies, den, h FROM d, range(1, n + 1) r(h)),
num AS (SELECT {"a." + by + ", " if by else ""}b.t - a.t AS h, sum(a.c * b.c) AS s
        FROM x a JOIN x b ON {same}b.t > a.t GROUP BY {"a." + by + ", " if by else ""}b.t - a.t)
SELECT {"lags." + by + ", " if by else ""}CAST(lags.h AS INTEGER) AS lag,
       CASE WHEN lags.varies THEN coalesce(num.s, 0) / lags.den END AS acf,
       1.959964 / sqrt(lags.n) AS band95, 2.575829 / sqrt(lags.n) AS band99
FROM lags LEFT JOIN num ON {("num." + by + " = lags." + by + " AND ") if by else ""}num.h = lags.h
"""


MONTHLY_AUTOCORRELATION_SQL = autocorrelation_sql(_MONTHLY_SERIES, None)
AUTOCORRELATION_BY_SHOP_SQL = autocorrelation_sql(_SHOP_MONTHLY_SERIES, "shop_id")

RETURNS_PRICE_FIT_SQL = f"""
WITH q AS ({QUALITY_CLEAN_SQL}),
r AS (SELECT item_price AS x, returns AS y FROM q WHERE returns > 0),
s AS (SELECT count(*) AS n, var_pop(x) AS vx, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM r)
SELECT CASE WHEN n >= 2 AND vx > 0 THEN b END AS slope, CASE WHEN n >= 2 AND vx > 0 THEN a END AS intercept,
       CAST(n AS BIGINT) AS n
FROM s
"""

ROWS_AT_MAX_RETURNS_SQL = f"""
WITH q AS ({QUALITY_CLEAN_SQL})
SELECT line_no, date, shop_id, item_id, item_price, item_cnt_day, returns, item_name, shop_name
FROM q WHERE returns = (SELECT max(returns) FROM q)
"""


def price_volume_by_shop(spark: SparkSession, source: str) -> DataFrame:
    """Mean line price and net units per month and shop."""
    return RetailTables(spark, source).sales().groupBy("date_block_num", "shop_id").agg(
        F.avg("item_price").alias("avg_price"), F.coalesce(F.sum("item_cnt_day"), F.lit(0.0)).alias("total_units")
    )


#: Categories whose names the sales team looks up most.
LISTED_CATEGORIES = (19, 20, 23, 28, 30, 37, 40, 55, 71)


def category_names(spark: SparkSession, source: str, ids: tuple[int, ...] = LISTED_CATEGORIES) -> DataFrame:
    """Names, as given, of the listed categories that have any sales line, by ascending id."""
    t = RetailTables(spark, source)
    listed = t.items().where(F.col("item_category_id").isin(*ids)).select("item_id", "item_category_id")
    sold = listed.join(t.sales().select("item_id"), "item_id", "left_semi").select("item_category_id").distinct()
    return sold.join(t.categories(), "item_category_id", "left").select("item_category_id", "item_category_name").orderBy("item_category_id")


CATEGORY_NAMES_SQL = """
SELECT DISTINCT i.item_category_id, c.item_category_name
FROM item_catalog i LEFT JOIN item_categories c USING (item_category_id)
WHERE i.item_category_id IN (19, 20, 23, 28, 30, 37, 40, 55, 71)
  AND i.item_id IN (SELECT item_id FROM sales_train)
ORDER BY 1
"""
