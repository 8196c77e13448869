"""Data-quality reports on the raw till export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpanel.functions.dates import parse_day_first, strict_day_first
from tillpanel.functions.shops import SHOP_MERGES
from tillpanel.operators import profiling as Q
from tillpanel.operators.contracts import bound_checks, check_verdicts, sales_contract_legacy
from tillpanel.operators.grid import dealt
from tillpanel.operators.similarity import similar_names
from tillpanel.sources.tables import RetailTables

EXPORT_COLUMNS = ("date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day")
MEASURES = ("item_cnt_day", "item_price")


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Missing values in each column of the raw export."""
    return Q.null_counts(RetailTables(spark, source).sales())


def rows_with_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Every raw line with a missing value, copies included."""
    return Q.rows_with_nulls(RetailTables(spark, source).sales())


def duplicate_rows(spark: SparkSession, source: str) -> DataFrame:
    """Lines repeated word for word on the six export columns, with their counts."""
    return Q.duplicate_rows(RetailTables(spark, source).sales(), EXPORT_COLUMNS)


def merge_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Identical export rows as one row each, with their summed quantity and their number."""
    return Q.merge_duplicates(RetailTables(spark, source).sales().select(*EXPORT_COLUMNS), "item_cnt_day", "copies")


def export_check_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """One verdict on the raw export for each bound of the legacy sales contract."""
    return check_verdicts(RetailTables(spark, source).sales(), bound_checks(sales_contract_legacy()))


def sale_date_range(spark: SparkSession, source: str) -> DataFrame:
    """Earliest and latest sale day, compared as days."""
    sales = RetailTables(spark, source).sales().select(strict_day_first("date").alias("d"))
    return Q.value_range(sales, "d", ("first_date", "last_date"))


def rows_at_max_price(spark: SparkSession, source: str) -> DataFrame:
    """Every raw line priced at the highest price, ties and copies included."""
    return Q.rows_at_max(RetailTables(spark, source).sales(), "item_price")


def price_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Quartiles, whiskers and outliers of daily quantity and price."""
    return Q.column_box_stats(RetailTables(spark, source).sales(), MEASURES)


def price_box_stats_approx(spark: SparkSession, source: str, relative_error: float = 0.01) -> DataFrame:
    """Box-plot numbers from approximate quartiles, within ``relative_error`` in rank."""
    return Q.column_box_stats(RetailTables(spark, source).sales(), MEASURES, relative_error)


PROFILE_METRICS = (
    "lines", "null_item_price", "null_item_cnt_day", "surplus_copies", "repeated_keys",
    "negative_price", "returns", "outside_years", "merged_shop_lines", "late_lines",
    "price_above_400000", "quantity_above_3000", "distinct_line_no",
)


def quality_profile_frame(sales: DataFrame, years: tuple[int, int] = (2013, 2015)) -> DataFrame:
    """Thirteen counts describing the dirt in a raw export, one row per metric.

    Row-level counts share one aggregate; copies, repeated keys, distinct
    line numbers and late lines each need their own grouping, computed as
    one-row aggregates and attached to that row as scalar subqueries before
    unstacking.
    """
    price, qty = F.col("item_price"), F.col("item_cnt_day")
    day = parse_day_first("date")
    flat = sales.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(price.isNull()).alias("null_item_price"),
        F.count_if(qty.isNull()).alias("null_item_cnt_day"),
        F.count_if(price < 0).alias("negative_price"),
        F.count_if(qty < 0).alias("returns"),
        F.count_if(day.isNotNull() & ~(F.year(day).between(years[0], years[1]))).alias("outside_years"),
        F.count_if(F.col("shop_id").isin(list(SHOP_MERGES))).alias("merged_shop_lines"),
        F.count_if(price > 400000).alias("price_above_400000"),
        F.count_if(qty > 3000).alias("quantity_above_3000"),
    )
    surplus = Q.duplicate_rows(sales, EXPORT_COLUMNS).agg(F.coalesce(F.sum("surplus"), F.lit(0)).alias("surplus_copies"))
    lines, keys = sales.count(), ("_d", "shop_id", "item_id")
    repeated = (
        dealt(sales.select(day.alias("_d"), "shop_id", "item_id"), lines, *keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated_keys"))
    )
    distinct_lines = dealt(sales.select("line_no"), lines, "line_no").distinct().agg(F.count("line_no").alias("distinct_line_no"))
    late = Q.late_line_flags(sales.select("line_no", "date_block_num")).agg(F.count_if("late").alias("late_lines"))
    row = flat.select(
        "*",
        *[one.scalar().alias(one.columns[0]) for one in (surplus, repeated, distinct_lines, late)],
    )
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in PROFILE_METRICS]))
    )


def quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """One-pass style data-quality report on the raw export."""
    return quality_profile_frame(RetailTables(spark, source).sales())


def find_duplicate_shops(spark: SparkSession, source: str, least: float = 0.65) -> DataFrame:
    """Pairs of shop ids with similar names, which may be one shop, and the months in which both have lines.

    Two ids of one shop seldom sell in the same months, other than two shops
    with similar names.
    """
    t = RetailTables(spark, source)
    shops = t.shops()
    blocks = t.sales().groupBy("shop_id").agg(F.collect_set("date_block_num").alias("blocks"))  # no more than the months of the export
    about = shops.join(blocks, "shop_id", "left").select(
        "shop_id", "shop_name", F.coalesce("blocks", F.array().cast("array<bigint>")).alias("blocks")
    )
    pairs = similar_names(shops, "shop_id", "shop_name", least)
    pairs = pairs.withColumnsRenamed({"id": "shop_id", "other_id": "other_shop_id"}).join(about, "shop_id")
    pairs = pairs.join(about.toDF("other_shop_id", "other_shop_name", "other_blocks"), "other_shop_id")
    common = F.size(F.array_intersect("blocks", "other_blocks")).cast("bigint").alias("common_blocks")
    return pairs.select("shop_id", "other_shop_id", "shop_name", "other_shop_name", "similarity", common)


# Reference SQL (DuckDB, tables as views under their names) --------------------

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM sales_train"
    for c in ("date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day", "line_no")
)

ROWS_WITH_NULLS_SQL = """
SELECT * FROM sales_train
WHERE date IS NULL OR date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL
   OR item_price IS NULL OR item_cnt_day IS NULL OR line_no IS NULL
"""

DUPLICATE_ROWS_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(*) - 1 AS BIGINT) AS surplus
FROM sales_train GROUP BY date, date_block_num, shop_id, item_id, item_price, item_cnt_day
HAVING count(*) > 1
"""

MERGE_DUPLICATES_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, any_value(item_cnt_day) * count(*) AS item_cnt_day, count(*) AS copies
FROM (SELECT *, item_cnt_day AS quantity FROM sales_train)
GROUP BY date, date_block_num, shop_id, item_id, item_price, quantity
"""

EXPORT_CHECK_VERDICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{c} must be {op} {bound}' AS message, count(*) FILTER (NOT {c} {op} {bound}) AS failed_lines, "
    f"count(*) FILTER (NOT {c} {op} {bound}) = 0 AS passed FROM sales_train"
    for c, op, bound in (
        ("item_id", ">=", 0), ("shop_id", ">=", 0), ("item_price", ">=", 0), ("item_price", "<=", 400000),
        ("item_cnt_day", ">=", 0), ("item_cnt_day", "<=", 3000), ("date_block_num", ">=", 0),
    )
)

SALE_DATE_RANGE_SQL = """
SELECT CAST(min(strptime(date, '%d.%m.%Y')) AS DATE) AS first_date, CAST(max(strptime(date, '%d.%m.%Y')) AS DATE) AS last_date
FROM sales_train
"""

ROWS_AT_MAX_PRICE_SQL = """
SELECT * FROM sales_train WHERE item_price = (SELECT max(item_price) FROM sales_train)
"""

PRICE_BOX_STATS_SQL = """
WITH l AS (
  SELECT 'item_cnt_day' AS measure, item_cnt_day AS v FROM sales_train WHERE item_cnt_day IS NOT NULL
  UNION ALL SELECT 'item_price', item_price FROM sales_train WHERE item_price IS NOT NULL),
q AS (SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM l GROUP BY measure),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.measure, f.q1, f.median, f.q3,
       min(l.v) FILTER (WHERE l.v >= f.lo) AS lower_whisker, max(l.v) FILTER (WHERE l.v <= f.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS BIGINT) AS outliers
FROM l JOIN f ON l.measure = f.measure GROUP BY f.measure, f.q1, f.median, f.q3
"""

QUALITY_PROFILE_SQL = """
WITH s AS (SELECT *, CAST(strptime(date, '%d.%m.%Y') AS DATE) AS d FROM sales_train),
late AS (
  SELECT date_block_num < max(date_block_num) OVER (ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
  FROM s),
dup AS (SELECT count(*) - 1 AS surplus FROM s GROUP BY date, date_block_num, shop_id, item_id, item_price, item_cnt_day),
rep AS (SELECT count(*) - 1 AS extra FROM s GROUP BY d, shop_id, item_id),
m AS (
  SELECT count(*) AS lines,
         count(*) FILTER (WHERE item_price IS NULL) AS null_item_price,
         count(*) FILTER (WHERE item_cnt_day IS NULL) AS null_item_cnt_day,
         (SELECT sum(surplus) FROM dup) AS surplus_copies,
         (SELECT sum(extra) FROM rep) AS repeated_keys,
         count(*) FILTER (WHERE item_price < 0) AS negative_price,
         count(*) FILTER (WHERE item_cnt_day < 0) AS returns,
         count(*) FILTER (WHERE year(d) NOT BETWEEN 2013 AND 2015) AS outside_years,
         count(*) FILTER (WHERE shop_id IN (0, 1, 10, 39)) AS merged_shop_lines,
         (SELECT count(*) FILTER (WHERE is_late) FROM late) AS late_lines,
         count(*) FILTER (WHERE item_price > 400000) AS price_above_400000,
         count(*) FILTER (WHERE item_cnt_day > 3000) AS quantity_above_3000,
         count(DISTINCT line_no) AS distinct_line_no
  FROM s)
SELECT metric, CAST(value AS BIGINT) AS value FROM m
UNPIVOT (value FOR metric IN (lines, null_item_price, null_item_cnt_day, surplus_copies, repeated_keys,
         negative_price, returns, outside_years, merged_shop_lines, late_lines, price_above_400000,
         quantity_above_3000, distinct_line_no))
"""

FIND_DUPLICATE_SHOPS_SQL = r"""
WITH n AS (
  SELECT shop_id, shop_name, trim(regexp_replace(lower(shop_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name FROM shops),
p AS (
  SELECT shop_id, shop_name,
         CASE WHEN name = '' THEN [] ELSE list_distinct([name[i:i + 2] FOR i IN range(1, greatest(length(name) - 1, 2))]) END AS pieces
  FROM n),
s AS (
  SELECT a.shop_id, b.shop_id AS other_shop_id, a.shop_name, b.shop_name AS other_shop_name,
         len(list_intersect(a.pieces, b.pieces)) AS shared, len(a.pieces) + len(b.pieces) AS total
  FROM p a JOIN p b ON a.shop_id < b.shop_id),
m AS (SELECT DISTINCT shop_id, date_block_num FROM sales_train)
SELECT shop_id, other_shop_id, shop_name, other_shop_name, shared / (total - shared) AS similarity,
       (SELECT count(*) FROM m x JOIN m y USING (date_block_num)
        WHERE x.shop_id = s.shop_id AND y.shop_id = s.other_shop_id) AS common_blocks
FROM s WHERE total > 0 AND shared / (total - shared) >= 0.65
"""
