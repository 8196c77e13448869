"""Cleaning jobs: the packaged ETL order, the legacy order, the quality notebook's cleaning."""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpanel.functions.dates import strict_day_first
from tillpanel.functions.shops import SHOP_MERGES, merge_shop_ids
from tillpanel.operators.cleaning import (
    DEDUPE_KEYS,
    MEASURES,
    cap_upper,
    check_parsed,
    coerce_ids,
    dedupe_first,
    derive_returns,
    filter_non_negative,
    filter_positive,
    filter_years,
    in_years,
    non_negative,
    parse_dates,
    winsorize,
)
from tillpanel.operators.grid import dealt
from tillpanel.operators.profiling import merge_duplicates
from tillpanel.sources.files import checkpoint_table, csv_scan, csv_sink
from tillpanel.sources.tables import SALES_COLUMNS, TABLE_COLUMNS, RetailTables

log = logging.getLogger(__name__)

CLEAN_COLUMNS = ("date", "shop_id", "item_id", "date_block_num", "item_cnt_day", "item_price")
AUDIT_REASONS = ("duplicate", "negative", "outside_years", "kept")


def _first_lines(sales: DataFrame, merges: dict[int, int] | None) -> tuple[DataFrame, int]:
    """The first line of each (date, merged shop, item), saved for all later steps, and the number of lines read.

    Lines without a valid month come first of their key, so a bad value in any
    line shows in the saved ones.  Only then are the bad lines counted.
    """
    lines = sales.count()
    staged = coerce_ids(parse_dates(sales))
    staged = merge_shop_ids(staged, "shop_id", SHOP_MERGES if merges is None else merges)
    staged = staged.withColumn("line_no", F.when(F.col("date_block_num").isNull(), F.lit(-(2**63))).otherwise(F.col("line_no").cast("bigint")))
    first = checkpoint_table(dedupe_first(dealt(staged, lines, *DEDUPE_KEYS)).select(*CLEAN_COLUMNS), "first-lines")
    if not first.where(" OR ".join(f"{c} IS NULL" for c in (*DEDUPE_KEYS, "date_block_num"))).isEmpty():
        check_parsed(sales)
    return first, lines


def _audited(first: DataFrame, lines: int, years: tuple[int, int]) -> tuple[DataFrame, dict[str, int]]:
    """The first lines that pass all rules, and how many of all ``lines`` went at each step."""
    good, in_range = non_negative(MEASURES), in_years("date", *years)
    row = first.agg(
        F.count(F.lit(1)).alias("first_lines"),
        F.count_if(~good).alias("negative"),
        F.count_if(good & ~in_range).alias("outside_years"),
    ).first()
    audit = {
        "duplicate": lines - row["first_lines"],
        "negative": row["negative"],
        "outside_years": row["outside_years"],
        "kept": row["first_lines"] - row["negative"] - row["outside_years"],
    }
    log.info("cleaning removed %(duplicate)d duplicate, %(negative)d negative or missing, "
             "%(outside_years)d out-of-range lines; %(kept)d kept", audit)
    return first.where(good & in_range), audit


def clean_sales_with_audit(
    sales: DataFrame,
    merges: dict[int, int] | None = None,
    years: tuple[int, int] = (2013, 2015),
    clip_probs: tuple[float, float] | None = (0.01, 0.99),
    relative_error: float | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """The packaged cleaning, plus the count of lines removed at each step.

    Steps, in this order: merge duplicate shop ids; parse day-first dates
    (failing with the bad-row count on a null or unparsable date or a
    non-integer id); keep the first line in file order per (date, shop,
    item), whatever it holds; drop negative or missing price and quantity;
    keep the years; clip quantity, then price, to their 1% / 99% quantiles
    over the kept rows.

    The raw lines are parsed and deduplicated once: the first lines are saved,
    and the guard, counts, clip bounds and result are taken from there.
    """
    kept, audit = _audited(*_first_lines(sales, merges), years)
    if clip_probs is not None:
        kept = winsorize(kept, MEASURES, *clip_probs, relative_error)
    return kept, audit


def clean_sales_frame(sales: DataFrame, **options) -> DataFrame:
    """``clean_sales_with_audit`` without the counts (they are logged)."""
    return clean_sales_with_audit(sales, **options)[0]


def clean_sales_legacy_frame(
    sales: DataFrame, years: tuple[int, int] = (2013, 2015)
) -> DataFrame:
    """The legacy cleaning order: drop negatives first, then dedupe.

    No shop merge and no clipping, so a return listed before a sale no
    longer removes the sale.  Only the dates of non-negative lines are checked.
    """
    staged = filter_non_negative(sales, MEASURES)
    lines = check_parsed(staged)["lines"]
    staged = coerce_ids(parse_dates(staged))
    first = dedupe_first(dealt(staged, lines, *DEDUPE_KEYS))
    return filter_years(first, "date", *years).select(*CLEAN_COLUMNS)


def cleaning_audit_frame(
    sales: DataFrame, merges: dict[int, int] | None = None, years: tuple[int, int] = (2013, 2015)
) -> DataFrame:
    """Lines removed by each cleaning step, as a table of four reasons.

    Every raw line counts for the first step that removes it (or as
    ``kept``), so the four counts always add up to the number of input lines.
    """
    _, audit = clean_sales_with_audit(sales, merges, years, clip_probs=None)
    return sales.sparkSession.createDataFrame([(r, audit[r]) for r in AUDIT_REASONS], "reason string, rows bigint")


def quality_clean_frame(
    sales: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    shops: DataFrame,
    merges: dict[int, int] | None = None,
    price_cap: float = 50000.0,
) -> DataFrame:
    """The quality notebook's cleaning; returns and repeated keys stay.

    Merge shops, parse dates, collapse identical lines into one row whose
    quantity is multiplied by the number of copies, keep prices strictly
    above 0, cap price, derive ``returns``, and attach the names as given.
    Identical lines are collapsed before the name joins: names depend only
    on the ids, so the result is the same and the aggregate shuffles the
    narrow rows only.
    """
    staged = merge_shop_ids(sales, "shop_id", SHOP_MERGES if merges is None else merges)
    staged = staged.withColumn("date", strict_day_first("date"))
    collapsed = merge_duplicates(staged, "item_cnt_day")
    kept = derive_returns(cap_upper(filter_positive(collapsed, "item_price"), "item_price", price_cap))
    named = (
        kept.join(items.select("item_id", "item_name", "item_category_id"), "item_id", "left")
        .join(categories.select("item_category_id", "item_category_name"), "item_category_id", "left")
        .join(shops.select("shop_id", "shop_name"), "shop_id", "left")
    )
    return named.select(
        "date", "date_block_num", "shop_id", "item_id", "item_price", "item_cnt_day", "line_no",
        "item_name", "item_category_id", "item_category_name", "shop_name", "returns",
    )


# Jobs over a folder of tables -------------------------------------------------


def clean_sales(spark: SparkSession, source: str) -> DataFrame:
    """One row per sale day, shop and item, cleaned as the packaged ETL does."""
    return clean_sales_frame(RetailTables(spark, source).till_lines())


def clean_sales_legacy(spark: SparkSession, source: str) -> DataFrame:
    """The legacy cleaning order: negatives dropped before the dedupe."""
    return clean_sales_legacy_frame(RetailTables(spark, source).till_lines())


def winsorize_approx(spark: SparkSession, source: str, relative_error: float = 0.001) -> DataFrame:
    """``clean_sales`` with clip bounds from approximate quantiles."""
    return clean_sales_frame(RetailTables(spark, source).till_lines(), relative_error=relative_error)


def cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    """Lines removed as duplicates, as negative or missing, outside the years, and kept."""
    return cleaning_audit_frame(RetailTables(spark, source).till_lines())


def quality_clean(spark: SparkSession, source: str) -> DataFrame:
    """Sales cleaned as the quality notebook does, with names and returns."""
    t = RetailTables(spark, source)
    return quality_clean_frame(t.sales(), t.items(), t.categories(), t.shops())


def clean_csv_export(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Clean an export that comes as CSV files and save it, with its names, as gzipped CSV in ``output``.

    ``folder`` holds ``sales_train.csv``, ``item_catalog.csv``,
    ``item_categories.csv`` and ``shops.csv``, each a file or a folder of
    files.  All four are looked for before any work starts.  Names are taken
    as they stand and are null where an id isn't listed.
    """
    sales = csv_scan(spark, f"{folder}/sales_train.csv", SALES_COLUMNS | dict.fromkeys(("date_block_num", "shop_id", "item_id"), "string"))
    items, categories, shops = (
        csv_scan(spark, f"{folder}/{name}.csv", TABLE_COLUMNS[name], line_breaks=True) for name in ("item_catalog", "item_categories", "shops")
    )
    named = clean_sales_frame(sales).join(items, "item_id", "left").join(categories, "item_category_id", "left").join(shops, "shop_id", "left")
    columns = (*CLEAN_COLUMNS, "item_name", "item_category_id", "item_category_name", "shop_name")
    clean = checkpoint_table(named.select(*columns), "clean-csv-export")
    csv_sink(clean, output, "gzip")
    return clean


# Reference SQL (DuckDB, tables as views under their names) --------------------

MERGED_SHOP_SQL = "CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END"
PARSED_DATE_SQL = "CAST(strptime(date, '%d.%m.%Y') AS DATE)"

CLEAN_SALES_SQL = f"""
WITH m AS (
  SELECT {PARSED_DATE_SQL} AS date, date_block_num, {MERGED_SHOP_SQL} AS shop_id, item_id,
         item_price, item_cnt_day, line_no
  FROM sales_train),
f AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY date, shop_id, item_id ORDER BY line_no) = 1),
k AS (SELECT * FROM f WHERE item_price >= 0 AND item_cnt_day >= 0 AND year(date) BETWEEN 2013 AND 2015),
b AS (SELECT quantile_cont(item_cnt_day, 0.01) AS qlo, quantile_cont(item_cnt_day, 0.99) AS qhi,
             quantile_cont(item_price, 0.01) AS plo, quantile_cont(item_price, 0.99) AS phi FROM k)
SELECT date, shop_id, item_id, date_block_num,
       least(greatest(item_cnt_day, qlo), qhi) AS item_cnt_day,
       least(greatest(item_price, plo), phi) AS item_price
FROM k CROSS JOIN b
"""

CLEAN_SALES_LEGACY_SQL = f"""
WITH n AS (SELECT * FROM sales_train WHERE item_price >= 0 AND item_cnt_day >= 0),
m AS (SELECT {PARSED_DATE_SQL} AS date, date_block_num, shop_id, item_id, item_price, item_cnt_day, line_no FROM n),
f AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY date, shop_id, item_id ORDER BY line_no) = 1)
SELECT date, shop_id, item_id, date_block_num, item_cnt_day, item_price
FROM f WHERE year(date) BETWEEN 2013 AND 2015
"""

CLEANING_AUDIT_SQL = f"""
WITH m AS (
  SELECT {PARSED_DATE_SQL} AS date, {MERGED_SHOP_SQL} AS shop_id, item_id, item_price, item_cnt_day, line_no
  FROM sales_train),
r AS (SELECT *, row_number() OVER (PARTITION BY date, shop_id, item_id ORDER BY line_no) AS rn FROM m),
t AS (
  SELECT CASE WHEN rn > 1 THEN 'duplicate'
              WHEN NOT coalesce(item_price >= 0 AND item_cnt_day >= 0, false) THEN 'negative'
              WHEN year(date) NOT BETWEEN 2013 AND 2015 THEN 'outside_years'
              ELSE 'kept' END AS reason
  FROM r),
reasons AS (SELECT * FROM (VALUES ('duplicate'), ('negative'), ('outside_years'), ('kept')) v(reason))
SELECT reasons.reason, CAST(count(t.reason) AS BIGINT) AS rows
FROM reasons LEFT JOIN t ON t.reason = reasons.reason GROUP BY reasons.reason
"""

QUALITY_CLEAN_SQL = f"""
WITH m AS (
  SELECT {PARSED_DATE_SQL} AS date, date_block_num, {MERGED_SHOP_SQL} AS shop_id, item_id,
         item_price, item_cnt_day, line_no
  FROM sales_train),
g AS (
  SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day * count(*) AS item_cnt_day, line_no
  FROM m GROUP BY date, date_block_num, shop_id, item_id, item_price, item_cnt_day, line_no),
k AS (
  SELECT date, date_block_num, shop_id, item_id,
         CASE WHEN item_price > 50000 THEN 50000.0 ELSE item_price END AS item_price,
         item_cnt_day, line_no,
         CASE WHEN item_cnt_day < 0 THEN -item_cnt_day ELSE 0.0 END AS returns
  FROM g WHERE item_price > 0)
SELECT k.date, k.date_block_num, k.shop_id, k.item_id, k.item_price, k.item_cnt_day, k.line_no,
       i.item_name, i.item_category_id, c.item_category_name, h.shop_name, k.returns
FROM k
LEFT JOIN item_catalog i ON k.item_id = i.item_id
LEFT JOIN item_categories c ON i.item_category_id = c.item_category_id
LEFT JOIN shops h ON k.shop_id = h.shop_id
"""


def daily_sales(spark: SparkSession, source: str) -> DataFrame:
    """Units and mean price per day, shop, item and month of the cleaned lines, saved for later jobs."""
    clean = clean_sales(spark, source)
    daily = dealt(clean, clean.count(), *DEDUPE_KEYS).groupBy(*DEDUPE_KEYS, "date_block_num").agg(
        F.sum("item_cnt_day").alias("item_cnt_day"), F.avg("item_price").alias("item_price")
    )
    return checkpoint_table(daily, "daily-sales")
