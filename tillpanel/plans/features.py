"""The training panel: monthly cells, the cumulative grid and its features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpanel.functions.calendar import SEASONS_EN, cyclical_month, month_of_block, season
from tillpanel.functions.names import name_token, normalize_name
from tillpanel.operators import grid as G
from tillpanel.operators.cleaning import fill_nulls, narrowest_types, winsorize
from tillpanel.operators.spells import spells
from tillpanel.operators.windows import (
    add_lags,
    add_trailing_medians,
    item_mean_excluding_last,
    item_window_all,
    pair_window,
    price_change,
)
from tillpanel.plans.cleaning import CLEAN_SALES_SQL, clean_sales_frame
from tillpanel.sources.files import checkpoint_table
from tillpanel.sources.tables import RetailTables

QTY_LAGS = (1, 2, 3, 12)
MEDIAN_WINDOWS = (3, 6)

FEATURE_COLUMNS = (
    "date_block_num", "shop_id", "item_id", "item_cnt_month", "item_price",
    "item_name", "item_category_id", "item_category_name", "shop_name", "city", "type_of_shop",
    "season", "month_sin", "month_cos",
    "item_cnt_month_lag_1", "item_cnt_month_lag_2", "item_cnt_month_lag_3", "item_cnt_month_lag_12",
    "item_price_lag_1", "rolling_median_3", "rolling_median_6",
    "item_avg_sales_month_lag1", "shop_item_avg_lag1", "log_item_cnt_month_lag_1",
    "price_change", "price_increasing", "item_min_price", "item_max_price", "price_range",
)

# History features that are 0 where the pair lacks the rows to compute them.
HISTORY_FEATURES = (
    "item_cnt_month_lag_1", "item_cnt_month_lag_2", "item_cnt_month_lag_3", "item_cnt_month_lag_12",
    "item_price_lag_1", "rolling_median_3", "rolling_median_6",
    "item_avg_sales_month_lag1", "shop_item_avg_lag1", "log_item_cnt_month_lag_1", "price_change",
)


def shop_name_parts_frame(shops: DataFrame, default: str | None = "unknown") -> DataFrame:
    """City and shop type: the first and second white-space tokens of the name."""
    return shops.select(
        "shop_id",
        "shop_name",
        name_token("shop_name", 0, default).alias("city"),
        name_token("shop_name", 1, default).alias("type_of_shop"),
    )


def normalize_catalog_names_frame(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Items with their category, both names lower-cased and trimmed."""
    return items.select("item_id", "item_name", "item_category_id").join(
        categories.select("item_category_id", "item_category_name"), "item_category_id", "left"
    ).select(
        "item_id",
        normalize_name("item_name").alias("item_name"),
        "item_category_id",
        normalize_name("item_category_name").alias("item_category_name"),
    )


def calendar_columns(block: str = "date_block_num", labels=SEASONS_EN, use_month: bool = True) -> dict:
    """season, month_sin and month_cos of a month block.

    With ``use_month`` the angle is the calendar month (block mod 12 + 1);
    without it, the block itself, one month out of phase.
    """
    month = month_of_block(block)
    sin, cos = cyclical_month(month if use_month else F.col(block))
    return {"season": season(month, labels), "month_sin": sin, "month_cos": cos}


def panel_features(grid: DataFrame, lags: Sequence[int] = QTY_LAGS, windows: Sequence[int] = MEDIAN_WINDOWS) -> DataFrame:
    """Lag, rolling, item and price features over a cumulative grid.

    Pair features look back over the pair's grid rows; item features are
    constants over all of an item's rows.  Rows lacking the history get 0.
    """
    w_pair, w_item = pair_window(), item_window_all()
    panel = add_lags(grid, "item_cnt_month", lags, w_pair)
    panel = add_lags(panel, "item_price", (1,), w_pair)
    panel = add_trailing_medians(panel, "item_cnt_month", windows, w_pair)
    change, increasing = price_change("item_price", w_pair)
    panel = panel.withColumns(
        {
            "item_avg_sales_month_lag1": item_mean_excluding_last("item_cnt_month", w_item),
            "shop_item_avg_lag1": F.col("item_cnt_month_lag_1"),
            "log_item_cnt_month_lag_1": F.log1p(F.coalesce(F.col("item_cnt_month_lag_1"), F.lit(0.0))),
            "price_change": change,
            "price_increasing": increasing,
            "item_min_price": F.min("item_price").over(w_item),
            "item_max_price": F.max("item_price").over(w_item),
        }
    ).withColumn("price_range", F.col("item_max_price") - F.col("item_min_price"))
    return fill_nulls(panel, HISTORY_FEATURES, 0.0)


def staged_cells(daily: DataFrame, stage: bool = True) -> DataFrame:
    """Monthly cells, saved to the shared folder and read back when ``stage``.

    The grids read the cells more than once (the per-pair or per-item
    aggregate, and the observed months and shops as scalar subqueries).
    The cells are far smaller than the daily lines, so saving them once is
    cheaper than re-running the dedupe and cleaning for every reader, and a
    lost executor re-reads the saved files instead of the raw export.
    """
    cells = G.monthly_cells(daily)
    return checkpoint_table(cells, "cells") if stage else cells


def build_features_frame(
    clean: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    shops: DataFrame,
    clip_daily: bool = False,
    stage: bool = True,
) -> DataFrame:
    """The month x shop x item training panel with all features and names.

    ``clip_daily`` first clips daily quantity, then price, to their own
    1% / 99% quantiles over the input rows (the legacy feature job).
    ``stage`` saves the monthly cells once (see ``staged_cells``).
    """
    daily = winsorize(clean, ("item_cnt_day", "item_price")) if clip_daily else clean
    return panel_frame(staged_cells(daily, stage), items, categories, shops)


def panel_frame(
    cells: DataFrame, items: DataFrame, categories: DataFrame, shops: DataFrame, blocks: Column | None = None, multiple_of: int = 1
) -> DataFrame:
    """The panel of monthly cells, over ``blocks`` or else all months found among the cells.

    It is partitioned by item, in a multiple of ``multiple_of`` parts.
    """
    panel = panel_features(G.cumulative_grid(cells, blocks, multiple_of))
    names = normalize_catalog_names_frame(items, categories)
    shop_parts = shop_name_parts_frame(shops)
    out = panel.join(names, "item_id", "left").join(shop_parts, "shop_id", "left")
    out = out.withColumns(calendar_columns("date_block_num", SEASONS_EN, use_month=True))
    return out.select(*FEATURE_COLUMNS)


# Jobs over a folder of tables -------------------------------------------------


def _clean(spark: SparkSession, source: str) -> DataFrame:
    return clean_sales_frame(RetailTables(spark, source).till_lines())


def monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Units and unweighted mean price per month block, shop and item of the cleaned sales."""
    return G.monthly_cells(_clean(spark, source))


def known_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Each shop-item pair with its first block and its number of selling blocks."""
    return G.known_pairs(G.monthly_cells(_clean(spark, source)))


def cumulative_grid(spark: SparkSession, source: str) -> DataFrame:
    """Every known pair in every observed block from its first sale on."""
    return G.cumulative_grid(staged_cells(_clean(spark, source)))


def build_features(spark: SparkSession, source: str) -> DataFrame:
    """The training panel with lag, rolling, price, name and calendar features."""
    t = RetailTables(spark, source)
    return build_features_frame(_clean(spark, source), t.items(), t.categories(), t.shops())


def build_features_winsorized(spark: SparkSession, source: str) -> DataFrame:
    """The legacy feature job: daily values clipped again before the monthly sums."""
    t = RetailTables(spark, source)
    out = build_features_frame(_clean(spark, source), t.items(), t.categories(), t.shops(), clip_daily=True)
    return out.select(
        "date_block_num", "shop_id", "item_id", "item_cnt_month", "item_price", "item_cnt_month_lag_1",
        "rolling_median_3", "item_avg_sales_month_lag1", "price_change", "price_increasing",
        "item_min_price", "item_max_price",
    )


def narrow_panel_report(spark: SparkSession, source: str) -> DataFrame:
    """For each column of the feature panel, the narrowest type that keeps its values."""
    return narrowest_types(build_features(spark, source))


def shop_name_parts(spark: SparkSession, source: str) -> DataFrame:
    """City and shop type of every shop."""
    return shop_name_parts_frame(RetailTables(spark, source).shops())


def normalize_catalog_names(spark: SparkSession, source: str) -> DataFrame:
    """Item lookup with lower-cased, trimmed item and category names."""
    t = RetailTables(spark, source)
    return normalize_catalog_names_frame(t.items(), t.categories())


def selling_spells(spark: SparkSession, source: str) -> DataFrame:
    """The unbroken runs of months in which each pair sold, with their units and the months until the next one."""
    cells = monthly_sales(spark, source).where("item_cnt_month > 0")
    found = spells(cells, G.PAIR, "date_block_num", F.sum("item_cnt_month"))
    names = {"first": "first_block", "last": "last_block", "total": "units", "gap": "blocks_until_next"}
    return found.select(*G.PAIR, *[F.col(c).alias(n) for c, n in names.items()])


# Reference SQL (DuckDB, tables as views under their names) --------------------

# Unicode white space, for DuckDB's regular expressions.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NOT_WS = _WS.replace("[", "[^", 1)


def normalized_sql(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'))"


def token_sql(col: str, i: int, default: str | None) -> str:
    tok = f"regexp_extract_all({col}, '{_NOT_WS}+')[{i}]"
    return f"coalesce({tok}, '{default}')" if default is not None else tok


def monthly_sales_sql(clean_sql: str) -> str:
    return f"""
SELECT date_block_num, shop_id, item_id,
       CAST(sum(coalesce(item_cnt_day, 0)) AS DOUBLE) AS item_cnt_month,
       avg(coalesce(item_price, 0)) AS item_price
FROM ({clean_sql}) c GROUP BY date_block_num, shop_id, item_id
"""


def cumulative_grid_sql(monthly_sql: str) -> str:
    return f"""
WITH ms AS ({monthly_sql}),
kp AS (SELECT shop_id, item_id, min(date_block_num) AS fb FROM ms GROUP BY shop_id, item_id),
b AS (SELECT DISTINCT date_block_num FROM ms)
SELECT b.date_block_num, kp.shop_id, kp.item_id,
       coalesce(ms.item_cnt_month, 0.0) AS item_cnt_month, coalesce(ms.item_price, 0.0) AS item_price
FROM kp JOIN b ON b.date_block_num >= kp.fb
LEFT JOIN ms ON ms.date_block_num = b.date_block_num AND ms.shop_id = kp.shop_id AND ms.item_id = kp.item_id
"""


def build_features_sql(clean_sql: str) -> str:
    pair = "PARTITION BY shop_id, item_id ORDER BY date_block_num"
    medians = ",\n".join(
        f"  CASE WHEN count(*) OVER ({pair} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) = {w} "
        f"THEN median(item_cnt_month) OVER ({pair} ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) END AS rm{w}"
        for w in (3, 6)
    )
    return f"""
WITH g AS ({cumulative_grid_sql(monthly_sales_sql(clean_sql))}),
w AS (
  SELECT g.*,
    lag(item_cnt_month, 1) OVER ({pair}) AS l1, lag(item_cnt_month, 2) OVER ({pair}) AS l2,
    lag(item_cnt_month, 3) OVER ({pair}) AS l3, lag(item_cnt_month, 12) OVER ({pair}) AS l12,
    lag(item_price, 1) OVER ({pair}) AS pl1,
{medians},
    item_price - lag(item_price, 1) OVER ({pair}) AS pc,
    min(item_price) OVER (PARTITION BY item_id) AS mn, max(item_price) OVER (PARTITION BY item_id) AS mx,
    (sum(item_cnt_month) OVER (PARTITION BY item_id)
      - last_value(item_cnt_month) OVER (PARTITION BY item_id ORDER BY shop_id, date_block_num
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
      / nullif(count(*) OVER (PARTITION BY item_id) - 1, 0) AS ia
  FROM g),
names AS (
  SELECT i.item_id, {normalized_sql('i.item_name')} AS item_name, i.item_category_id,
         {normalized_sql('c.item_category_name')} AS item_category_name
  FROM item_catalog i LEFT JOIN item_categories c ON i.item_category_id = c.item_category_id),
sh AS (SELECT shop_id, shop_name, {token_sql('shop_name', 1, 'unknown')} AS city,
              {token_sql('shop_name', 2, 'unknown')} AS type_of_shop FROM shops)
SELECT w.date_block_num, w.shop_id, w.item_id, w.item_cnt_month, w.item_price,
       names.item_name, names.item_category_id, names.item_category_name, sh.shop_name, sh.city, sh.type_of_shop,
       CASE WHEN date_block_num % 12 + 1 IN (12, 1, 2) THEN 'winter' WHEN date_block_num % 12 + 1 IN (3, 4, 5) THEN 'spring'
            WHEN date_block_num % 12 + 1 IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       sin(2 * pi() * (date_block_num % 12 + 1) / 12) AS month_sin, cos(2 * pi() * (date_block_num % 12 + 1) / 12) AS month_cos,
       coalesce(l1, 0.0) AS item_cnt_month_lag_1, coalesce(l2, 0.0) AS item_cnt_month_lag_2,
       coalesce(l3, 0.0) AS item_cnt_month_lag_3, coalesce(l12, 0.0) AS item_cnt_month_lag_12,
       coalesce(pl1, 0.0) AS item_price_lag_1, coalesce(rm3, 0.0) AS rolling_median_3, coalesce(rm6, 0.0) AS rolling_median_6,
       coalesce(ia, 0.0) AS item_avg_sales_month_lag1, coalesce(l1, 0.0) AS shop_item_avg_lag1,
       ln(1 + coalesce(l1, 0.0)) AS log_item_cnt_month_lag_1, coalesce(pc, 0.0) AS price_change,
       coalesce(round(pc, 6) > 0, false) AS price_increasing,
       mn AS item_min_price, mx AS item_max_price, mx - mn AS price_range
FROM w LEFT JOIN names ON w.item_id = names.item_id LEFT JOIN sh ON w.shop_id = sh.shop_id
"""


def _clipped_clean_sql(clean_sql: str) -> str:
    return f"""
WITH c AS ({clean_sql}),
b AS (SELECT quantile_cont(item_cnt_day, 0.01) AS qlo, quantile_cont(item_cnt_day, 0.99) AS qhi,
             quantile_cont(item_price, 0.01) AS plo, quantile_cont(item_price, 0.99) AS phi FROM c)
SELECT date, shop_id, item_id, date_block_num,
       least(greatest(item_cnt_day, qlo), qhi) AS item_cnt_day, least(greatest(item_price, plo), phi) AS item_price
FROM c CROSS JOIN b
"""


MONTHLY_SALES_SQL = monthly_sales_sql(CLEAN_SALES_SQL)
KNOWN_PAIRS_SQL = f"""
SELECT shop_id, item_id, min(date_block_num) AS first_block, CAST(count(*) AS BIGINT) AS n_blocks
FROM ({MONTHLY_SALES_SQL}) ms GROUP BY shop_id, item_id
"""
CUMULATIVE_GRID_SQL = cumulative_grid_sql(MONTHLY_SALES_SQL)
BUILD_FEATURES_SQL = build_features_sql(CLEAN_SALES_SQL)
BUILD_FEATURES_WINSORIZED_SQL = f"""
SELECT date_block_num, shop_id, item_id, item_cnt_month, item_price, item_cnt_month_lag_1, rolling_median_3,
       item_avg_sales_month_lag1, price_change, price_increasing, item_min_price, item_max_price
FROM ({build_features_sql(_clipped_clean_sql(CLEAN_SALES_SQL))})
"""
_WHOLE = ("date_block_num", "shop_id", "item_id", "item_category_id")
_TEXT = ("item_name", "item_category_name", "shop_name", "city", "type_of_shop", "season")


def _narrowest_sql(column: str) -> str:
    if column in _WHOLE:
        sizes = " ".join(
            f"WHEN coalesce(min({column}), 0) >= {-(2**bits)} AND coalesce(max({column}), 0) < {2**bits} THEN '{name}'"
            for name, bits in (("tinyint", 7), ("smallint", 15), ("int", 31))
        )
        own, to = "bigint", f"CASE {sizes} ELSE 'bigint' END"
    elif column in _TEXT or column == "price_increasing":
        own = "string" if column in _TEXT else "boolean"
        return f"SELECT '{column}' AS column_name, '{own}' AS from_type, '{own}' AS to_type"
    else:
        moved = f"coalesce(max(abs(CAST({column} AS FLOAT)::DOUBLE - {column})), 0)"
        own, to = "double", f"CASE WHEN {moved} <= 0.0005 THEN 'float' ELSE 'double' END"
    return f"SELECT '{column}' AS column_name, '{own}' AS from_type, {to} AS to_type FROM p"


NARROW_PANEL_REPORT_SQL = f"""
WITH p AS MATERIALIZED ({BUILD_FEATURES_SQL})
SELECT *, to_type <> from_type AS narrows FROM ({" UNION ALL ".join(_narrowest_sql(c) for c in FEATURE_COLUMNS)})
"""

SHOP_NAME_PARTS_SQL = f"""
SELECT shop_id, shop_name, {token_sql('shop_name', 1, 'unknown')} AS city,
       {token_sql('shop_name', 2, 'unknown')} AS type_of_shop
FROM shops
"""
NORMALIZE_CATALOG_NAMES_SQL = f"""
SELECT i.item_id, {normalized_sql('i.item_name')} AS item_name, i.item_category_id,
       {normalized_sql('c.item_category_name')} AS item_category_name
FROM item_catalog i LEFT JOIN item_categories c ON i.item_category_id = c.item_category_id
"""


def item_price_stats(spark: SparkSession, source: str) -> DataFrame:
    """Lowest and highest monthly price of each item over the training grid, and the range between them."""
    low, high = F.min("item_price"), F.max("item_price")
    return cumulative_grid(spark, source).groupBy("item_id").agg(
        low.alias("item_min_price"), high.alias("item_max_price"), (high - low).alias("price_range")
    )


SELLING_SPELLS_SQL = f"""
WITH c AS (
  SELECT *, date_block_num - row_number() OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) AS run
  FROM ({MONTHLY_SALES_SQL}) ms WHERE item_cnt_month > 0),
s AS (
  SELECT shop_id, item_id, min(date_block_num) AS first_block, max(date_block_num) AS last_block, sum(item_cnt_month) AS units
  FROM c GROUP BY shop_id, item_id, run)
SELECT *, lead(first_block) OVER (PARTITION BY shop_id, item_id ORDER BY first_block) - last_block - 1 AS blocks_until_next FROM s
"""

ITEM_PRICE_STATS_SQL = f"""
SELECT item_id, min(item_price) AS item_min_price, max(item_price) AS item_max_price, max(item_price) - min(item_price) AS price_range
FROM ({CUMULATIVE_GRID_SQL}) g GROUP BY item_id
"""
