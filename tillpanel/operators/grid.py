"""Monthly cells and the panels built from them.

A *cell* is one (date_block_num, shop_id, item_id) with its monthly units
and mean price.  Panels add rows for months in which a pair did not sell.

Partitioning: the daily rows are first aggregated on the full cell key
(partial aggregation map-side, so a shop or item with a third of all lines
is pre-summed before the shuffle).  The cells are then hash-partitioned by
``item_id`` once; every later step - the per-pair grid, the pair windows,
the item windows and the item-keyed dimension join - is satisfied by that
partitioning and adds no shuffle.  One item's panel holds at most
(shops x months) rows, so the partitioning cannot put an unbounded group in
one task.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows for one task, which sorts them several times or keeps a group for each.
TASK_ROWS = 1_000_000

CELL_KEY = ("date_block_num", "shop_id", "item_id")
PAIR = ("shop_id", "item_id")


def monthly_cells(daily: DataFrame, qty: str = "item_cnt_day", price: str = "item_price") -> DataFrame:
    """Units (sum) and unweighted mean price per (block, shop, item).

    Missing quantities and prices count as 0.
    """
    return daily.groupBy(*CELL_KEY).agg(
        F.sum(F.coalesce(F.col(qty), F.lit(0.0))).alias("item_cnt_month"),
        F.avg(F.coalesce(F.col(price), F.lit(0.0))).alias("item_price"),
    )


def dealt(df: DataFrame, rows: int, *keys: str, multiple_of: int = 1) -> DataFrame:
    """Hash-partition by ``keys``, for a table that has or grows to about ``rows`` rows.

    There are as many partitions as a shuffle has, and more for large tables,
    so what a task holds doesn't grow with the table.  The number is given,
    since adaptive execution would choose it by the size of what is dealt, and
    readers by that of compressed files: cells are many times smaller than
    their grid, and stored rows than those that a task sorts or groups.
    Their number is a multiple of ``multiple_of``.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(-(-max(least, -(-rows // TASK_ROWS)) // multiple_of) * multiple_of, *keys)


def by_item(df: DataFrame, rows: int, multiple_of: int = 1) -> DataFrame:
    """``dealt`` by item."""
    return dealt(df, rows, "item_id", multiple_of=multiple_of)


def observed_blocks(cells: DataFrame) -> Column:
    """Distinct month blocks with any cell, as a sorted array (a scalar subquery).

    Its size is bounded by the number of months in the export.
    """
    return cells.agg(F.array_sort(F.collect_set("date_block_num"))).scalar()


def known_pairs(cells: DataFrame) -> DataFrame:
    """Each pair with its first block and the number of blocks in which it sold."""
    return cells.groupBy(*PAIR).agg(
        F.min("date_block_num").alias("first_block"),
        F.count(F.lit(1)).alias("n_blocks"),
    )


def cumulative_grid(cells: DataFrame, blocks: Column | None = None, multiple_of: int = 1) -> DataFrame:
    """Every known pair in every observed block from its first sale on.

    A pair gets a row for each observed block at or after its first block;
    cells it lacks get quantity 0 and price 0.  A block with no sale
    anywhere is not observed and gets no rows; ``blocks`` gives the observed
    ones where the cells are only some of all.  Built from one aggregate
    per pair (its cells, at most one per month, as a map) exploded over the
    observed blocks; no join at all.  The grid is partitioned by item, in a
    multiple of ``multiple_of`` parts.
    """
    rows = prod(cells.agg(*map(F.approx_count_distinct, (F.struct(*PAIR), "date_block_num"))).first())
    parted = by_item(cells, rows, multiple_of)
    blocks = observed_blocks(cells) if blocks is None else blocks
    pairs = parted.groupBy(*PAIR).agg(
        F.min("date_block_num").alias("_first"),
        F.map_from_entries(
            F.collect_list(F.struct("date_block_num", F.struct("item_cnt_month", "item_price")))
        ).alias("_cells"),
    )
    grid = pairs.select(*PAIR, "_cells", "_first", F.explode(blocks).alias("date_block_num")).where(
        F.col("date_block_num") >= F.col("_first")
    )
    cell = F.col("_cells")[F.col("date_block_num")]
    return grid.select(
        "date_block_num",
        *PAIR,
        F.coalesce(cell["item_cnt_month"], F.lit(0.0)).alias("item_cnt_month"),
        F.coalesce(cell["item_price"], F.lit(0.0)).alias("item_price"),
    )


def full_grid(cells: DataFrame, items_of: DataFrame | None = None) -> DataFrame:
    """Every observed block x every shop x every item found among the cells.

    Quantity is the cell's, or 0 where there is no cell; price is the
    cell's mean, or null.  Pairs and cells are dealt by item together; the
    months are spread afterwards, so each task makes its own part of the grid,
    which stays partitioned by item.  With ``items_of`` only the rows of the
    items in that table are made; months and shops are still those of all cells.
    """
    found = [F.array_sort(F.collect_set(c)) for c in ("date_block_num", "shop_id")]
    blocks, shops, n = cells.agg(*found, F.approx_count_distinct("item_id")).first()  # as many values as months and shops
    rows, types = n * len(blocks) * len(shops), dict(cells.dtypes)
    if items_of is not None:
        cells = cells.join(items_of.select("item_id").distinct(), "item_id", "left_semi")
    items, none = by_item(cells.select("item_id"), rows).distinct(), F.lit(None)
    pairs = items.select(none, F.explode(F.lit(shops).cast(f"array<{types['shop_id']}>")), "item_id", none, none)
    both = cells.select(*CELL_KEY, "item_cnt_month", "item_price").union(pairs)
    cell = F.when(F.col("date_block_num").isNotNull(), F.struct("date_block_num", F.struct("item_cnt_month", "item_price")))
    known = by_item(both, rows).groupBy(*PAIR).agg(F.map_from_entries(F.collect_list(cell)).alias("_cells"))
    every = F.lit(blocks).cast(f"array<{types['date_block_num']}>")
    grid = known.select(*PAIR, "_cells", F.explode(every).alias("date_block_num"))
    cell = F.col("_cells")[F.col("date_block_num")]
    return grid.select(
        *CELL_KEY, F.coalesce(cell["item_cnt_month"], F.lit(0.0)).alias("item_cnt_month"), cell["item_price"].alias("item_price")
    )
