"""Price levels: a series of day prices as few lasting prices, leaving out short discounts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_levels(prices: np.ndarray, change_cost: int) -> np.ndarray:
    """A level for each day: the choice with the fewest days off their level plus ``change_cost`` for each change.

    Levels are values of ``prices``.  Of equally good choices the one with the
    lower level on the first day where they differ wins.  The score of a level
    is the most that can be won from a day to the end by starting on it: its
    days less the cost of changes.  A day raises the score of its own price
    alone, and no score is further than a change below the best one, so going
    backwards takes one step a day, however many prices there are.  The choice
    is then made forwards, always taking the lowest level that can still be best.
    """
    levels, own = np.unique(prices, return_inverse=True)
    own, n = own.tolist(), len(prices)
    score, later = [0] * len(levels), [0] * n  # by level; the score of a day's price without that day
    best, lowest = [0] * (n + 1), [0] * n  # the best score from each day on, and the lowest level that has it
    top = 0
    for day in range(n - 1, -1, -1):
        level = own[day]
        later[day] = score[level]
        score[level] = won = max(score[level], best[day + 1] - change_cost) + 1
        if won > best[day + 1] or (won == best[day + 1] and level < top):
            top = level
        best[day], lowest[day] = max(won, best[day + 1]), top
    chosen, level = [], lowest[0]
    for day in range(n):
        if day:
            stay, change = max(score[level], best[day + 1] - change_cost), best[day] - change_cost
            if stay <= change:
                level = lowest[day] if stay < change else min(level, lowest[day])
        chosen.append(level)
        score[own[day]] = later[day]
    return levels[chosen]


def _of_item(change_cost: int, schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    def find(days: pa.Table) -> pa.Table:
        days = days.sort_by("date")
        prices, dates = days["price"].to_numpy(), days["date"].combine_chunks()
        level = best_levels(prices, change_cost)
        first = np.flatnonzero(np.r_[True, level[1:] != level[:-1]])
        end = np.r_[first[1:], len(level)]
        off = np.add.reduceat((prices != level).astype(np.int64), first)
        items = days["item_id"].combine_chunks().take(pa.array(first))
        found = [items, dates.take(pa.array(first)), dates.take(pa.array(end - 1)), level[first], end - first, off]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in found], names=schema.names).cast(schema)

    return find


def price_levels(lines: DataFrame, change_cost: int = 7) -> DataFrame:
    """The runs of days with one price level for each item.

    An item's day price is the one that most of its lines of the day have, the
    lowest among equals.  Lines are counted before they are shuffled, and an
    item then has one row a day, however many lines it has.
    """
    counted = lines.groupBy("item_id", "date", "item_price").agg(F.count("*").alias("lines"))
    most = F.max_by("item_price", F.struct("lines", -F.col("item_price")))
    days = counted.groupBy("item_id", "date").agg(most.alias("price"))
    types = {"item_id": pa.int64(), "first_day": pa.date32(), "last_day": pa.date32(), "level_price": pa.float64(), "days": pa.int64(), "off_days": pa.int64()}
    schema = "item_id bigint, first_day date, last_day date, level_price double, days bigint, off_days bigint"
    return days.groupBy("item_id").applyInArrow(_of_item(change_cost, pa.schema(types)), schema)
