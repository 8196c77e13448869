"""Exact quantiles of whole columns in bounded memory, however many values differ.

A quantile lies between values of known rank.  Approximate quantiles cut the
column into pieces around these ranks, and the rows of each piece are counted,
which tells the pieces that hold the ranks.  Those shrink by a factor of some
thousands each time; once they are small, their values are sorted.  Only
counts and single values reach the driver, and no rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The rank of an approximate quantile is most likely off by less than two parts of the rows in so many.
ACCURACY = 10_000
#: Size of the sketches that give them.
SKETCH = 30_000

#: Rows, least and greatest value of a piece.
Piece = tuple[int, float, float]


def _around(v: Column, shares: Iterable[float]) -> Column:
    """Approximate quantiles of ``v`` that most likely enclose the values at ``shares`` of its rows."""
    near = sorted({min(1.0, max(0.0, s + d / ACCURACY)) for s in shares for d in (-2, 2)})
    sketch = F.kll_sketch_agg_double(v, F.lit(SKETCH))
    return F.when(F.count(v) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, near))))


def _cut(rows: DataFrame, pivots: Iterable[float]) -> list[Piece]:
    """The values between the pivots, and those equal to each, as pieces."""
    v = F.col("v")
    place = reduce(lambda n, p: n + (v >= p).cast("int") + (v > p).cast("int"), sorted(set(pivots)), F.lit(0))
    found = rows.groupBy(place.alias("place")).agg(F.count("v"), F.min("v"), F.max("v"))
    return [tuple(r)[1:] for r in found.collect()]  # at most two for each pivot, and one


def _values_at(rows: DataFrame, ranks: list[int], pivots: list[float], sort_at_most: int) -> dict[int, float]:
    """The values at ``ranks``, counted from 0, in the order of column ``v``."""
    pieces = _cut(rows, pivots)
    while True:
        pieces.sort(key=lambda piece: piece[1])
        starts = accumulate((n for n, _, _ in pieces), initial=0)
        holding = [(p, [r - s for r in ranks if s <= r < s + p[0]], s) for p, s in zip(pieces, starts)]
        holding = [(p, own, s, F.col("v").between(p[1], p[2])) for p, own, s in holding if own]
        wide = [(p, own, inside) for p, own, _, inside in holding if p[0] > sort_at_most and p[1] < p[2]]
        if not wide:
            break
        near = rows.agg(*[_around(F.when(inside, F.col("v")), [(r + 0.5) / p[0] for r in own]) for p, own, inside in wide])
        pivots = [x for found in near.first() for x in found] + [p[1] for p, _, _ in wide]
        gone = {p for p, _, _ in wide}
        within = reduce(Column.__or__, [inside for _, _, inside in wide])
        pieces = [p for p in pieces if p not in gone] + _cut(rows.where(within), pivots)
    found = {s + r: p[1] for p, own, s, _ in holding for r in own}
    small = [(own, s, inside) for p, own, s, inside in holding if p[1] < p[2]]
    if small:
        ordered = [F.array_sort(F.collect_list(F.when(inside, F.col("v")))) for _, _, inside in small]
        picked = [F.array(*[F.get(o, F.lit(r)) for r in own]) for o, (own, _, _) in zip(ordered, small)]
        for (own, s, _), values in zip(small, rows.agg(*picked).first()):
            found |= {s + r: x for r, x in zip(own, values)}
    return found


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], sort_at_most: int = 100_000
) -> dict[str, list[float | None]]:
    """The quantiles ``probs`` of each column over its values that are neither null nor NaN.

    They are linear between the values around position (n-1)p.  A column
    without values has null quantiles.  Each column is read three times or
    more, so save ``df`` first if it is costly to compute.  ``sort_at_most``
    says how many rows of a piece are sorted at once; it doesn't change the
    result.
    """
    out, numbers = {}, [F.col(c).cast("double") for c in cols]
    known = df.select([F.when(~F.isnan(v), v).alias(f"v{i}") for i, v in enumerate(numbers)])
    near = known.agg(*[F.struct(F.count(v), _around(F.col(v), probs)) for v in known.columns]).first() if cols else []
    for c, v, (n, pivots) in zip(cols, known.columns, near):
        rows = known.select(F.col(v).alias("v")).where("v IS NOT NULL")
        if not n:
            out[c] = [None] * len(probs)
            continue
        places = [(n - 1) * p for p in probs]
        ranks = sorted({f(x) for x in places for f in (math.floor, math.ceil)})
        values = _values_at(rows, ranks, pivots, sort_at_most)
        out[c] = []
        for x in places:
            low, high, share = values[math.floor(x)], values[math.ceil(x)], x - math.floor(x)
            out[c].append(low if low == high else low * (1 - share) + high * share)
    return out
