"""Exact quantiles equal those of a plain sort, whatever part of a column they lie in."""

import numpy as np
import pytest
from tillpanel.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("sort_at_most", [1, 50, 100_000])
def test_quantiles_match_a_sort(spark, sort_at_most):
    rng = np.random.default_rng(4)
    prices = rng.lognormal(6, 1, 3000).round(2)
    units = rng.choice([-1.0, 1.0, 1.0, 1.0, 2.0, 900.0], 3000)
    rows = [(float(a), float(b), None) for a, b in zip(prices, units)] + [(None, float("nan"), None)] * 5
    df = spark.createDataFrame(rows, "price double, units double, nothing double").repartition(5)
    got = exact_quantiles(df, ["price", "units", "nothing"], PROBS, sort_at_most)
    assert got["price"] == pytest.approx(np.quantile(prices, PROBS).tolist(), rel=1e-12)
    assert got["units"] == pytest.approx(np.quantile(units, PROBS).tolist(), rel=1e-12)
    assert got["nothing"] == [None] * len(PROBS)


def test_quantiles_of_few_rows(spark):
    df = spark.createDataFrame([(1.0, 7), (2.0, None)], "a double, b int")
    assert exact_quantiles(df, ["a", "b"], [0.25, 0.5], 1) == {"a": [1.25, 1.5], "b": [7.0, 7.0]}
    assert exact_quantiles(df.limit(0), ["a"], [0.5]) == {"a": [None]}
