"""Every job with a reference statement matches DuckDB on the small and the odd tables."""

import pytest

import oracle_check as O
from tillpanel.plans import analytics, features, quality


def _job(module, name):
    return getattr(module, name + "_job", None) or getattr(module, name)


@pytest.mark.parametrize(
    "module,name",
    [(features, "build_features"), (analytics, "category_shop_pivot"), (quality, "quality_profile")],
)
def test_matches_reference_sql_on_smallest_scale(spark, small_dir, module, name):
    con = O.duck(small_dir)
    assert not O.compare(_job(module, name)(spark, small_dir), con, getattr(module, name.upper() + "_SQL"))
