"""The end-to-end run's failure paths and the shape of the physical plans."""

import os

import pytest
from tillpanel.plans import analytics, cleaning, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [features.build_features, cleaning.clean_sales,
     analytics.category_shop_pivot, analytics.top_categories_per_shop],
)
def test_no_python_in_batch_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_panel_windows_reuse_the_item_partitioning(spark, small_dir):
    plan = _plan(features.build_features(spark, small_dir))
    windows = plan[plan.index("Window [") : plan.index("Generate explode")]
    assert "Exchange" not in windows and "Exchange hashpartitioning(item_id" in plan


def test_scans_read_only_the_needed_columns(spark, small_dir):
    plan = _plan(analytics.block_totals(spark, small_dir))
    assert "ReadSchema: struct<date_block_num:bigint,item_cnt_day:double>" in plan
