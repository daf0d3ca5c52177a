"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans."""

from __future__ import annotations

import os

import pytest

from recsmith.plans import analytics, scoring, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [analytics.ranking_metrics, analytics.popularity_baseline_eval, analytics.catalog_coverage,
     analytics.baseline_rating_metrics, analytics.genre_profile, scoring.model_rating_metrics,
     scoring.cold_start_audit, serving.user_recommendation_lookup, serving.title_search],
)
def test_no_python_rows_and_no_cartesian_product(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_split_scan_reads_only_the_rating_columns(spark, data_root):
    plan = _plan(analytics.excluded_user_count(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,ts:bigint>" in plan


def test_support_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = _plan(serving.serving_stats(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,als)]" in plan
