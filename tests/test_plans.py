"""Physical plans: no Python in the scoring path, no nested-loop spatial joins, pruned scans."""

import os

import pytest

from floodready.plans import analytics, feeds, live, terrain, wards


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scoring_runs_without_python_workers(spark, base):
    for df in (live.risk_class_job(spark, base), live.live_rescore(spark, base),
               analytics.summary_by_city(spark, base)):
        p = plan_of(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("job", [terrain.drains_in_wards, terrain.pixels_in_wards, terrain.ward_drainage_density,
                                 feeds.fresh_feed_asof])
def test_no_nested_loop_or_cartesian_joins(spark, base, job):
    p = plan_of(job(spark, base))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scans_read_only_needed_columns(spark, base):
    p = plan_of(wards.wards_with_scores(spark, base))
    assert "boundary" not in p and "rain_risk_component" not in p


def test_filters_reach_the_scan(spark, base):
    p = plan_of(wards.alert_expiry_audit(spark, base))
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,true), IsNotNull(expires_at)" in p.replace("\n", " ")
