"""Physical plans: JVM-side expressions, pruned scans and map-side reduction."""

import os

import pytest

from gridrev.plans import forecast, history, quality, serving
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        serving.trend_series,
        serving.status_by_scope,
        forecast.rolling_day_mean,
        forecast.index_transitions,
        history.revision_counts,
        history.window_versions,
        quality.message_parse_failures,
        quality.delivery_order_inversions,
    ],
)
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(forecast.hourly_means(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<from_ts:string,forecast_gco2_kwh:double,actual_gco2_kwh:double,scope:string>" in plan


def test_series_filter_reaches_the_scan(spark):
    plan = _plan(serving.latest_kpis(spark, os.path.join(data_root(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(scope), EqualTo(scope,NATIONAL)]" in plan
