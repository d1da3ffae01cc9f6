"""Approximate figures against exact answers computed by brute force."""

import bisect
import os

from pyspark.sql import functions as F

from gridrev.operators.quality import approx_windows_per_day, message_readings
from gridrev.operators.readings import valid_readings
from gridrev.plans import forecast, quality
from tests.conftest import data_root

FOLDER = "sf0.01"


def _rank_ok(sorted_values, value, q):
    """True when some position of ``value`` is within 1% of n of the q-quantile rank."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value) - 1
    target = q * n
    slack = 0.01 * n + 1
    return lo <= hi and lo - slack <= target <= hi + 1 + slack


def test_delivery_delay_quantiles_within_rank_bound(spark):
    folder = os.path.join(data_root(), FOLDER)
    got = {(r.topic, r.partition): r for r in quality.delivery_delay_quantiles(spark, folder).collect()}
    msgs = message_readings(spark.read.parquet(os.path.join(folder, "topic_messages.parquet")))
    delays = (
        msgs.where(F.col("fetched_at_ts").isNotNull())
        .select(
            "topic",
            "partition",
            ((F.unix_micros("timestamp") - F.unix_micros("fetched_at_ts")) / F.lit(1e6)).alias("d"),
        )
        .groupBy("topic", "partition")
        .agg(F.sort_array(F.collect_list("d")).alias("ds"))
        .collect()
    )
    assert delays
    for r in delays:
        g = got[(r.topic, r.partition)]
        assert g.records == len(r.ds)
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            assert _rank_ok(r.ds, v, q)


def test_forecast_error_quantiles_within_rank_bound(spark):
    folder = os.path.join(data_root(), FOLDER)
    got = {r.scope: r for r in forecast.forecast_error_quantiles(spark, folder).collect()}
    state = spark.read.parquet(os.path.join(folder, "window_state.parquet"))
    paired = state.where(
        F.col("forecast_gco2_kwh").isNotNull() & ~F.isnan("forecast_gco2_kwh")
        & F.col("actual_gco2_kwh").isNotNull() & ~F.isnan("actual_gco2_kwh")
    )
    errors = paired.groupBy("scope").agg(
        F.sort_array(F.collect_list(F.col("actual_gco2_kwh") - F.col("forecast_gco2_kwh"))).alias("es")
    ).collect()
    assert len(errors) == len(got)
    for r in errors:
        g = got[r.scope]
        assert g.paired == len(r.es)
        for q, v in ((0.25, g.q25), (0.5, g.q50), (0.75, g.q75)):
            assert _rank_ok(r.es, v, q)


def test_windows_per_day_estimate_within_five_percent(spark):
    folder = os.path.join(data_root(), FOLDER)
    got = {(r.scope, r.window_date): r for r in quality.approx_windows_per_day(spark, folder).collect()}
    v = valid_readings(spark.read.parquet(os.path.join(folder, "bronze_readings.parquet")))
    exact = v.groupBy("scope", F.to_date("window_start").alias("window_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("event_id").alias("windows")
    ).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.scope, r.window_date)]
        assert g.readings == r.readings
        assert abs(g.windows_estimate - r.windows) <= 0.05 * r.windows


def test_windows_of_usual_days_are_counted_exactly(spark):
    """A small group's sketch holds its keys themselves, not a full set of registers."""
    rows = spark.range(300 * 48).selectExpr(
        "concat('k', id) AS event_id", "'2026-02-05T10:00Z' AS from_ts", "'2026-02-05T10:30Z' AS to_ts",
        "'2026-02-05T11:00:00Z' AS fetched_at", "concat('made-up-', id % 300) AS scope",
    )
    found = approx_windows_per_day(rows).collect()
    assert len(found) == 300 and {(r.readings, r.windows_estimate) for r in found} == {(48, 48.0)}
