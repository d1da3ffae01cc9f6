"""Complete half-hourly series and the footprint of metered electricity, on made-up readings."""

import datetime as dt

from gridrev.operators.footprint import complete_series, usage_footprint

STATE = "scope string, event_id string, from_ts string, fetched_at_ts timestamp, forecast_gco2_kwh double, actual_gco2_kwh double"
FETCHED = dt.datetime(2026, 1, 9)


def row(start, forecast, actual, scope="NATIONAL", key="k", fetched=FETCHED):
    return scope, key, start, fetched, forecast, actual


def series(spark, rows):
    out = complete_series(spark.createDataFrame(rows, STATE)).orderBy("scope", "window_start").collect()
    return [(r.scope, r.window_start.strftime("%d %H:%M"), r.intensity, r.origin) for r in out]


def test_gaps_are_filled_across_midnight(spark):
    rows = [row("2026-01-01T23:00Z", 90.0, 100.0), row("2026-01-02T00:30Z", 130.0, float("nan"))]
    assert series(spark, rows) == [
        ("NATIONAL", "01 23:00", 100.0, "measured"),
        ("NATIONAL", "01 23:30", 110.0, "interpolated"),
        ("NATIONAL", "02 00:00", 120.0, "interpolated"),
        ("NATIONAL", "02 00:30", 130.0, "forecast"),
    ]


def test_measured_counts_before_later_forecasts_and_ties_go_to_the_greater_key(spark):
    later = FETCHED + dt.timedelta(hours=1)
    rows = [
        row("2026-01-01T10:00Z", 1.0, 50.0, key="a"),
        row("2026-01-01T10:00:00Z", 1.0, 60.0, key="b"),
        row("2026-01-01T10:00+00:00", 70.0, None, key="c", fetched=later),
        row("2026-01-01T10:00:01Z", 1.0, 80.0, key="d", fetched=later),
        row("2026-01-01T10:30Z", float("inf"), None, key="e"),
    ]
    assert series(spark, rows) == [("NATIONAL", "01 10:00", 60.0, "measured")]


def test_empty_series(spark):
    assert series(spark, []) == []


def test_footprint_counts_unmatched_use_apart(spark):
    state = spark.createDataFrame(
        [row("2026-01-01T10:00Z", 1.0, 200.0), row("2026-01-01T10:30Z", 50.0, None), row("2026-01-01T11:00Z", 1.0, 9.0, scope="REGION")], STATE
    )
    day = dt.datetime(2026, 1, 1)
    uses = [
        (1, day.replace(hour=10, minute=29, second=59), 2.0),
        (1, day.replace(hour=10, minute=29, second=59), 2.0),
        (1, day.replace(hour=10, minute=30), 1.0),
        (1, day.replace(hour=11), 4.0),
        (2, day.replace(hour=11), 3.0),
        (2, day.replace(hour=10), -1.0),
        (2, day.replace(hour=10), float("nan")),
        (2, day.replace(hour=10), None),
        (None, day, 1.0),
        (3, None, 1.0),
    ]
    out = usage_footprint(spark.createDataFrame(uses, "user_id bigint, used_at timestamp, kwh double"), state)
    got = sorted((r.user_id, r.usage_date.day, r.kwh, r.matched_kwh, r.grams_co2) for r in out.collect())
    assert got == [(1, 1, 9.0, 5.0, 850.0), (2, 1, 3.0, 0.0, None)]
