"""Forecast drifts equal two sums kept in a plain loop over each series."""

import datetime as dt
import random

import pytest

from gridrev.operators.drift import forecast_drifts

SCHEMA = "scope string, event_id string, from_ts string, forecast_gco2_kwh double, actual_gco2_kwh double"
START = dt.datetime(2026, 1, 1)


def window(scope, i, forecast, actual):
    start = START + dt.timedelta(minutes=30 * i)
    return scope, f"{scope}-{i:05}", start.strftime("%Y-%m-%dT%H:%MZ"), forecast, actual


def loop(rows, slack, limit):
    """Drifts of one series by the definition, one window after another."""
    rows = sorted((r for r in rows if r[3] is not None and r[4] is not None and abs(r[4]) < float("inf")), key=lambda r: (r[2], r[1]))
    found = []
    for direction, sign in (("low", 1), ("high", -1)):
        total, run = 0.0, []
        for row in rows + [None]:
            if row is not None:
                total = max(0.0, total + sign * (row[4] - row[3]) - slack)
            if row is not None and total > 0:
                run.append((row, total))
                continue
            beyond = [r for r, s in run if s > limit]
            if beyond:
                end = None if row is None else run[-1][0][2]
                found.append((row_scope(run), direction, beyond[0][1], run[0][0][2], beyond[0][2], end, max(s for _, s in run)))
            run = []
    return found


def row_scope(run):
    return run[0][0][0]


def text(moment):
    return None if moment is None else moment.strftime("%Y-%m-%dT%H:%MZ")


def drifts(spark, rows, **kw):
    out = forecast_drifts(spark.createDataFrame(rows, SCHEMA), **kw).collect()
    return sorted(
        (r.scope, r.direction, r.event_id, text(r.drift_start), text(r.alarm_at), text(r.drift_end), r.peak) for r in out
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_a_loop_over_many_days(spark, seed):
    rng = random.Random(seed)
    rows = []
    for scope in ("A", "B", "C"):
        lean = 0
        for i in range(700):
            if rng.random() < 0.02:
                lean = rng.choice([-25, -8, 0, 8, 25])
            if rng.random() < 0.1:
                continue
            actual = rng.choice([None, float("nan"), float("inf")]) if rng.random() < 0.05 else 200.0 + lean + rng.randint(-15, 15)
            rows.append(window(scope, i, 200.0, actual))
    expected = sorted(d for s in ("A", "B", "C") for d in loop([r for r in rows if r[0] == s], 10, 100))
    assert len(expected) > 5
    assert drifts(spark, rows) == expected


def test_one_drift_over_several_days_stays_one(spark):
    rows = [window("A", i, 100.0, 111.0) for i in range(200)]
    assert drifts(spark, rows) == [("A", "low", "A-00100", "2026-01-01T00:00Z", "2026-01-03T02:00Z", None, 200.0)]


def test_fractions_that_cancel_end_a_drift(spark):
    """0.1 has no exact double: what is left of it must not join two drifts."""
    errors = [10.1, 10.2, 9.7] * 20
    rows = [window("A", i, 0.0, e) for i, e in enumerate(errors)]
    got = drifts(spark, rows, limit=0.25)
    assert len(got) == 20


def test_nothing_to_judge(spark):
    assert drifts(spark, []) == []
    assert drifts(spark, [window("A", 0, None, 500.0), ("A", "k", "n/a", 1.0, 900.0), (None, "k", "2026-01-01T00:00Z", 1.0, 900.0)]) == []
