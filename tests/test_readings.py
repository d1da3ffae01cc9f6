
from gridrev.operators.readings import latest_per_key, valid_readings, with_quarantine_reason
from gridrev.operators.quality import reading_quarantine
from tests.conftest import reading


def test_quarantine_reasons_in_order(spark, readings):
    rows = [
        (None,) * 9,
        reading(event_id=None),
        reading(from_ts=None),
        reading(fetched_at=None),
        reading(from_ts="n/a"),
        reading(to_ts="2026-02-30T20:30Z"),
        reading(fetched_at="pending"),
        reading(),
    ]
    got = [r.reason for r in with_quarantine_reason(readings(rows)).collect()]
    assert got == ["all_null", "missing_key", "missing_bounds", "missing_fetch", "bad_bounds", "bad_bounds", "bad_fetch", None]
    assert reading_quarantine(readings(rows)).count() == 7


def test_latest_reading_keeps_newest_fetch_whole(spark, readings):
    rows = [
        reading(actual=143.0, fetched_at="2026-02-05T20:31:52.872475+00:00"),
        reading(actual=None, index=None, fetched_at="2026-02-05T20:59:17.369724+00:00"),
        reading(actual=999.0, fetched_at="2026-02-05T20:45:00+00:00"),
    ]
    r = latest_per_key(valid_readings(readings(rows))).collect()
    assert len(r) == 1
    assert r[0].actual_gco2_kwh is None and r[0]["index"] is None


def test_ties_break_on_actual_either_order(spark, readings):
    for rows in ([reading(actual=1.0), reading(actual=2.0)], [reading(actual=2.0), reading(actual=1.0)]):
        r = latest_per_key(valid_readings(readings(rows))).first()
        assert r.actual_gco2_kwh == 2.0


def test_ties_rank_null_lowest_and_nan_highest(spark, readings):
    rows = [reading(actual=None), reading(actual=5.0), reading(actual=float("nan"))]
    r = latest_per_key(valid_readings(readings(rows))).first()
    assert r.actual_gco2_kwh != r.actual_gco2_kwh  # NaN
    rows = [reading(actual=None), reading(actual=5.0)]
    assert latest_per_key(valid_readings(readings(rows))).first().actual_gco2_kwh == 5.0


def test_offsets_compare_as_instants(spark, readings):
    rows = [
        reading(actual=1.0, fetched_at="2026-02-05T21:00:00+01:00"),
        reading(actual=2.0, fetched_at="2026-02-05T20:30:00Z"),
    ]
    assert latest_per_key(valid_readings(readings(rows))).first().actual_gco2_kwh == 2.0


def test_latest_per_key_reduces_before_shuffle(spark, readings):
    df = latest_per_key(valid_readings(readings([reading()])))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
