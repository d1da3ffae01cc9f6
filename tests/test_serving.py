import datetime as dt

from gridrev.operators import serving
from gridrev.operators.readings import latest_per_key, valid_readings
from gridrev.operators.upsert import to_silver_rows
from tests.conftest import reading

AS_OF = dt.datetime(2026, 2, 6, tzinfo=dt.timezone.utc)


def _silver(readings, rows):
    return to_silver_rows(latest_per_key(valid_readings(readings(rows))))


def _window(i, start, **kw):
    return reading(event_id=f"k{i:03d}", from_ts=start, to_ts=start, fetched_at="2026-02-05T23:59:00Z", **kw)


def test_empty_silver(spark, readings):
    empty = _silver(readings, [])
    assert serving.latest_kpis(empty).count() == 0
    s = serving.status_summary(empty).collect()
    assert [tuple(x) for x in s] == [("No data yet.", "N/A", "N/A")]
    r = serving.serving_refresh(empty, AS_OF).collect()
    assert len(r) == 1
    assert (r[0].window_count, r[0].warming_up, r[0].point_count, r[0].trend_ready) == (0, True, 0, False)
    assert r[0].latest_source is None and r[0].coverage_start is None


def test_trailing_range_is_inclusive_and_open_above(spark, readings):
    rows = [
        _window(1, "2026-02-05T00:00Z"),  # exactly at the cutoff
        _window(2, "2026-02-04T23:59Z"),  # a minute before
        _window(3, "2026-02-06T05:00Z"),  # after as_of
    ]
    got = {r.event_id for r in serving.trend_series(_silver(readings, rows), AS_OF).collect()}
    assert got == {"k001", "k003"}


def test_index_distribution_drops_null_and_orders(spark, readings):
    rows = [
        _window(1, "2026-02-05T10:00Z", index="low"),
        _window(2, "2026-02-05T10:30Z", index="low"),
        _window(3, "2026-02-05T11:00Z", index="high"),
        _window(4, "2026-02-05T11:30Z", index=None),
        _window(5, "2026-02-05T12:00Z", index="Moderate"),
    ]
    got = [tuple(r) for r in serving.index_distribution(_silver(readings, rows), AS_OF).collect()]
    assert got == [("low", 2), ("Moderate", 1), ("high", 1)]


def test_newest_window_shows_missing_actual(spark, readings):
    for missing in (None, float("nan")):
        rows = [_window(1, "2026-02-05T10:00Z", actual=50.0), _window(2, "2026-02-05T10:30Z", actual=missing)]
        k = serving.latest_kpis(_silver(readings, rows)).first()
        assert k.event_id == "k002" and k.actual_whole is None and k.delta is None and k.delta_label == "N/A"


def test_thresholds(spark, readings):
    nine = [_window(i, f"2026-02-0{1 + i // 48}T{(i % 48) // 2:02d}:{30 * (i % 2):02d}Z") for i in range(9)]
    ten = nine + [_window(99, "2026-02-05T23:30Z")]
    assert serving.serving_refresh(_silver(readings, nine), AS_OF).first().warming_up is True
    r = serving.serving_refresh(_silver(readings, ten), AS_OF).first()
    assert r.warming_up is False and r.point_count == 1 and r.trend_ready is False
    two = ten + [_window(98, "2026-02-05T23:00Z")]
    assert serving.serving_refresh(_silver(readings, two), AS_OF).first().trend_ready is True


def test_newest_ties_go_to_greater_key(spark, readings):
    rows = [_window(1, "2026-02-05T10:00Z", source="a"), _window(2, "2026-02-05T10:00:00Z", source="b")]
    assert serving.status_summary(_silver(readings, rows)).first().source_text == "b"


def test_small_serving_figures(spark, readings):
    rows = [
        _window(1, "2026-02-05T10:00Z", source="a"),
        _window(2, "2026-02-05T10:30Z", source="b"),
        _window(3, "2026-02-01T10:30Z", source="c"),
    ]
    silver = _silver(readings, rows)
    cov = serving.coverage(silver).first()
    assert (cov.coverage_start.day, cov.coverage_end.day) == (1, 5)
    assert serving.freshness(silver).first().latest_fetched_at.hour == 23
    assert tuple(serving.warmup_status(silver).first()) == (3, True)
    assert tuple(serving.trend_status(silver, AS_OF).first()) == (2, True)
    assert serving.latest_source(silver).first().source == "b"
    assert serving.latest_source(_silver(readings, [])).count() == 0
    order = [r.event_id for r in serving.chronological(silver).collect()]
    assert order == ["k003", "k001", "k002"]
