"""The recorded run, condensed to the first and last poll of each of its seven windows."""

import datetime as dt

import pytest

from gridrev.functions import window_key
from gridrev.operators import serving
from gridrev.operators.readings import latest_per_key, valid_readings
from gridrev.operators.upsert import to_silver_rows

# (window start, forecast, actual, fetch time) on 2026-02-05; first and last poll of each window.
RUN = [
    ("20:00", 137, 143, "20:31:52.872475"),
    ("20:00", 137, 137, "20:59:17.369724"),
    ("20:30", 117, 137, "21:00:18.332539"),
    ("20:30", 117, 130, "21:29:46.620586"),
    ("21:00", 125, 130, "21:30:47.836163"),
    ("21:00", 125, 122, "21:59:13.828111"),
    ("21:30", 114, 122, "22:00:14.823657"),
    ("21:30", 114, 114, "22:29:42.689135"),
    ("22:00", 105, 114, "22:30:43.559060"),
    ("22:00", 105, 110, "22:59:10.309893"),
    ("22:30", 99, 110, "23:00:11.212959"),
    ("22:30", 99, 99, "23:29:39.689086"),
    ("23:00", 100, 99, "23:30:42.246595"),
    ("23:00", 100, 90, "23:58:18.928710"),
]
AS_OF = dt.datetime(2026, 2, 6, tzinfo=dt.timezone.utc)


def _end(start):
    h, m = map(int, start.split(":"))
    m += 30
    return f"{h + m // 60:02d}:{m % 60:02d}"


@pytest.fixture
def silver(spark, readings):
    rows = [
        (None, f"2026-02-05T{s}Z", f"2026-02-05T{_end(s)}Z", float(f), float(a), "moderate",
         f"2026-02-05T{t}+00:00", "gridapi.example/intensity", "NATIONAL")
        for s, f, a, t in RUN
    ]
    df = readings(rows).withColumn("event_id", window_key("from_ts", "to_ts"))
    return to_silver_rows(latest_per_key(valid_readings(df)))


def test_seven_windows_keep_their_last_poll(silver):
    rows = silver.orderBy("window_start").collect()
    assert len(rows) == 7
    assert rows[0].event_id == "3ba3bf9924bcea0f63f45dd9b2fee9b1c7986d3ed3399240ba9d8a00ee8f317d"
    assert [r.actual_gco2_kwh for r in rows] == [137, 130, 122, 114, 110, 99, 90]


def test_deltas_in_time_order(silver):
    got = [r.forecast_actual_delta for r in serving.serving_frame(silver).collect()]
    assert got == [0, 13, -3, 0, 5, 0, -10]


def test_headline_figures(silver):
    k = serving.latest_kpis(silver).collect()
    assert len(k) == 1
    assert (k[0].forecast_whole, k[0].actual_whole, k[0].delta_label, k[0]["index"]) == (100, 90, "-10.0", "moderate")


def test_status_texts(silver):
    s = serving.status_summary(silver).first()
    assert s.coverage_text == "2026-02-05 20:00:00+00:00 → 2026-02-05 23:30:00+00:00"
    assert s.latest_fetch_text == "2026-02-05 23:58:18.928710+00:00"
    assert s.source_text == "gridapi.example/intensity"


def test_warm_up_trend_and_distribution(silver):
    r = serving.serving_refresh(silver, AS_OF).first()
    assert (r.window_count, r.warming_up, r.point_count, r.trend_ready) == (7, True, 7, True)
    assert [tuple(x) for x in serving.index_distribution(silver, AS_OF).collect()] == [("moderate", 7)]
