import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from gridrev.operators.readings import latest_per_key, valid_readings
from gridrev.operators.changes import bronze_latest, replay_by_day, silver_differences
from gridrev.operators.quality import scope_outage_status
from gridrev.operators.upsert import merge_into_silver, read_silver, to_silver_rows, upsert
from gridrev.schemas import READING_COLUMNS, STATE_COLUMNS
from gridrev.session import shared_root
from gridrev.streaming.refresh import read_kpis, refresh_kpis
from gridrev.streaming.silver import silver_batch
from tests.compare import normalise
from tests.conftest import data_root, reading

OLD = "2026-02-05T20:31:00+00:00"
NEW = "2026-02-05T20:59:00+00:00"


def _latest(readings, rows):
    return to_silver_rows(latest_per_key(valid_readings(readings(rows))))


def test_newer_wins_versus_last_batch_wins(spark, readings):
    target = _latest(readings, [reading(actual=137.0, fetched_at=NEW)])
    stale = _latest(readings, [reading(actual=143.0, fetched_at=OLD)])
    assert upsert(target, stale, newer_wins=True).first().actual_gco2_kwh == 137.0
    assert upsert(target, stale, newer_wins=False).first().actual_gco2_kwh == 143.0


def test_null_measure_overwrites(spark, readings):
    target = _latest(readings, [reading(actual=137.0, fetched_at=OLD)])
    newer = _latest(readings, [reading(actual=None, fetched_at=NEW)])
    assert upsert(target, newer).first().actual_gco2_kwh is None


def test_unmatched_rows_kept_and_inserted(spark, readings):
    target = _latest(readings, [reading(event_id="a"), reading(event_id="b")])
    updates = _latest(readings, [reading(event_id="b", actual=1.0, fetched_at=NEW), reading(event_id="c")])
    got = {r.event_id: r.actual_gco2_kwh for r in upsert(target, updates).collect()}
    assert got == {"a": 143.0, "b": 1.0, "c": 143.0}


def test_null_keys_never_match(spark, readings):
    cols = ["event_id", "actual_gco2_kwh"]
    target = spark.createDataFrame([(None, 1.0), ("a", 2.0)], "event_id string, actual_gco2_kwh double")
    updates = spark.createDataFrame([(None, 3.0)], "event_id string, actual_gco2_kwh double")
    assert upsert(target, updates, newer_wins=False).count() == 3
    assert sorted(r[1] for r in upsert(target.select(*cols), updates, newer_wins=False).collect()) == [1.0, 2.0, 3.0]


def test_merge_rewrites_only_touched_dates_and_is_idempotent(spark, readings, tmp_path):
    path = str(tmp_path / "silver")
    first = _latest(readings, [
        reading(event_id="d1", from_ts="2026-02-01T10:00Z", to_ts="2026-02-01T10:30Z", fetched_at=OLD),
        reading(event_id="d2", from_ts="2026-02-02T10:00Z", to_ts="2026-02-02T10:30Z", fetched_at=OLD),
    ])
    merge_into_silver(spark, first, path)
    untouched = os.path.join(path, "window_date=2026-02-01")
    before = sorted(os.listdir(untouched))
    update = _latest(readings, [
        reading(event_id="d2", from_ts="2026-02-02T10:00Z", to_ts="2026-02-02T10:30Z", actual=1.0, fetched_at=NEW),
    ])
    merge_into_silver(spark, update, path)
    assert sorted(os.listdir(untouched)) == before
    once = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    merge_into_silver(spark, update, path)
    twice = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert once == twice
    assert {r.event_id: r.actual_gco2_kwh for r in spark.read.parquet(path).collect()} == {"d1": 143.0, "d2": 1.0}


def test_merge_reads_only_touched_partitions(spark, readings, tmp_path):
    path = str(tmp_path / "silver")
    merge_into_silver(spark, _latest(readings, [reading()]), path)
    plan = spark.read.parquet(path).where(F.col("window_date").isin(["2026-02-05"]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_date" in plan


def test_trailing_figures_prune_silver_partitions(spark, readings, tmp_path):
    import datetime as dt

    from gridrev.operators import serving

    path = str(tmp_path / "silver")
    rows = [
        reading(event_id=f"d{d}", from_ts=f"2026-02-0{d}T10:00Z", to_ts=f"2026-02-0{d}T10:30Z", fetched_at=OLD)
        for d in range(1, 6)
    ]
    merge_into_silver(spark, _latest(readings, rows), path)
    as_of = dt.datetime(2026, 2, 6, tzinfo=dt.timezone.utc)
    df = serving.trend_series(spark.read.parquet(path), as_of)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_date" in plan and "(window_date#" in plan
    assert [r.event_id for r in df.collect()] == ["d5"]


def test_first_batch_without_rows_leaves_silver_usable(spark, readings, tmp_path):
    path = str(tmp_path / "silver")
    apply = silver_batch(spark, path, str(tmp_path / "quarantine"))
    apply(readings([reading(fetched_at="pending")]), 0)
    assert read_silver(spark, path).count() == 0
    apply(readings([reading()]), 1)
    assert read_silver(spark, path).count() == 1


def test_key_whose_bounds_change_has_one_row(spark, readings, tmp_path):
    path = str(tmp_path / "silver")
    merge_into_silver(spark, _latest(readings, [reading(from_ts="2026-02-01T10:00Z", fetched_at=OLD)]), path)
    merge_into_silver(spark, _latest(readings, [reading(from_ts="2026-02-03T10:00Z", fetched_at=NEW)]), path)
    assert [str(r.window_date) for r in read_silver(spark, path).collect()] == ["2026-02-03"]
    merge_into_silver(spark, _latest(readings, [reading(from_ts="2026-02-01T10:00Z", fetched_at=OLD)]), path)
    assert [str(r.window_date) for r in read_silver(spark, path).collect()] == ["2026-02-03"]


def test_odd_history_by_fetch_day_equals_one_pass(spark, tmp_path):
    bronze = spark.read.parquet(os.path.join(data_root(), "odd", "bronze_readings.parquet"))
    # Every fourth day keeps the test short; keys still move between dates.
    bronze = valid_readings(bronze).where("day(fetched_at_ts) % 4 = 0").select(*READING_COLUMNS)
    seen, expected = set(), []
    keys = valid_readings(bronze).groupBy(F.to_date("fetched_at_ts").alias("d")).agg(F.collect_list("event_id").alias("k"))
    for r in keys.orderBy("d").collect():
        new = set(r.k)
        expected.append((r.d, len(r.k), len(new - seen), len(new & seen), len(seen | new)))
        seen |= new
    days = replay_by_day(spark, bronze, str(tmp_path / "silver")).orderBy("batch_date").collect()
    assert [tuple(r) for r in days] == expected
    silver = read_silver(spark, str(tmp_path / "silver")).select(*STATE_COLUMNS)
    assert normalise(silver.collect()) == normalise(bronze_latest(bronze).collect())


def test_replayed_batch_restores_a_date_lost_in_a_crash(spark, readings, tmp_path):
    path = str(tmp_path / "silver")
    apply = silver_batch(spark, path)
    apply(readings([reading(event_id="a", fetched_at=OLD), reading(event_id="b", fetched_at=OLD)]), 0)
    update = readings([reading(event_id="b", actual=1.0, fetched_at=NEW)])
    apply(update, 1)
    shutil.rmtree(os.path.join(path, "window_date=2026-02-05"))  # the old files went, the new ones never came
    silver_batch(spark, path)(update, 1)
    assert {r.event_id: r.actual_gco2_kwh for r in read_silver(spark, path).collect()} == {"a": 143.0, "b": 1.0}


def test_kpis_fall_back_and_keep_scope_texts(spark, readings, tmp_path):
    silver, kpis = str(tmp_path / "silver"), str(tmp_path / "kpis")
    apply = silver_batch(spark, silver, after_merge=lambda merged, _: refresh_kpis(spark, merged, kpis))
    later = {"from_ts": "2026-02-06T10:00Z", "to_ts": "2026-02-06T10:30Z"}
    apply(readings([reading(event_id="a", scope="007", fetched_at=OLD), reading(event_id="e", scope="", fetched_at=OLD),
                    reading(event_id="b", scope="007", fetched_at=OLD, **later)]), 0)
    assert {r.scope: r.event_id for r in read_kpis(spark, kpis).collect()} == {"007": "b", "": "e"}
    apply(readings([reading(event_id="b", scope=None, fetched_at=NEW, **later)]), 1)
    assert {r.scope: r.event_id for r in read_kpis(spark, kpis).collect()} == {"007": "a", "": "e"}


def test_audit_lists_each_kind_of_difference(spark, readings):
    rebuilt = readings([reading(event_id=k) for k in "abcd"])
    live = readings([reading(event_id="a"), reading(event_id="b", actual=None), *[reading(event_id="c")] * 2, reading(event_id="x")])
    found = {r.event_id: (r.difference, r.live_rows) for r in silver_differences(rebuilt, live).collect()}
    assert found == {"b": ("changed", 1), "c": ("duplicated", 2), "d": ("missing", 0), "x": ("extra", 1)}


def test_overdue_windows_do_not_depend_on_the_layout(spark, readings, tmp_path):
    from gridrev.operators.serving import missing_actuals

    late = reading(from_ts="2026-02-09T10:00Z", to_ts="2026-02-01T10:00Z", actual=None)
    latest = _latest(readings, [late])
    merge_into_silver(spark, latest, str(tmp_path / "silver"))
    as_of = dt.datetime(2026, 2, 5, tzinfo=dt.timezone.utc)
    assert missing_actuals(latest, as_of).count() == 1
    assert missing_actuals(read_silver(spark, str(tmp_path / "silver")), as_of).count() == 1


def test_outage_status_of_stopped_and_gapped_series(spark, readings):
    rows = [("s", h) for h in ("10:00", "10:30")] + [("g", h) for h in ("08:00", "10:30", "11:00", "11:30")] + [("o", "11:30")]
    state = readings([reading(event_id=f"{s}{h}", scope=s, from_ts=f"2026-02-05T{h}Z") for s, h in rows])
    as_of = dt.datetime(2026, 2, 5, 12, 10, tzinfo=dt.timezone.utc)
    found = {r.scope: (r.gap_start and r.gap_start.strftime("%H:%M"), r.missing_windows, r.in_outage)
             for r in scope_outage_status(state, as_of).collect()}
    assert found == {"s": ("11:00", 2, False), "g": ("08:30", 4, True), "o": (None, 0, False)}


def test_cluster_without_shared_folder_is_refused(monkeypatch):
    from types import SimpleNamespace

    context = SimpleNamespace(
        master="spark://host:7077", getConf=lambda: {}, getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
