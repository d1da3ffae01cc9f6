"""Several streams into one Silver, its key index and change feed, its repair, Gold and retention.

All readings are made up for the tests.
"""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from gridrev.operators import changes, repair, retention, upsert
from gridrev.operators.changes import bronze_latest, load_by_day, replay_by_day
from gridrev.operators.readings import latest_per_key, valid_readings
from gridrev.operators.upsert import create_silver, merge_into_silver, read_changes, read_silver
from gridrev.plans import tables
from gridrev.schemas import MESSAGE_SCHEMA, PAYLOAD_SCHEMA, READING_COLUMNS, READING_SCHEMA, STATE_COLUMNS
from gridrev.sources.tables import stream_table
from gridrev.streaming.gold import daily_intensity, read_gold, refresh_gold
from gridrev.streaming.silver import maintain_silver, silver_batch
from tests.compare import normalise
from tests.conftest import reading


def stamp(day, hour=0):
    return f"2026-03-{day:02d}T{hour:02d}:00:00.000000+00:00"


def latest(readings, rows):
    return latest_per_key(valid_readings(readings(rows)), "event_id", ["window_start", "window_end"])


def keys(spark, path):
    return {r.event_id: r.actual_gco2_kwh for r in read_silver(spark, path).collect()}


def run(spark, landing, silver, checkpoint):
    maintain_silver(stream_table(spark, landing, READING_SCHEMA), silver, checkpoint).awaitTermination()


def test_streams_with_their_own_checkpoints_share_a_silver(spark, readings, tmp_path):
    silver = str(tmp_path / "silver")
    for name in "ab":
        readings([reading(event_id=name)]).write.parquet(str(tmp_path / name))
        run(spark, str(tmp_path / name), silver, str(tmp_path / f"checkpoint-{name}"))
    assert set(keys(spark, silver)) == {"a", "b"}
    readings([reading(event_id="c")]).write.mode("append").parquet(str(tmp_path / "a"))
    run(spark, str(tmp_path / "a"), silver, str(tmp_path / "checkpoint-a"))
    assert set(keys(spark, silver)) == {"a", "b", "c"}
    # One folder for each stream: with the rows of the last batch, or only its note.
    streams = os.listdir(f"{silver}_staging")
    assert len(streams) == 2 and all(len(os.listdir(f"{silver}_staging/{s}")) == 1 for s in streams)


def test_silver_deleted_and_rebuilt_at_its_path(spark, readings, tmp_path):
    silver, landing, checkpoint = (str(tmp_path / n) for n in ("silver", "landing", "checkpoint"))
    readings([reading(event_id="a")]).write.parquet(landing)
    run(spark, landing, silver, checkpoint)
    shutil.rmtree(silver)
    shutil.rmtree(checkpoint)
    readings([reading(event_id="b")]).write.mode("overwrite").parquet(landing)
    run(spark, landing, silver, checkpoint)
    assert set(keys(spark, silver)) == {"b"}


def test_another_stream_finishes_a_batch_that_stopped(spark, readings, tmp_path, monkeypatch):
    silver = str(tmp_path / "silver")
    merge_into_silver(spark, latest(readings, [reading(event_id="a")]), silver, batch="0", stream="one")

    def stop(*args, **kwargs):
        shutil.rmtree(os.path.join(silver, "window_date=2026-02-05"))  # the old files went, the new ones never came
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(upsert, "write_partitions", stop)
        merge_into_silver(spark, latest(readings, [reading(event_id="b")]), silver, batch="1", stream="one")
    merge_into_silver(spark, latest(readings, [reading(event_id="c")]), silver, batch="0", stream="two")
    assert set(keys(spark, silver)) == {"a", "b", "c"}
    merge_into_silver(spark, latest(readings, [reading(event_id="b")]), silver, batch="1", stream="one")
    assert set(keys(spark, silver)) == {"a", "b", "c"}


def test_small_update_reads_its_own_buckets_and_dates(spark, readings, tmp_path):
    silver = str(tmp_path / "silver")
    rows = [reading(event_id=f"k{d}-{i}", from_ts=f"2026-02-{d:02d}T10:00Z") for d in range(1, 9) for i in range(40)]
    merge_into_silver(spark, latest(readings, rows), silver)
    one = upsert.to_silver_rows(latest(readings, [reading(event_id="k3-7", from_ts="2026-02-05T10:00Z", fetched_at=stamp(1))]))
    new, left, known = upsert.touched_dates(one, upsert.key_index(spark, silver))
    assert ({str(d) for d in new}, {str(d) for d in left}) == ({"2026-02-05"}, {"2026-02-03"})
    assert "PartitionFilters: [isnotnull(bucket#" in known._jdf.queryExecution().executedPlan().toString()
    assert 0 < known.count() < len(rows) / 8
    # Dates that the update does not touch may even be unreadable.
    for d in (1, 2, 4, 6, 7, 8):
        folder = os.path.join(silver, f"window_date=2026-02-{d:02d}")
        for name in os.listdir(folder):
            with open(os.path.join(folder, name), "wb") as file:
                file.write(b"unreadable")
    merge_into_silver(spark, one, silver)
    found = read_silver(spark, silver).where(F.col("window_date").isin("2026-02-03", "2026-02-05")).where("event_id = 'k3-7'")
    assert [str(r.window_date) for r in found.collect()] == ["2026-02-05"]


def test_change_feed_rebuilds_silver_and_survives_a_stop(spark, readings, tmp_path, monkeypatch):
    silver = str(tmp_path / "silver")
    before = [reading(event_id="a", fetched_at=stamp(2)), reading(event_id="kept")]
    bronze = readings([
        reading(event_id="a", actual=1.0, fetched_at=stamp(1)), reading(event_id="b", actual=None, fetched_at=stamp(1)),
        reading(event_id="a", actual=3.0, fetched_at=stamp(3)), reading(event_id="b", actual=4.0, fetched_at=stamp(4)),
        reading(event_id="b", actual=4.0, fetched_at=stamp(4)), reading(event_id="c", from_ts="2026-02-07T10:00Z", fetched_at=stamp(4)),
    ])
    create_silver(bronze_latest(readings(before)), silver)
    real, calls = upsert.write_partitions, []

    def stop_once(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(upsert, "write_partitions", stop_once)
        load_by_day(spark, bronze, silver)
    for _ in range(2):  # goes on, then changes nothing
        load_by_day(spark, bronze, silver)
        feed = sorted((r.batch, r.event_id, r.change, r.old_actual_gco2_kwh, r.actual_gco2_kwh) for r in read_changes(spark, silver).collect())
        assert [f[:3] for f in feed] == [
            ("2026-03-01", "b", "insert"), ("2026-03-03", "a", "update"), ("2026-03-04", "b", "update"), ("2026-03-04", "c", "insert"),
        ]
        state = {r[0]: r[4] for r in before} | {key: actual for _, key, _, _, actual in feed}
        assert keys(spark, silver) == state


@pytest.mark.parametrize("job", [load_by_day, replay_by_day])
def test_each_day_reads_only_its_own_readings(spark, readings, tmp_path, monkeypatch, job):
    plans, merge = [], changes.merge_into_silver

    def seen(session, latest, *args, **kwargs):
        plans.append(latest._jdf.queryExecution().executedPlan().toString())
        return merge(session, latest, *args, **kwargs)

    monkeypatch.setattr(changes, "merge_into_silver", seen)
    job(spark, readings([reading(event_id=f"k{d}", fetched_at=stamp(d)) for d in (1, 2)]), str(tmp_path / "silver"))
    assert len(plans) == 2 and all("PartitionFilters: [isnotnull(batch_date" in p for p in plans)
    assert set(keys(spark, str(tmp_path / "silver"))) == {"k1", "k2"}
    assert os.listdir(tmp_path) and not [n for n in os.listdir(tmp_path) if "_days-" in n or "_updates-" in n]


def test_repair_goes_on_after_a_stop(spark, readings, tmp_path, monkeypatch):
    days = [f"2026-02-{d:02d}T10:00Z" for d in range(1, 7)]
    bronze = readings([reading(event_id=f"k{i}", from_ts=d, actual=float(i)) for i, d in enumerate(days)])
    live = readings([
        reading(event_id="k0", from_ts=days[0], actual=0.0), *[reading(event_id="k1", from_ts=days[1], actual=1.0)] * 2,
        reading(event_id="k2", from_ts=days[5], actual=2.0, fetched_at=stamp(9)), reading(event_id="k3", from_ts=days[3], actual=None),
        reading(event_id="only", from_ts="2026-02-20T10:00Z", fetched_at=stamp(1)), reading(event_id="only", from_ts="2026-02-21T10:00Z", fetched_at=stamp(2)),
    ])
    expected = normalise(repair.repaired(bronze, valid_readings(live)).collect())
    assert {r[0] for r in expected} == {*(f"k{i}" for i in range(6)), "only"}
    monkeypatch.setattr(repair, "DATES_AT_A_TIME", 2)
    real = repair.write_partitions
    for stop_at in (None, 1, 2):
        path = str(tmp_path / f"silver-{stop_at}")
        create_silver(valid_readings(live).select(*STATE_COLUMNS), path)
        calls = []

        def stop(*args, **kwargs):
            calls.append(1)
            if len(calls) == stop_at:
                raise RuntimeError("stopped")
            return real(*args, **kwargs)

        monkeypatch.setattr(repair, "write_partitions", stop)
        if stop_at:
            with pytest.raises(RuntimeError):
                repair.repair_silver(spark, bronze, path)
        repair.repair_silver(spark, bronze, path)
        assert normalise(read_silver(spark, path).select(*STATE_COLUMNS).collect()) == expected
        done = len(calls)
        repair.repair_silver(spark, bronze, path)  # nothing left to do
        assert len(calls) == done


def test_gold_follows_moved_and_revised_windows(spark, readings, tmp_path):
    silver, gold = str(tmp_path / "silver"), str(tmp_path / "gold")
    apply = silver_batch(spark, silver, after_merge=lambda merged, _: refresh_gold(merged, gold))
    batches = [
        [reading(event_id="a", actual=None), reading(event_id="b", forecast=float("nan"), scope="R")],
        [reading(event_id="a", actual=150.0, fetched_at=stamp(2)), reading(event_id="n", scope=None)],
        [reading(event_id="b", from_ts="2026-02-09T10:00Z", scope="R", fetched_at=stamp(3))],  # leaves its date without windows
    ]
    for i, rows in enumerate(batches):
        apply(readings(rows), i)
    apply(readings(batches[-1]), 2)
    once = str(tmp_path / "once")
    merge_into_silver(spark, latest(readings, sum(batches, [])), once)
    found = read_gold(spark, gold).select("scope", "window_date", "windows", "actual_windows", "mean_forecast", "mean_actual", "mean_error")
    assert normalise(found.collect()) == normalise(daily_intensity(read_silver(spark, once)).select(*found.columns).collect())
    assert sorted((r.scope, str(r.window_date), r.mean_error) for r in found.collect()) == [("NATIONAL", "2026-02-05", 13.0), ("R", "2026-02-09", 6.0)]


def test_retention_keeps_what_a_rebuild_needs(spark, readings, tmp_path):
    root = str(tmp_path / "bronze")
    rows = [reading(event_id="a", fetched_at=stamp(1)), *[reading(event_id="a", actual=float("nan"), fetched_at=stamp(2))] * 2,
            reading(event_id="a", actual=None, fetched_at=stamp(2)), reading(event_id="b", fetched_at=stamp(1)),
            reading(event_id="b", fetched_at=stamp(8)), reading(fetched_at="pending"), (None,) * 9, reading(event_id=None, fetched_at=stamp(1))]
    bronze, limit = readings(rows), F.lit(dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc))
    kept = retention.apply_retention(spark, bronze, root, limit)
    archived = retention.archived_readings(spark, root)
    assert normalise(kept.unionByName(archived).collect()) == normalise(rows)
    assert archived.count() == 4
    assert normalise(bronze_latest(kept).collect()) == normalise(bronze_latest(bronze).collect())
    shutil.copytree(f"{root}/1", f"{root}/2")
    os.remove(f"{root}/2/complete")  # as a run leaves it that stopped before both tables were written
    again = retention.apply_retention(spark, retention.current_bronze(spark, root), root, limit)
    assert normalise(again.collect()) == normalise(kept.collect())
    assert retention.archived_readings(spark, root).count() == 4


def test_jobs_run_on_empty_tables(spark, tmp_path):
    for name, schema in {"bronze_readings": READING_SCHEMA, "poll_payloads": PAYLOAD_SCHEMA, "topic_messages": MESSAGE_SCHEMA}.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("live_silver", "window_state"):
        spark.createDataFrame([], READING_SCHEMA).withColumn("fetched_at_ts", F.lit(None).cast("timestamp")).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (tables.stream_kpi_refresh, tables.bronze_compaction, tables.bronze_to_gold, tables.silver_repair, tables.bronze_retention,
                tables.silver_from_two_feeds, tables.silver_change_feed, tables.silent_series_alerts, tables.rolling_week_summary):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
