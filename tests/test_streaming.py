"""Streaming jobs: batch independence, restart, replay and the two update rules."""

import os

from pyspark.sql import functions as F

from gridrev.operators.changes import bronze_latest
from gridrev.operators.upsert import read_silver
from gridrev.schemas import READING_COLUMNS, READING_SCHEMA, STATE_COLUMNS
from gridrev.sources.tables import stream_table
from gridrev.streaming.silver import maintain_silver, silver_batch
from tests.compare import normalise
from tests.conftest import data_root, reading


def _bronze(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "bronze_readings.parquet"))


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, one after another, in row order."""
    ranked = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = ranked.agg(F.min("_i"), F.max("_i")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for k in range(parts):
        ranked.where((F.col("_i") >= lo + k * step) & (F.col("_i") < lo + (k + 1) * step)).drop("_i").coalesce(1).write.mode(
            "append"
        ).parquet(folder)


def _rows(df):
    return normalise(df.collect())


def test_multi_batch_stream_equals_one_pass(spark, tmp_path):
    bronze = _bronze(spark).select(*READING_COLUMNS)
    landing = str(tmp_path / "landing")
    _land(bronze, landing, 3)
    stream = stream_table(spark, landing, READING_SCHEMA, max_files_per_trigger=1)
    q = maintain_silver(stream, str(tmp_path / "silver"), str(tmp_path / "ckpt"), str(tmp_path / "quarantine"))
    q.awaitTermination()
    assert q.lastProgress is not None
    got = read_silver(spark, str(tmp_path / "silver")).select(*STATE_COLUMNS)
    assert _rows(got) == _rows(bronze_latest(bronze))
    assert spark.read.parquet(str(tmp_path / "quarantine")).select("batch_id").distinct().count() >= 1


def test_restart_adds_nothing_and_resume_picks_up_new_files(spark, tmp_path, readings):
    landing, silver, ckpt = str(tmp_path / "landing"), str(tmp_path / "silver"), str(tmp_path / "ckpt")
    readings([reading(event_id="a", actual=1.0, fetched_at="2026-02-05T20:31:00Z")]).write.mode("append").parquet(landing)
    run = lambda: maintain_silver(stream_table(spark, landing, READING_SCHEMA), silver, ckpt).awaitTermination()
    run()
    first = _rows(read_silver(spark, silver))
    run()
    assert _rows(read_silver(spark, silver)) == first
    readings([reading(event_id="a", actual=2.0, fetched_at="2026-02-05T20:59:00Z")]).write.mode("append").parquet(landing)
    run()
    assert read_silver(spark, silver).first().actual_gco2_kwh == 2.0


def test_replayed_batch_changes_nothing(spark, tmp_path, readings):
    silver = str(tmp_path / "silver")
    apply = silver_batch(spark, silver, str(tmp_path / "quarantine"))
    batch = readings([reading(event_id="a"), reading(event_id="b", from_ts="junk")])
    apply(batch, 0)
    once = _rows(read_silver(spark, silver))
    apply(batch, 0)
    assert _rows(read_silver(spark, silver)) == once
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_batch_is_not_cached_while_it_is_merged(spark, tmp_path, readings):
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before, during = cached(), []
    apply = silver_batch(
        spark, str(tmp_path / "silver"), str(tmp_path / "quarantine"), after_merge=lambda *_: during.append(cached() - before)
    )
    apply(readings([reading(event_id="a"), reading(event_id="b", from_ts="junk")]), 0)
    assert during == [set()]


def test_last_batch_wins_lets_a_stale_batch_overwrite(spark, tmp_path, readings):
    newer = readings([reading(event_id="a", actual=137.0, fetched_at="2026-02-05T20:59:00Z")])
    older = readings([reading(event_id="a", actual=143.0, fetched_at="2026-02-05T20:31:00Z")])
    for rule, expected in ((False, 143.0), (True, 137.0)):
        silver = str(tmp_path / f"silver-{rule}")
        apply = silver_batch(spark, silver, newer_wins=rule)
        apply(newer, 0)
        apply(older, 1)
        assert read_silver(spark, silver).first().actual_gco2_kwh == expected


def test_end_to_end_flow_resumed_midway_matches_one_run(spark, tmp_path):
    from gridrev.schemas import PAYLOAD_SCHEMA
    from gridrev.streaming.hops import run_flow

    payloads = spark.read.parquet(os.path.join(data_root(), "sf0.001", "poll_payloads.parquet")).select(
        *PAYLOAD_SCHEMA.fieldNames()
    )
    whole = str(tmp_path / "whole")
    _land(payloads, whole, 2)
    one = run_flow(spark, whole, str(tmp_path / "one"))

    landing = str(tmp_path / "landing")
    ranked = payloads.orderBy("poll_id")
    cut = ranked.select(F.percentile_approx("poll_id", 0.5)).first()[0]
    ranked.where(F.col("poll_id") <= cut).coalesce(1).write.mode("append").parquet(landing)
    root = str(tmp_path / "two")
    run_flow(spark, landing, root)
    ranked.where(F.col("poll_id") > cut).coalesce(1).write.mode("append").parquet(landing)
    two = run_flow(spark, landing, root, max_files_per_trigger=1)

    silver_one = read_silver(spark, one.silver).select(*STATE_COLUMNS)
    silver_two = read_silver(spark, two.silver).select(*STATE_COLUMNS)
    assert _rows(silver_one) == _rows(silver_two)
    assert spark.read.parquet(one.bronze).count() == spark.read.parquet(two.bronze).count()
    assert spark.read.parquet(one.topic).count() == spark.read.parquet(two.topic).count()


def test_kpi_refresh_over_many_batches_matches_final_silver(spark, tmp_path):
    from gridrev.streaming.refresh import newest_per_scope, read_kpis, refresh_kpis

    bronze = _bronze(spark).select(*READING_COLUMNS)
    landing = str(tmp_path / "landing")
    _land(bronze, landing, 4)
    silver, kpis = str(tmp_path / "silver"), str(tmp_path / "kpis")
    maintain_silver(
        stream_table(spark, landing, READING_SCHEMA, max_files_per_trigger=1),
        silver,
        str(tmp_path / "ckpt"),
        after_merge=lambda merged, _i: refresh_kpis(spark, merged, kpis),
    ).awaitTermination()
    expected = newest_per_scope(read_silver(spark, silver)).drop("window_date")
    assert _rows(read_kpis(spark, kpis)) == _rows(expected.select(*read_kpis(spark, kpis).columns))


def test_rebuild_from_bronze_uses_a_fresh_table_and_checkpoint(spark, tmp_path):
    from gridrev.streaming.silver import rebuild_silver

    bronze = str(tmp_path / "bronze")
    _bronze(spark).select(*READING_COLUMNS).write.parquet(bronze)
    first = rebuild_silver(stream_table(spark, bronze).select(*READING_COLUMNS), str(tmp_path))
    second = rebuild_silver(stream_table(spark, bronze).select(*READING_COLUMNS), str(tmp_path))
    assert first != second
    a = _rows(spark.read.parquet(first).select(*STATE_COLUMNS))
    b = _rows(spark.read.parquet(second).select(*STATE_COLUMNS))
    assert a == b == _rows(bronze_latest(_bronze(spark)))


def test_snapshot_on_compacted_bronze_prunes_later_days(spark, tmp_path):
    from gridrev.operators.compaction import compact_bronze
    from gridrev.operators.history import as_of_snapshot
    from gridrev.operators.serving import instant

    bronze = _bronze(spark).select(*READING_COLUMNS)
    out = str(tmp_path / "compacted")
    compact_bronze(bronze, out)
    known_at = instant("2025-09-02T12:00Z")
    on_compacted = as_of_snapshot(spark.read.parquet(out), known_at)
    plan = on_compacted._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fetch_date" in plan
    assert _rows(on_compacted) == _rows(as_of_snapshot(bronze, known_at))


def test_history_over_compacted_bronze_uses_stored_times(spark, tmp_path):
    from gridrev.operators.compaction import compact_bronze
    from gridrev.operators.history import revision_counts

    bronze = _bronze(spark).select(*READING_COLUMNS)
    out = str(tmp_path / "compacted")
    compact_bronze(bronze, out)
    stored = spark.read.parquet(out)
    assert {"fetched_at_ts", "window_start", "window_end"} <= set(stored.columns)
    on_compacted = revision_counts(stored)
    plan = on_compacted._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan
    # Exact repeats are gone from the compacted table, so only reading counts may differ.
    cols = [c for c in on_compacted.columns if c != "readings"]
    assert _rows(on_compacted.select(*cols)) == _rows(revision_counts(bronze).select(*cols))
