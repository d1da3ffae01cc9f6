"""Table-maintenance and streaming jobs.

Each job runs its streaming queries until the available input is processed
(``availableNow``), writing under a new folder of the session's shared
checkpoint folder, and returns the table it maintains, read back from disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.operators.ingest import DEFAULT_SOURCE, poll_elements, shape_readings
from gridrev.operators.upsert import create_silver, merge_into_silver, read_changes, read_silver
from gridrev.operators.changes import bronze_latest, load_by_day, silver_differences
from gridrev.operators.compaction import compact_bronze, serve_bronze
from gridrev.operators.repair import repair_silver
from gridrev.operators.retention import apply_retention
from gridrev.operators.summaries import read_summaries, rolling_summaries, store_summaries
from gridrev.plans.common import bronze_known_at, load
from gridrev.schemas import PAYLOAD_SCHEMA, READING_COLUMNS, STATE_COLUMNS
from gridrev.session import configure, job_folder
from gridrev.sources.messages import read_messages
from gridrev.operators.serving import instant
from gridrev.sources.tables import path_exists, stream_table, table_file
from gridrev.streaming import monitors
from gridrev.streaming.bronze import BRONZE_COLUMNS, append_bronze
from gridrev.streaming.gold import read_gold, refresh_gold
from gridrev.streaming.hops import run_flow
from gridrev.streaming.refresh import read_kpis, refresh_kpis
from gridrev.streaming.silence import read_alerts, start_silence_alerts
from gridrev.streaming.silver import maintain_silver, rebuild_silver
from gridrev.schemas import READING_SCHEMA

# Files of a backlog that one micro-batch may take, so that a first run is not one giant batch.
FILES_PER_BATCH = 1000


def bronze_to_silver(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the Bronze history into Silver (validate, latest per key, create or upsert)."""
    configure(spark)
    root = root or job_folder(spark, "bronze_to_silver")
    bronze = stream_table(spark, table_file(folder, "bronze_readings"), READING_SCHEMA, FILES_PER_BATCH)
    maintain_silver(bronze, f"{root}/silver", f"{root}/_checkpoints/silver", f"{root}/quarantine").awaitTermination()
    return read_silver(spark, f"{root}/silver")


def bronze_into_silver(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert the Bronze history into the existing Silver table, newer fetch winning.

    The existing table is first laid out as Silver (partitioned by window
    date); the upsert then rewrites only the dates the updates touch.
    """
    configure(spark)
    root = root or job_folder(spark, "bronze_into_silver")
    path = f"{root}/silver"
    create_silver(load(spark, folder, "window_state").select(*STATE_COLUMNS), path)
    merge_into_silver(spark, bronze_latest(load(spark, folder, "bronze_readings")), path, newer_wins=True)
    return read_silver(spark, path).select(*STATE_COLUMNS)


def messages_to_bronze(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream every broker record into the Bronze history, parsed, without filter or dedup."""
    configure(spark)
    root = root or job_folder(spark, "messages_to_bronze")
    messages = read_messages(spark, table_file(folder, "topic_messages"))
    append_bronze(messages, f"{root}/bronze", f"{root}/_checkpoints/bronze").awaitTermination()
    return spark.read.parquet(f"{root}/bronze").select(*BRONZE_COLUMNS)


def silver_rebuild(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Audit the live Silver: rebuild it from all of Bronze into a table of its own and list the differing keys."""
    live = load(spark, folder, "live_silver")
    bronze = stream_table(spark, table_file(folder, "bronze_readings"), READING_SCHEMA, FILES_PER_BATCH)
    rebuilt = rebuild_silver(bronze, root or job_folder(spark, "silver_rebuild"))
    return silver_differences(read_silver(spark, rebuilt), live)


def payloads_to_silver(spark: SparkSession, folder: str, root: str | None = None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Run publish, Bronze append and Silver maintenance end to end from poll responses."""
    configure(spark)
    root = root or job_folder(spark, "payloads_to_silver")
    paths = run_flow(spark, table_file(folder, "poll_payloads"), root, source)
    return read_silver(spark, paths.silver).select(*STATE_COLUMNS)


def stream_kpi_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain Silver from the Bronze stream and refresh per-series KPIs after each batch."""
    configure(spark)
    root = root or job_folder(spark, "stream_kpi_refresh")
    kpi_path = f"{root}/kpis"
    bronze = stream_table(spark, table_file(folder, "bronze_readings"), READING_SCHEMA, FILES_PER_BATCH)
    maintain_silver(
        bronze,
        f"{root}/silver",
        f"{root}/_checkpoints/silver",
        f"{root}/quarantine",
        after_merge=lambda merged, _batch_id: refresh_kpis(spark, merged, kpi_path),
    ).awaitTermination()
    return read_kpis(spark, kpi_path)


def bronze_to_gold(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Maintain Silver from the Bronze stream and the daily intensity per series after each batch."""
    configure(spark)
    root = root or job_folder(spark, "bronze_to_gold")
    gold = f"{root}/gold"
    bronze = stream_table(spark, table_file(folder, "bronze_readings"), READING_SCHEMA, FILES_PER_BATCH)
    maintain_silver(
        bronze,
        f"{root}/silver",
        f"{root}/_checkpoints/silver",
        after_merge=lambda merged, _batch_id: refresh_gold(merged, gold),
    ).awaitTermination()
    columns = ["scope", "window_date", "windows", "actual_windows", "mean_forecast", "mean_actual", "mean_error"]
    return read_gold(spark, gold).select(*columns)


def silver_repair(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repair a copy of the live Silver table from Bronze, keeping windows that Bronze lacks.

    Run again with the same ``root``, a repair that was stopped goes on where it was.
    """
    configure(spark)
    root = root or job_folder(spark, "silver_repair")
    path = f"{root}/silver"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        create_silver(load(spark, folder, "live_silver").select(*STATE_COLUMNS), path)
    repair_silver(spark, load(spark, folder, "bronze_readings"), path)
    return read_silver(spark, path).select(*STATE_COLUMNS)


def bronze_retention(spark: SparkSession, folder: str, keep_from=None, root: str | None = None) -> DataFrame:
    """Move readings fetched before ``keep_from`` to an archive, but for those that a rebuild of Silver needs.

    ``keep_from`` defaults to midway between the first and the last fetch.  Returns the
    rows that stay.
    """
    bronze = load(spark, folder, "bronze_readings")
    limit = bronze_known_at(bronze) if keep_from is None else instant(keep_from)
    return apply_retention(spark, bronze, root or job_folder(spark, "bronze_retention"), limit)


def silver_from_two_feeds(spark: SparkSession, folder: str, root: str | None = None, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Feed one Silver from the Bronze stream and, at the same time, from stored poll responses."""
    configure(spark)
    root = root or job_folder(spark, "silver_from_two_feeds")
    payloads = stream_table(spark, table_file(folder, "poll_payloads"), PAYLOAD_SCHEMA, FILES_PER_BATCH)
    feeds = {
        "bronze": stream_table(spark, table_file(folder, "bronze_readings"), READING_SCHEMA, FILES_PER_BATCH),
        "payloads": shape_readings(poll_elements(payloads), source).select(*READING_COLUMNS),
    }
    running = [maintain_silver(feed, f"{root}/silver", f"{root}/_checkpoints/{name}") for name, feed in feeds.items()]
    for query in running:
        query.awaitTermination()
    return read_silver(spark, f"{root}/silver").select(*STATE_COLUMNS)


def silver_change_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load Bronze into the existing Silver table day by day; returns what each day inserted or replaced.

    Run again with the same ``root``, a load that was stopped goes on where it was.
    """
    configure(spark)
    root = root or job_folder(spark, "silver_change_feed")
    path = f"{root}/silver"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        create_silver(load(spark, folder, "window_state").select(*STATE_COLUMNS), path)
    load_by_day(spark, load(spark, folder, "bronze_readings"), path)
    changes = read_changes(spark, path)
    return changes.select(F.to_date("batch").alias("batch_date"), *[c for c in changes.columns if c != "batch"])


def bronze_compaction(
    spark: SparkSession, folder: str, out: str | None = None, view: str = "bronze_history"
) -> DataFrame:
    """Rewrite Bronze without exact repeats, partitioned by fetch date, and serve the new table.

    The compacted table goes to a new folder.  Only when it is complete does the
    catalog view that names Bronze switch to it; a failed run leaves the view
    as it was.  The original files are left in place.
    """
    configure(spark)
    out = out or f"{job_folder(spark, 'bronze_compaction')}/bronze"
    compact_bronze(load(spark, folder, "bronze_readings"), out)
    return serve_bronze(spark, out, view).select(*READING_COLUMNS, "fetch_date")


def _monitor_root(spark: SparkSession, name: str, root: str | None) -> str:
    configure(spark)
    return root or job_folder(spark, name)


def stream_poll_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running count of readings per poll and series over the message stream."""
    root = _monitor_root(spark, "stream_poll_counts", root)
    messages = read_messages(spark, table_file(folder, "topic_messages"))
    monitors.start_poll_counts(messages, f"{root}/poll_counts", f"{root}/_checkpoints/poll_counts").awaitTermination()
    return monitors.read_poll_counts(spark, f"{root}/poll_counts")


def stream_freshness_monitor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per series, newest poll and broker times on the message stream and the delivery delay."""
    root = _monitor_root(spark, "stream_freshness_monitor", root)
    messages = read_messages(spark, table_file(folder, "topic_messages"))
    monitors.start_freshness_monitor(messages, f"{root}/freshness", f"{root}/_checkpoints/freshness").awaitTermination()
    return monitors.read_freshness(spark, f"{root}/freshness")


def stream_hourly_message_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Messages, distinct keys and empty values per partition and broker hour."""
    root = _monitor_root(spark, "stream_hourly_message_counts", root)
    messages = read_messages(spark, table_file(folder, "topic_messages"))
    monitors.start_hourly_counts(messages, f"{root}/hourly", f"{root}/_checkpoints/hourly").awaitTermination()
    return monitors.read_hourly_counts(spark, f"{root}/hourly")


def silent_series_alerts(spark: SparkSession, folder: str, root: str | None = None, limit_hours: int = 6) -> DataFrame:
    """Watch the message stream for series that send nothing for more than ``limit_hours``; returns the alerts that stand."""
    root = _monitor_root(spark, "silent_series_alerts", root)
    messages = read_messages(spark, table_file(folder, "topic_messages"), max_files_per_trigger=FILES_PER_BATCH)
    start_silence_alerts(messages, f"{root}/alerts", f"{root}/_checkpoints/alerts", limit_hours).awaitTermination()
    return read_alerts(spark, f"{root}/alerts")


def rolling_week_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store a small summary of each fetch date, and answer every week from the stored summaries alone."""
    configure(spark)
    path = f"{root or job_folder(spark, 'rolling_week_summary')}/daily_summaries"
    store_summaries(load(spark, folder, "bronze_readings"), path)
    return rolling_summaries(read_summaries(spark, path))
