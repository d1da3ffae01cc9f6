"""Data-quality jobs over Bronze, broker records and poll payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridrev.operators import ingest
from gridrev.operators import quality as ops
from gridrev.plans.common import load, state_as_of
from gridrev.session import job_folder


def reading_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bronze readings that cannot enter Silver, with their first reason, set aside in a table of their own."""
    bronze = load(spark, folder, "bronze_readings")
    out = out or f"{job_folder(spark, 'reading_quarantine')}/quarantine"
    ops.set_aside(bronze, out)
    return spark.read.schema(ops.reading_quarantine(bronze).schema).parquet(out)


def window_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze keys that are not the hash of their own bounds and series."""
    return ops.window_key_audit(load(spark, folder, "bronze_readings"))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated Bronze rows."""
    return ops.duplicate_readings(load(spark, folder, "bronze_readings"))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records repeated by producer retries."""
    return ops.duplicate_messages(load(spark, folder, "topic_messages"))


def message_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, records that cannot be read as readings, by cause."""
    return ops.message_parse_failures(load(spark, folder, "topic_messages"))


def bound_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose bounds are not an aligned half hour."""
    return ops.bound_anomalies(load(spark, folder, "bronze_readings"))


def null_measure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and day, shares of valid readings lacking a measure or index."""
    return ops.null_measure_rates(load(spark, folder, "bronze_readings"))


def delivery_order_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, records older than one delivered before them."""
    return ops.delivery_order_inversions(load(spark, folder, "topic_messages"))


def payload_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and day, polls by outcome."""
    return ingest.payload_failures(load(spark, folder, "poll_payloads"))


def index_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Index texts that are not canonical."""
    return ops.index_text_variants(load(spark, folder, "bronze_readings"))


def daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and day, half-hour slots present and with an actual."""
    return ops.daily_completeness(load(spark, folder, "bronze_readings"))


def freshness_by_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the latest poll and the latest windows with actual and forecast."""
    return ops.freshness_by_scope(load(spark, folder, "bronze_readings"))


def approx_windows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct windows per series and day."""
    return ops.approx_windows_per_day(load(spark, folder, "bronze_readings"))


def delivery_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delay quantiles from poll to broker append, per partition."""
    return ops.delivery_delay_quantiles(load(spark, folder, "topic_messages"))


def window_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing half-hour windows per series."""
    return ops.window_gaps(load(spark, folder, "bronze_readings"))


def state_window_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing half-hour windows per series in the latest-state table."""
    return ops.state_window_gaps(load(spark, folder, "window_state"))


def scope_outage_status(spark: SparkSession, folder: str, as_of=None, threshold_hours: float = 1) -> DataFrame:
    """Per series, its newest gap in Silver and whether it is an outage."""
    state = load(spark, folder, "window_state")
    return ops.scope_outage_status(state, as_of if as_of is not None else state_as_of(state), threshold_hours)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected Bronze readings per fetch day and reason."""
    return ops.quarantine_summary(load(spark, folder, "bronze_readings"))
