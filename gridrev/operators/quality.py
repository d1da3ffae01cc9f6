"""Data-quality checks over Bronze readings, broker records and poll payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrev.functions.codec import with_message_cause, with_reading
from gridrev.functions.keys import window_key
from gridrev.functions.measures import is_measured
from gridrev.functions.times import on_half_hour, parse_utc, seconds_between
from gridrev.operators.ordered import ordered_scan
from gridrev.operators.serving import instant
from gridrev.operators.readings import valid_readings, with_quarantine_reason
from gridrev.schemas import READING_COLUMNS

# The five canonical index categories, exact lower-case texts.
CANONICAL_INDEX = ["very low", "low", "moderate", "high", "very high"]
HALF_HOUR_US = 1_800_000_000


def reading_quarantine(bronze: DataFrame) -> DataFrame:
    """Readings that cannot enter Silver, each with the first reason that rejects it."""
    return with_quarantine_reason(bronze).where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")


def set_aside(bronze: DataFrame, quarantine: str) -> DataFrame:
    """Write the readings that cannot enter Silver to ``quarantine``; return the valid ones unchanged."""
    reading_quarantine(bronze).write.mode("append").parquet(quarantine)
    return with_quarantine_reason(bronze).where(F.col("reason").isNull()).select(*bronze.columns)


def window_key_audit(bronze: DataFrame) -> DataFrame:
    """Distinct (key, bounds, scope) whose key is not the hash of its own bound texts and scope."""
    v = bronze.where(
        F.col("event_id").isNotNull()
        & F.col("from_ts").isNotNull()
        & F.col("to_ts").isNotNull()
        & F.col("scope").isNotNull()
    ).withColumn("expected_id", window_key("from_ts", "to_ts", "scope"))
    bad = v.where(F.col("event_id") != F.col("expected_id"))
    return bad.groupBy("event_id", "from_ts", "to_ts", "scope", "expected_id").agg(
        F.count(F.lit(1)).alias("rows")
    )


def duplicate_readings(bronze: DataFrame) -> DataFrame:
    """Rows repeated exactly (NULL equals NULL, NaN equals NaN), with their number of copies."""
    return (
        bronze.groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Broker records repeated with byte-equal key and value within a topic."""
    return (
        messages.groupBy("topic", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("partition", "offset")).alias("_first"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") > 1)
        .select(
            "topic",
            "key",
            "value",
            "copies",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            "last_timestamp",
        )
    )


def message_parse_failures(messages: DataFrame) -> DataFrame:
    """Per broker partition, records by the first cause that stops them being read as readings."""
    return with_message_cause(messages.select("partition", "value")).groupBy("partition", "cause").agg(
        F.count(F.lit(1)).alias("records")
    )


def bound_anomalies(bronze: DataFrame) -> DataFrame:
    """Windows whose bounds parse but are not a half hour starting on the hour or half hour."""
    v = bronze.where(F.col("event_id").isNotNull()).withColumns(
        {"window_start": parse_utc("from_ts"), "_end": parse_utc("to_ts")}
    ).where(F.col("window_start").isNotNull() & F.col("_end").isNotNull())
    length_us = F.unix_micros("_end") - F.unix_micros("window_start")
    odd = v.where((length_us != HALF_HOUR_US) | ~on_half_hour("window_start"))
    return odd.groupBy("event_id", "from_ts", "to_ts").agg(
        F.first("window_start").alias("window_start"),
        (F.first(length_us) / F.lit(60_000_000.0)).alias("length_minutes"),
        F.count(F.lit(1)).alias("rows"),
    )


def null_measure_rates(bronze: DataFrame) -> DataFrame:
    """Per series and UTC day of window start, shares of valid readings lacking forecast, actual or index."""
    v = valid_readings(bronze).withColumn("window_date", F.to_date("window_start"))
    agg = v.groupBy("scope", "window_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("forecast_gco2_kwh").isNull()).alias("null_forecast"),
        F.count_if(~is_measured("actual_gco2_kwh")).alias("null_actual"),
        F.count_if(F.col("index").isNull()).alias("null_index"),
    )
    return agg.withColumns(
        {
            "share_null_forecast": F.col("null_forecast") / F.col("readings"),
            "share_null_actual": F.col("null_actual") / F.col("readings"),
            "share_null_index": F.col("null_index") / F.col("readings"),
        }
    )


def index_text_variants(bronze: DataFrame) -> DataFrame:
    """Index texts other than the five canonical ones, with the canonical text they trim and fold to."""
    v = bronze.where(F.col("index").isNotNull() & ~F.col("index").isin(*CANONICAL_INDEX))
    folded = F.lower(F.trim(F.col("index")))
    return v.groupBy("index").agg(F.count(F.lit(1)).alias("rows")).select(
        "index", "rows", F.when(folded.isin(*CANONICAL_INDEX), folded).alias("canonical")
    )


def daily_completeness(bronze: DataFrame, slots_per_day: int = 48) -> DataFrame:
    """Per series and UTC day: half-hour slots with a valid reading and with an actual."""
    v = valid_readings(bronze).where(F.col("scope").isNotNull() & on_half_hour("window_start"))
    slots = v.groupBy("scope", "window_start").agg(F.max(is_measured("actual_gco2_kwh")).alias("_has_actual"))
    return (
        slots.groupBy("scope", F.to_date("window_start").alias("window_date"))
        .agg(F.count(F.lit(1)).alias("slots_present"), F.count_if("_has_actual").alias("slots_with_actual"))
        .withColumn("completeness", F.col("slots_present") / F.lit(float(slots_per_day)))
    )


def freshness_by_scope(bronze: DataFrame) -> DataFrame:
    """Per series: latest poll, and the latest window ends with an actual and with a forecast."""
    v = valid_readings(bronze).where(F.col("scope").isNotNull())
    return v.groupBy("scope").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("event_id").alias("windows"),
        F.max("fetched_at_ts").alias("latest_fetched_at"),
        F.max(F.when(is_measured("actual_gco2_kwh"), F.col("window_end"))).alias("latest_actual_end"),
        F.max(F.when(is_measured("forecast_gco2_kwh"), F.col("window_end"))).alias("latest_forecast_end"),
    )


def approx_windows_per_day(bronze: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Per series and UTC day of window start: exact readings and an approximate count of windows.

    A HyperLogLog sketch per group, merged partially before the shuffle.  It
    lists its keys while they are few, so a usual day of 48 windows takes some
    hundred bytes.  A large group takes 16 KB at the default precision, with a
    standard error of 0.8 percent.
    """
    v = valid_readings(bronze).withColumn("window_date", F.to_date("window_start"))
    return v.groupBy("scope", "window_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("event_id", log2_registers)).cast("double").alias("windows_estimate"),
    )


def message_readings(messages: DataFrame) -> DataFrame:
    """Broker records with their value read as a reading (``r``) and parsed poll time."""
    return with_reading(messages, "r").withColumn("fetched_at_ts", parse_utc(F.col("r.fetched_at")))


def delivery_delay_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of broker delay after the poll, per partition."""
    v = message_readings(messages).where(F.col("fetched_at_ts").isNotNull())
    delay = seconds_between("timestamp", "fetched_at_ts")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return v.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "topic",
        "partition",
        "records",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def delivery_order_inversions(messages: DataFrame, offsets_per_bucket: int = 100_000) -> DataFrame:
    """Per partition, records whose poll time is older than the newest poll time seen before them."""
    v = message_readings(messages).where(F.col("fetched_at_ts").isNotNull()).select(
        "topic", "partition", "offset", "fetched_at_ts"
    )
    scanned = ordered_scan(
        v,
        group=["topic", "partition"],
        order=["offset"],
        bucket=F.floor(F.col("offset") / F.lit(offsets_per_bucket)),
        running_max_before="fetched_at_ts",
    )
    lag = seconds_between("_max_before", "fetched_at_ts")
    inverted = F.col("fetched_at_ts") < F.col("_max_before")
    return scanned.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(inverted).alias("inversions"),
        F.coalesce(F.max(F.when(inverted, lag)), F.lit(0.0)).alias("max_lag_seconds"),
    )


def gap_runs(present: DataFrame) -> DataFrame:
    """Runs of missing half-hour instants per series, from distinct present ``(scope, window_start)``.

    Each present instant is paired with the next present instant of its
    series (scanned per series and day); a step longer than half an hour is a
    gap from half an hour after it up to the next present instant.
    """
    scanned = ordered_scan(
        present, group=["scope"], order=["window_start"], bucket=F.to_date("window_start"), next_=True
    )
    step = F.unix_micros("_next.window_start") - F.unix_micros("window_start")
    gaps = scanned.where(F.col("_next").isNotNull() & (step > HALF_HOUR_US))
    return gaps.select(
        "scope",
        (F.col("window_start") + F.expr("INTERVAL 30 MINUTES")).alias("gap_start"),
        F.col("_next.window_start").alias("gap_end"),
        (step / F.lit(HALF_HOUR_US) - 1).cast("bigint").alias("missing_windows"),
    )


def window_gaps(bronze: DataFrame) -> DataFrame:
    """Per series, maximal runs of missing half-hour windows between its first and last reading.

    The present instants are the distinct on-grid window starts of valid
    readings.
    """
    v = valid_readings(bronze).where(F.col("scope").isNotNull() & on_half_hour("window_start"))
    return gap_runs(v.select("scope", "window_start").distinct())


def state_window_gaps(state: DataFrame) -> DataFrame:
    """Per series, runs of missing half-hour windows in Silver between its first and last window.

    Outages a dashboard actually serves: windows with no row at all in the
    latest-state table, counted on on-grid starts.
    """
    v = state.withColumn("window_start", parse_utc("from_ts")).where(
        F.col("scope").isNotNull() & F.col("window_start").isNotNull() & on_half_hour("window_start")
    )
    return gap_runs(v.select("scope", "window_start").distinct())


def scope_outage_status(state: DataFrame, as_of, threshold_hours: float = 1) -> DataFrame:
    """Per series, its newest gap in Silver and whether that is longer than the threshold.

    A series that stopped has a gap from its last window up to the last half hour
    that has ended by ``as_of``; otherwise the latest run of missing windows
    counts.  A series without a gap gets NULL bounds.
    """
    half_hour = F.expr("INTERVAL 30 MINUTES")
    v = state.where(F.col("scope").isNotNull()).withColumn("window_start", parse_utc("from_ts"))
    start = F.when(on_half_hour("window_start"), F.col("window_start"))
    last_ended = F.timestamp_micros((F.floor(F.unix_micros(instant(as_of)) / HALF_HOUR_US) * HALF_HOUR_US).cast("bigint"))
    series = v.groupBy("scope").agg(F.max(start).alias("last")).withColumn("ended", last_ended)
    # A window after as_of says nothing about outages before it.
    inner = state_window_gaps(state).where(F.col("gap_start") + half_hour <= instant(as_of))
    gap_end = F.least("gap_end", last_ended)
    newest = inner.groupBy("scope").agg(F.max(F.struct("gap_start", gap_end.alias("gap_end"))).alias("inner"))
    since = F.col("last") + half_hour
    stopped = F.when(since < F.col("ended"), F.struct(since.alias("gap_start"), F.col("ended").alias("gap_end")))
    found = series.join(newest, "scope", "left").select("scope", F.coalesce(stopped, F.col("inner")).alias("gap"))
    length = F.unix_micros("gap.gap_end") - F.unix_micros("gap.gap_start")
    return found.select(
        "scope",
        "gap.gap_start",
        "gap.gap_end",
        F.coalesce((length / HALF_HOUR_US).cast("bigint"), F.lit(0)).alias("missing_windows"),
        F.coalesce(length > threshold_hours * 2 * HALF_HOUR_US, F.lit(False)).alias("in_outage"),
    )


def quarantine_summary(bronze: DataFrame) -> DataFrame:
    """Rejected readings per UTC fetch day and reason, to watch upstream quality over time.

    ``fetch_date`` is NULL where the fetch time itself is missing or does not
    parse.
    """
    q = with_quarantine_reason(bronze).where(F.col("reason").isNotNull())
    return q.groupBy(F.to_date("fetched_at_ts").alias("fetch_date"), "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
