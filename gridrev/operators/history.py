"""Revision history of windows, from the Bronze readings.

Readings of a key are ordered by parsed fetch time, then by the tie-break
columns (see ``readings``); the last is the latest.  Values compare
NULL-safely, with NaN equal to NaN, which is how Spark's ``<=>`` treats
doubles.  Per-key figures are aggregates over order structs, combined before
the shuffle; sequential scans (change logs, versions) run per key and fetch
day, so a much-polled window is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrev.functions.measures import is_measured
from gridrev.operators.ordered import ordered_scan
from gridrev.operators.readings import ORDER_COLUMNS, latest_per_key, reading_order, valid_readings
from gridrev.schemas import READING_COLUMNS


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _fetch_day() -> Column:
    return F.to_date("fetched_at_ts")


def revision_counts(bronze: DataFrame) -> DataFrame:
    """Per window: readings, distinct actuals, first and latest fetch and actual."""
    v = valid_readings(bronze)
    agg = v.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.when(is_measured("actual_gco2_kwh"), F.col("actual_gco2_kwh"))).alias("distinct_actuals"),
        F.min("fetched_at_ts").alias("first_fetched_at"),
        F.max("fetched_at_ts").alias("last_fetched_at"),
        F.min(reading_order()).alias("_first"),
        F.max(reading_order()).alias("_last"),
    )
    first_actual = F.col("_first.actual_gco2_kwh")
    latest_actual = F.col("_last.actual_gco2_kwh")
    return agg.select(
        "event_id",
        F.col("_last.scope").alias("scope"),
        "readings",
        "distinct_actuals",
        "first_fetched_at",
        "last_fetched_at",
        first_actual.alias("first_actual"),
        latest_actual.alias("latest_actual"),
        (~_same(first_actual, latest_actual)).alias("actual_changed"),
    )


def keep_first_vs_latest(bronze: DataFrame) -> DataFrame:
    """Per series, windows whose first reading differs from the latest (what keep-first gets wrong)."""
    v = valid_readings(bronze)
    per_key = v.groupBy("event_id").agg(F.min(reading_order()).alias("f"), F.max(reading_order()).alias("l"))
    f, l = F.col("f"), F.col("l")
    differ_actual = ~_same(f.actual_gco2_kwh, l.actual_gco2_kwh)
    differ_any = (
        differ_actual
        | ~_same(f.forecast_gco2_kwh, l.forecast_gco2_kwh)
        | ~_same(f["index"], l["index"])
    )
    return per_key.groupBy(l.scope.alias("scope")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(differ_actual).alias("differ_actual"),
        F.count_if(differ_any).alias("differ_any"),
    )


def as_of_snapshot(bronze: DataFrame, known_at: Column) -> DataFrame:
    """Silver as known at ``known_at``: the latest valid reading per key fetched by then.

    On a compacted Bronze partitioned by ``fetch_date`` the bound also prunes
    the later fetch days.
    """
    if "fetch_date" in bronze.columns:
        bronze = bronze.where(F.col("fetch_date") <= F.to_date(known_at))
    v = valid_readings(bronze).where(F.col("fetched_at_ts") <= known_at)
    return latest_per_key(v).select(*READING_COLUMNS, "fetched_at_ts")


def actual_change_log(bronze: DataFrame) -> DataFrame:
    """Per window, the first reading and every reading that changed the actual.

    Exact repeated rows count once: a repeat sits next to its twin in reading
    order with the same actual, so it is never emitted and needs no separate
    de-duplication pass.  One ordered scan flags the changes and numbers them.
    """
    v = valid_readings(bronze).select(*ORDER_COLUMNS, "event_id")
    scanned = ordered_scan(
        v, group=["event_id"], order=ORDER_COLUMNS, bucket=_fetch_day(), changes=["actual_gco2_kwh"]
    )
    emitted = scanned.where("_changed")
    return emitted.select(
        "event_id",
        F.col("_changes").cast("int").alias("seq"),
        "fetched_at_ts",
        F.col("actual_gco2_kwh").alias("actual"),
        F.when(F.col("_changes") > 1, F.col("_prev.actual_gco2_kwh")).alias("previous_actual"),
    )


def window_versions(bronze: DataFrame) -> DataFrame:
    """Per window, runs of unchanged (forecast, actual, index) with validity intervals in fetch time.

    One ordered scan numbers the versions (a reading starts one when any of
    the three differs from the reading before it).  An aggregate per key and
    version gives its first fetch, size and values; each version then finds
    the next one by an equi-join on ``version + 1``.
    """
    v = valid_readings(bronze).select("event_id", *ORDER_COLUMNS)
    rows = ordered_scan(
        v,
        group=["event_id"],
        order=ORDER_COLUMNS,
        bucket=_fetch_day(),
        changes=["forecast_gco2_kwh", "actual_gco2_kwh", "index"],
    )
    versions = rows.groupBy("event_id", F.col("_changes").alias("version")).agg(
        F.min("fetched_at_ts").alias("valid_from"),
        F.count(F.lit(1)).alias("readings"),
        F.min(F.struct("fetched_at_ts", "forecast_gco2_kwh", "actual_gco2_kwh", "index")).alias("_first"),
    )
    following = versions.select(
        "event_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    linked = versions.join(following, ["event_id", "version"], "left")
    return linked.select(
        "event_id",
        F.col("version").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("_first.forecast_gco2_kwh").alias("forecast"),
        F.col("_first.actual_gco2_kwh").alias("actual"),
        F.col("_first.index").alias("index"),
        "readings",
    )


def actual_settlement_lag(bronze: DataFrame) -> DataFrame:
    """Per window: when the first actual arrived and when the final actual settled, after its end.

    The final run is the longest tail of readings whose actual equals the
    latest reading's, so it starts at the last reading whose actual differs from
    the one before it.
    """
    rows = ordered_scan(
        valid_readings(bronze).select("event_id", *ORDER_COLUMNS, "window_end"),
        group=["event_id"],
        order=ORDER_COLUMNS,
        bucket=_fetch_day(),
        carry=["window_end"],
        changes=["actual_gco2_kwh"],
    )
    lags = rows.groupBy("event_id").agg(
        F.max(F.struct(*ORDER_COLUMNS, "window_end")).getField("window_end").alias("window_end"),
        F.min(F.when(is_measured("actual_gco2_kwh"), F.col("fetched_at_ts"))).alias("first_actual_at"),
        F.max(F.when(F.col("_changed"), F.col("fetched_at_ts"))).alias("settled_at"),
    )

    def minutes_after_end(at: str) -> Column:
        return (F.unix_micros(at) - F.unix_micros("window_end")) / F.lit(60_000_000.0)

    return lags.select(
        "*",
        minutes_after_end("first_actual_at").alias("first_lag_minutes"),
        minutes_after_end("settled_at").alias("settle_lag_minutes"),
    )


def most_revised_windows(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` windows whose actual took the most distinct values."""
    v = valid_readings(bronze)
    per = v.groupBy("event_id").agg(
        F.count_distinct(F.when(is_measured("actual_gco2_kwh"), F.col("actual_gco2_kwh"))).alias("distinct_actuals"),
        F.count(F.lit(1)).alias("readings"),
        F.max(F.struct("fetched_at_ts", "scope")).getField("scope").alias("scope"),
    )
    order = [F.col("distinct_actuals").desc(), F.col("readings").desc(), F.col("event_id")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "event_id",
        "scope",
        "distinct_actuals",
        "readings",
    )


def late_revisions(bronze: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per series: readings fetched ``late_hours`` or more after their window ended, and what they change."""
    v = valid_readings(bronze).withColumn(
        "_late",
        F.col("fetched_at_ts") >= F.col("window_end") + F.make_dt_interval(F.lit(0), F.lit(late_hours)),
    )
    order = reading_order()
    per_key = v.groupBy("scope", "event_id").agg(
        F.count_if("_late").alias("_late_readings"),
        F.max(F.when(F.col("_late"), order)).alias("_last_late"),
        F.max(F.when(~F.col("_late"), order)).alias("_last_timely"),
    )
    changed = (
        F.col("_last_late").isNotNull()
        & F.col("_last_timely").isNotNull()
        & ~_same(F.col("_last_late.actual_gco2_kwh"), F.col("_last_timely.actual_gco2_kwh"))
    )
    return per_key.groupBy("scope").agg(
        F.sum("_late_readings").alias("late_readings"),
        F.count_if(F.col("_late_readings") > 0).alias("late_windows"),
        F.count_if(changed).alias("changed_windows"),
    )


def forecast_error_by_lead(bronze: DataFrame) -> DataFrame:
    """Forecast accuracy by whole hours between fetch and window start, against the latest actual."""
    v = valid_readings(bronze)
    target = (
        latest_per_key(v)
        .where(is_measured("actual_gco2_kwh"))
        .select("event_id", F.col("actual_gco2_kwh").alias("_target"))
    )
    ahead = v.where((F.col("fetched_at_ts") < F.col("window_start")) & is_measured("forecast_gco2_kwh")).select(
        "event_id",
        "forecast_gco2_kwh",
        F.floor(
            (F.unix_micros("window_start") - F.unix_micros("fetched_at_ts")) / F.lit(3_600_000_000)
        ).cast("int").alias("lead_hour"),
    )
    err = F.col("_target") - F.col("forecast_gco2_kwh")
    return ahead.join(target, "event_id").groupBy("lead_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
    )
