"""Serving figures over a latest-state (Silver) table.

These are the dashboard's numbers: the chronological frame with forecast
error, the trailing-day trend, the index distribution, the newest window's
headline figures, coverage, freshness, warm-up and trend readiness, for one
series or for every series at once.  The trailing range holds windows that
start at or after ``as_of`` minus 24 hours, with no upper bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrev.functions.keys import NATIONAL
from gridrev.functions.measures import delta_label, nan_to_null, whole_units
from gridrev.functions.times import fetch_text, instant_text, parse_utc

# A series with fewer windows than this is still warming up.
MIN_WINDOWS = 10
# A trend needs at least this many windows in the trailing range.
MIN_TREND_POINTS = 2
TRAILING_HOURS = 24


def instant(value) -> Column:
    """A UTC instant as a timestamp literal, from a time text, a datetime or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    return parse_utc(F.lit(str(value)))


def serving_view(state: DataFrame) -> DataFrame:
    """Silver with typed bounds, parsed fetch time and cleaned measures.

    Adds ``window_start``, ``window_end``, ``forecast``, ``actual`` (NaN as
    NULL) and ``delta`` (actual minus forecast).  Typed bounds already stored
    in Silver are used as they are.
    """
    cols = set(state.columns)
    out = state
    if "window_start" not in cols:
        out = out.withColumn("window_start", parse_utc("from_ts"))
    if "window_end" not in cols:
        out = out.withColumn("window_end", parse_utc("to_ts"))
    return out.withColumns(
        {
            "forecast": nan_to_null("forecast_gco2_kwh"),
            "actual": nan_to_null("actual_gco2_kwh"),
        }
    ).withColumn("delta", F.col("actual") - F.col("forecast"))


def for_scope(df: DataFrame, scope: str = NATIONAL) -> DataFrame:
    """Rows of one series (exact text)."""
    return df.where(F.col("scope") == F.lit(scope))


def in_trailing_range(as_of, hours: int = TRAILING_HOURS) -> Column:
    """Windows starting at or after ``as_of - hours``; later windows pass."""
    return F.col("window_start") >= instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))


def trailing(df: DataFrame, as_of, hours: int = TRAILING_HOURS) -> DataFrame:
    """Rows of the trailing range.

    On Silver, which is partitioned by ``window_date``, the same bound is also
    put on the partition column so only the last day or two are read.
    """
    out = df.where(in_trailing_range(as_of, hours))
    if "window_date" in df.columns:
        cutoff = instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))
        out = out.where(F.col("window_date") >= F.to_date(cutoff))
    return out


def newest_window(*fields: str) -> Column:
    """Aggregate: the newest window (greatest start, ties to the greater key) with ``fields``."""
    return F.max(F.struct(F.col("window_start"), F.col("event_id"), *[F.col(f) for f in fields]))


def chronological(df: DataFrame) -> DataFrame:
    """Rows in ascending window start (NULL last), then key."""
    return df.orderBy(F.col("window_start").asc_nulls_last(), "event_id")


def coverage(state: DataFrame) -> DataFrame:
    """Earliest start and latest end over all windows; gaps are not detected."""
    v = serving_view(state)
    return v.agg(F.min("window_start").alias("coverage_start"), F.max("window_end").alias("coverage_end"))


def freshness(state: DataFrame) -> DataFrame:
    """Latest fetch time over all windows."""
    return state.agg(F.max("fetched_at_ts").alias("latest_fetched_at"))


def warmup_status(state: DataFrame, min_windows: int = MIN_WINDOWS) -> DataFrame:
    """Window count, and whether there are still fewer than ``min_windows``."""
    return state.agg(F.count(F.lit(1)).alias("window_count")).withColumn(
        "warming_up", F.col("window_count") < F.lit(min_windows)
    )


def trend_status(state: DataFrame, as_of, min_points: int = MIN_TREND_POINTS) -> DataFrame:
    """Windows in the trailing range (NULL measures count), and whether a trend can be drawn."""
    v = serving_view(state)
    return v.agg(F.count_if(in_trailing_range(as_of)).alias("point_count")).withColumn(
        "trend_ready", F.col("point_count") >= F.lit(min_points)
    )


def latest_source(state: DataFrame) -> DataFrame:
    """Source tag of the newest window (not of the newest fetch); no row when empty."""
    v = serving_view(state)
    return v.agg(newest_window("source").alias("_n")).where(F.col("_n").isNotNull()).select(
        F.col("_n.source").alias("source")
    )


def serving_frame(state: DataFrame) -> DataFrame:
    """Every window with UTC times and forecast error, in chronological order."""
    v = serving_view(state)
    return v.select(
        "event_id",
        "scope",
        "source",
        "index",
        "window_start",
        "window_end",
        parse_utc("fetched_at").alias("fetched_at"),
        "forecast",
        "actual",
        F.col("delta").alias("forecast_actual_delta"),
    ).transform(chronological)


def trend_series(state: DataFrame, as_of, scope: str = NATIONAL) -> DataFrame:
    """Forecast and actual of one series' windows in the trailing range, in time order."""
    v = trailing(for_scope(serving_view(state), scope), as_of)
    return v.select("event_id", "window_start", "forecast", "actual").orderBy("window_start", "event_id")


def index_distribution(state: DataFrame, as_of, scope: str = NATIONAL) -> DataFrame:
    """Windows per index text in one series' trailing range, largest first; NULL left out."""
    v = trailing(for_scope(serving_view(state), scope), as_of).where(F.col("index").isNotNull())
    return (
        v.groupBy("index")
        .agg(F.count(F.lit(1)).alias("window_count"))
        .orderBy(F.col("window_count").desc(), "index")
    )


def _kpi_columns(newest: str) -> list[Column]:
    n = F.col(newest)
    delta = n.actual - n.forecast
    return [
        n.event_id.alias("event_id"),
        n.window_start.alias("window_start"),
        whole_units(n.forecast).alias("forecast_whole"),
        whole_units(n.actual).alias("actual_whole"),
        delta.alias("delta"),
        delta_label(delta).alias("delta_label"),
        n["index"].alias("index"),
    ]


def latest_kpis(state: DataFrame, scope: str = NATIONAL) -> DataFrame:
    """Headline figures of one series' newest window; no row for an empty series."""
    v = for_scope(serving_view(state), scope)
    agg = v.agg(newest_window("forecast", "actual", "index").alias("_n"))
    return agg.where(F.col("_n").isNotNull()).select(*_kpi_columns("_n"))


def latest_kpis_by_scope(state: DataFrame) -> DataFrame:
    """Headline figures of the newest window of every series, with its window count."""
    v = serving_view(state)
    agg = v.groupBy("scope").agg(
        newest_window("forecast", "actual", "index").alias("_n"), F.count(F.lit(1)).alias("window_count")
    )
    return agg.select("scope", *_kpi_columns("_n"), "window_count")


def status_summary(state: DataFrame, scope: str = NATIONAL) -> DataFrame:
    """One status line: coverage text, latest fetch text and the newest window's source."""
    v = for_scope(serving_view(state), scope)
    agg = v.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("window_start").alias("_start"),
        F.max("window_end").alias("_end"),
        F.max("fetched_at_ts").alias("_fetched"),
        newest_window("source").alias("_newest"),
    )
    return agg.select(
        F.when(
            F.col("_n") > 0, F.concat(instant_text("_start"), F.lit(" → "), instant_text("_end"))
        ).otherwise(F.lit("No data yet.")).alias("coverage_text"),
        F.coalesce(fetch_text("_fetched"), F.lit("N/A")).alias("latest_fetch_text"),
        F.coalesce(F.col("_newest.source"), F.lit("N/A")).alias("source_text"),
    )


def _status_aggs(as_of) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("window_count"),
        F.min("window_start").alias("coverage_start"),
        F.max("window_end").alias("coverage_end"),
        F.max("fetched_at_ts").alias("latest_fetched_at"),
        F.count_if(in_trailing_range(as_of)).alias("point_count"),
    ]


def _readiness() -> dict[str, Column]:
    return {
        "warming_up": F.col("window_count") < F.lit(MIN_WINDOWS),
        "trend_ready": F.col("point_count") >= F.lit(MIN_TREND_POINTS),
    }


def status_by_scope(state: DataFrame, as_of) -> DataFrame:
    """Coverage, freshness, warm-up and trend readiness of every series."""
    v = serving_view(state)
    agg = v.groupBy("scope").agg(*_status_aggs(as_of)).withColumns(_readiness())
    return agg.select(
        "scope",
        "window_count",
        "coverage_start",
        "coverage_end",
        "latest_fetched_at",
        "warming_up",
        "point_count",
        "trend_ready",
    )


def serving_refresh(state: DataFrame, as_of, scope: str = NATIONAL) -> DataFrame:
    """Every dashboard number of one series from one snapshot, as exactly one row."""
    v = for_scope(serving_view(state), scope)
    agg = v.agg(*_status_aggs(as_of), newest_window("source", "forecast", "actual", "index").alias("_n"))
    agg = agg.withColumns(_readiness())
    n = F.col("_n")
    return agg.select(
        "window_count",
        "warming_up",
        "point_count",
        "trend_ready",
        "coverage_start",
        "coverage_end",
        "latest_fetched_at",
        n.source.alias("latest_source"),
        whole_units(n.forecast).alias("latest_forecast"),
        whole_units(n.actual).alias("latest_actual"),
        (n.actual - n.forecast).alias("latest_delta"),
        n["index"].alias("latest_index"),
    )


def trailing_day_windows(state: DataFrame, as_of) -> DataFrame:
    """Every series' windows in the trailing range with forecast error."""
    v = trailing(serving_view(state), as_of)
    return v.select("scope", "event_id", "window_start", "forecast", "actual", "delta").orderBy(
        "scope", "window_start", "event_id"
    )


def index_distribution_by_scope(state: DataFrame, as_of) -> DataFrame:
    """Windows per series and index text in the trailing range; NULL index left out."""
    v = trailing(serving_view(state), as_of).where(F.col("index").isNotNull())
    return v.groupBy("scope", "index").agg(F.count(F.lit(1)).alias("window_count"))


def missing_actuals(state: DataFrame, as_of, grace_hours: int = 24) -> DataFrame:
    """Windows that ended ``grace_hours`` or more before ``as_of`` and still lack an actual."""
    v = serving_view(state)
    cutoff = instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(grace_hours))
    late = v.where((F.col("window_end") <= cutoff) & F.col("actual").isNull())
    return late.select(
        "event_id",
        "scope",
        "window_end",
        "fetched_at_ts",
        ((F.unix_micros(instant(as_of)) - F.unix_micros("window_end")) / F.lit(3_600_000_000.0)).alias(
            "hours_overdue"
        ),
    )
