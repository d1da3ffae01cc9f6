"""Refreshing serving tables from Silver: on demand, or after every Silver batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.functions.measures import nan_to_null
from gridrev.operators import serving as ops
from gridrev.operators.upsert import read_silver, write_partitions
from gridrev.sources.tables import path_exists

KPI_COLUMNS = ["scope", "event_id", "window_start", "forecast", "actual", "delta", "index", "fetched_at_ts"]


def write_serving_tables(spark: SparkSession, state: DataFrame, as_of, scope: str, out: str) -> DataFrame:
    """Write the dashboard's tables for one series from one Silver snapshot.

    Tables under ``out``: ``kpis`` (newest-window figures), ``trend`` (the
    trailing day), ``index_distribution``, ``status_line`` and ``status`` (the
    one-row summary), each replaced whole.  ``as_of`` is evaluated once (a
    single instant), so every table of the refresh uses the same moment.
    Returns the written ``status`` table.
    """
    micros = spark.range(1).select(F.unix_micros(ops.instant(as_of))).first()[0]
    as_of_col: Column = F.timestamp_micros(F.lit(micros)) if micros is not None else F.lit(None).cast("timestamp")
    ops.latest_kpis(state, scope).write.mode("overwrite").parquet(f"{out}/kpis")
    ops.trend_series(state, as_of_col, scope).write.mode("overwrite").parquet(f"{out}/trend")
    ops.index_distribution(state, as_of_col, scope).write.mode("overwrite").parquet(f"{out}/index_distribution")
    ops.status_summary(state, scope).write.mode("overwrite").parquet(f"{out}/status_line")
    ops.serving_refresh(state, as_of_col, scope).coalesce(1).write.mode("overwrite").parquet(f"{out}/status")
    return spark.read.parquet(f"{out}/status")


def newest_per_scope(silver_rows: DataFrame, by: tuple[str, ...] = ("scope",)) -> DataFrame:
    """Per non-NULL series, the newest window's KPI row (greatest start, then key)."""
    v = silver_rows.where(F.col("scope").isNotNull())
    return _newest(
        v.select(
            "scope",
            "event_id",
            "window_start",
            nan_to_null("forecast_gco2_kwh").alias("forecast"),
            nan_to_null("actual_gco2_kwh").alias("actual"),
            "index",
            "fetched_at_ts",
            "window_date",
        ),
        by,
    )


def _newest(kpis: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The newest of each group of KPI rows, with its forecast error."""
    fields = ["window_start", "event_id", "forecast", "actual", "index", "fetched_at_ts"]
    fields += [c for c in ("window_date",) if c not in by]
    newest = kpis.groupBy(*by).agg(F.max(F.struct(*fields)).alias("n")).select(*by, "n.*")
    return newest.withColumn("delta", F.col("actual") - F.col("forecast"))


def refresh_kpis(spark: SparkSession, merged: DataFrame, kpi_path: str) -> None:
    """Update the KPI table after a Silver batch.

    ``merged`` holds every Silver row of the dates the batch touched.  The table
    keeps the newest window per series and date, so replacing those dates is
    enough: a series that lost its newest window falls back to the one before.
    """
    daily = newest_per_scope(merged, by=("scope", "window_date"))
    # A date without any series still needs a row, or its old ones would stay.
    days = merged.select("window_date").distinct().join(daily.select("window_date").distinct(), "window_date", "left_anti")
    write_partitions(daily.unionByName(days, allowMissingColumns=True), kpi_path)


def read_kpis(spark: SparkSession, kpi_path: str) -> DataFrame:
    """The KPI table as served: one row per series."""
    if not path_exists(spark, kpi_path):  # no batch had a valid reading yet
        return newest_per_scope(read_silver(spark, kpi_path)).select(*KPI_COLUMNS)
    daily = spark.read.parquet(kpi_path).where(F.col("scope").isNotNull())
    return _newest(daily, ("scope",)).select(*KPI_COLUMNS)
