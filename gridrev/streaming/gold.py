"""The Gold table: daily intensity per series, refreshed after every Silver batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.functions.measures import nan_to_null
from gridrev.operators.upsert import read_silver, write_partitions
from gridrev.sources.tables import path_exists

GOLD_SCHEMA = (
    "scope string, windows bigint, actual_windows bigint, "
    "mean_forecast double, mean_actual double, mean_error double, window_date date"
)


def daily_intensity(silver_rows: DataFrame) -> DataFrame:
    """Per series and UTC date of the window start: windows, windows with an actual, and means.

    NaN counts as missing; the error is actual minus forecast where both are known.
    """
    forecast, actual = nan_to_null("forecast_gco2_kwh"), nan_to_null("actual_gco2_kwh")
    return (
        silver_rows.where(F.col("event_id").isNotNull() & F.col("scope").isNotNull())
        .groupBy("scope", "window_date")
        .agg(
            F.count("*").alias("windows"),
            F.count(actual).alias("actual_windows"),
            F.avg(forecast).alias("mean_forecast"),
            F.avg(actual).alias("mean_actual"),
            F.avg(actual - forecast).alias("mean_error"),
        )
    )


def refresh_gold(merged: DataFrame, gold_path: str) -> None:
    """Replace the Gold rows of the dates that a Silver batch touched.

    ``merged`` holds every Silver row of those dates, so a revision replaces all that its
    window gave before, and doing it again changes nothing.  A date left without windows
    gets a row without a series, which readers leave out.
    """
    daily = daily_intensity(merged)
    days = merged.select("window_date").distinct().join(daily.select("window_date").distinct(), "window_date", "left_anti")
    write_partitions(daily.unionByName(days, allowMissingColumns=True), gold_path)


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The Gold table; empty before the first batch with a valid reading."""
    if not path_exists(spark, gold_path):
        return daily_intensity(read_silver(spark, gold_path))
    return spark.read.schema(GOLD_SCHEMA).parquet(gold_path).where(F.col("scope").isNotNull())
