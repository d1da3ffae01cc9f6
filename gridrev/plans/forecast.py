"""Forecast accuracy and intensity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridrev.operators import forecast as ops
from gridrev.operators import history
from gridrev.operators.drift import forecast_drifts
from gridrev.operators.footprint import complete_series as fill_series
from gridrev.plans.common import load


def forecast_error_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bias and absolute error per series over the latest revisions."""
    return ops.forecast_error_daily(load(spark, folder, "window_state"))


def forecast_error_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Bias and absolute error per series and half-hour slot of the day."""
    return ops.forecast_error_by_hour(load(spark, folder, "window_state"))


def largest_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The five windows with the largest absolute error in each series."""
    return ops.largest_forecast_errors(load(spark, folder, "window_state"), 5)


def daily_intensity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily measured and forecast intensity per series with high-index windows."""
    return ops.daily_intensity_profile(load(spark, folder, "window_state"))


def rolling_day_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, its series' mean actual over the trailing 24 hours."""
    return ops.rolling_day_mean(load(spark, folder, "window_state"))


def daily_lowest_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and day, the window with the lowest forecast."""
    return ops.daily_lowest_window(load(spark, folder, "window_state"))


def regional_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per half-hour, regional actuals around the national one."""
    return ops.regional_spread(load(spark, folder, "window_state"))


def forecast_bias_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, a least-squares line from forecast to actual."""
    return ops.forecast_bias_fit(load(spark, folder, "window_state"))


def hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean forecast and actual per series."""
    return ops.hourly_means(load(spark, folder, "window_state"))


def index_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of index moves between consecutive windows of each series."""
    return ops.index_transitions(load(spark, folder, "window_state"))


def worst_forecast_scopes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten series with the greatest mean absolute forecast error."""
    return ops.worst_forecast_scopes(load(spark, folder, "window_state"), 10, 10)


def error_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose error is far from their series' median, by median absolute deviation."""
    return ops.error_anomalies(load(spark, folder, "window_state"), 5.0)


def forecast_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of forecast error per series."""
    return ops.forecast_error_quantiles(load(spark, folder, "window_state"))


def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast accuracy by hours of lead before the window, from the Bronze history."""
    return history.forecast_error_by_lead(load(spark, folder, "bronze_readings"))


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each series' forecast beats the intensity measured a day earlier."""
    return ops.forecast_skill(load(spark, folder, "window_state"))


def forecast_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """For each window, the forecasts known 12, 6, 3 and 1 hours ahead, beside its measured value."""
    return ops.forecast_vintages(load(spark, folder, "bronze_readings"))


def forecast_drift(spark: SparkSession, folder: str) -> DataFrame:
    """When each series' forecast began to run persistently too low or too high."""
    return forecast_drifts(load(spark, folder, "window_state"))


def complete_series(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hourly intensity of each series without gaps, each value marked with its origin."""
    return fill_series(load(spark, folder, "window_state"))
