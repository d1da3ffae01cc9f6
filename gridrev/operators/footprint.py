"""Grid intensity without gaps, and the carbon footprint of metered electricity.

A half hour's intensity is the measured one or, until that is known, the forecast.  Of
several windows that start at one time, a measured one counts before a forecast, then the
latest fetched, then the greatest key.  Windows that do not start on an hour or half hour,
or have no finite measure, are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrev.functions.measures import finite_or_null
from gridrev.functions.times import parse_utc
from gridrev.operators.ordered import ordered_scan

HALF_HOUR = 1800


def half_hour_values(state: DataFrame) -> DataFrame:
    """Per series and half hour: ``intensity`` and whether it was ``measured`` or is a ``forecast``."""
    actual, forecast = finite_or_null("actual_gco2_kwh"), finite_or_null("forecast_gco2_kwh")
    rows = state.select(
        "scope",
        parse_utc("from_ts").alias("window_start"),
        F.struct(
            actual.isNotNull().alias("measured"), "fetched_at_ts", "event_id", F.coalesce(actual, forecast).alias("intensity")
        ).alias("value"),
    )
    on_time = F.unix_micros("window_start") % (HALF_HOUR * 1_000_000) == 0
    rows = rows.where(F.col("scope").isNotNull() & on_time & F.col("value.intensity").isNotNull())
    best = rows.groupBy("scope", "window_start").agg(F.max("value").alias("value"))
    origin = F.when(F.col("value.measured"), "measured").otherwise("forecast")
    return best.select("scope", "window_start", F.col("value.intensity").alias("intensity"), origin.alias("origin"))


def complete_series(state: DataFrame) -> DataFrame:
    """Every half hour of each series from its first to its last value, with the value's origin.

    Half hours without a value lie on the straight line between their neighbours (origin
    ``interpolated``).  Each value fills the gap behind it, so a series is filled in parallel.
    """
    values = ordered_scan(
        half_hour_values(state),
        group=["scope"],
        order=["window_start"],
        bucket=F.to_date("window_start"),
        carry=["intensity", "origin"],
        next_=True,
    )
    start = F.unix_seconds("window_start")
    steps = F.coalesce((F.unix_seconds("_next.window_start") - start) / HALF_HOUR, F.lit(1)).cast("int")
    filled = values.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    rise = F.col("_next.intensity") - F.col("intensity")
    known = F.col("step") == 0
    return filled.select(
        "scope",
        F.timestamp_seconds(start + F.col("step") * HALF_HOUR).alias("window_start"),
        F.when(known, F.col("intensity")).otherwise(F.col("intensity") + rise * F.col("step") / F.col("steps")).alias("intensity"),
        F.when(known, F.col("origin")).otherwise("interpolated").alias("origin"),
    )


def usage_footprint(uses: DataFrame, state: DataFrame, scope: str = "NATIONAL") -> DataFrame:
    """Per customer and UTC day: electricity used, the part with a known intensity, and its grams of CO2.

    ``uses`` holds meter readings (``user_id``, ``used_at``, ``kwh``).  Those without a customer
    or time, or whose kWh are missing, negative or not finite, are left out; repeated ones each
    count.  The grid's intensities are broadcast: one series has one row per half hour, 17,568
    in a year, however many meters there are.
    """
    half_hour = F.timestamp_seconds(F.floor(F.unix_seconds("used_at") / HALF_HOUR) * HALF_HOUR)
    valid = F.col("user_id").isNotNull() & F.col("used_at").isNotNull() & (finite_or_null("kwh") >= 0)
    metered = uses.where(valid).select("user_id", "used_at", "kwh", half_hour.alias("window_start"))
    grid = half_hour_values(state.where(F.col("scope") == scope)).select("window_start", "intensity")
    matched = metered.join(F.broadcast(grid), "window_start", "left")
    return matched.groupBy("user_id", F.to_date("used_at").alias("usage_date")).agg(
        F.sum("kwh").alias("kwh"),
        F.sum(F.when(F.col("intensity").isNotNull(), F.col("kwh")).otherwise(0.0)).alias("matched_kwh"),
        F.sum(F.col("kwh") * F.col("intensity")).alias("grams_co2"),
    )
