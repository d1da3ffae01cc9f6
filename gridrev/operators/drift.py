"""When a series' forecast began to run persistently too low or too high.

Two running sums per series gather the forecast's errors beyond a slack and never fall
below 0 (a CUSUM chart).  The sums of one UTC day are known up to what the day starts
with: from a start ``s`` they are the greater of ``s`` plus the day's total so far and what
has gathered since the total was lowest.  So days are summed apart from each other, one row
per day carries the sums on, and a long series is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrev.functions.measures import finite_or_null
from gridrev.functions.times import parse_utc

# Sums up to this are rounding noise of fractional readings and count as 0.
NOISE = 1e-9


def forecast_drifts(state: DataFrame, slack: float = 10.0, limit: float = 100.0) -> DataFrame:
    """One row per drift: a run of windows with a sum above 0 that exceeds ``limit`` at least once.

    ``direction`` is ``low`` when forecasts were too low, else ``high``.  ``event_id`` and
    ``alarm_at`` are the first window beyond the limit, ``drift_end`` is NULL while the drift
    lasts, and ``peak`` is the greatest sum.  Windows without a finite forecast and actual, a
    series or a readable start are left out; an empty table gives no drifts.
    """
    sums = _running_sums(_steps(state, slack))
    day = ["scope", "direction", "day"]
    so_far = Window.partitionBy(*day).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    runs = sums.withColumn("resets", F.count_if(F.col("gathered") == 0).over(so_far)).where(F.col("gathered") > 0)
    parts = runs.groupBy(*day, "resets").agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        F.max("gathered").alias("peak"),
        F.min(F.when(F.col("gathered") > limit, F.struct("start", "event_id"))).alias("alarm"),
        F.bool_or((F.col("place") == 1) & (F.col("before") > 0)).alias("continues"),
        F.bool_or(F.col("place") == F.col("places")).alias("reaches_end"),
        F.bool_or((F.col("place") == F.col("places")) & F.col("last_day")).alias("lasts"),
    )
    # Only parts that a neighbouring day may continue, or that exceed the limit, matter from here on.
    parts = parts.where((F.col("peak") > limit) | F.col("continues") | F.col("reaches_end"))
    in_order = Window.partitionBy("scope", "direction").orderBy("day", "resets")
    drifts = parts.withColumn("run", F.count_if(~F.col("continues")).over(in_order)).groupBy("scope", "direction", "run")
    found = drifts.agg(
        F.min("alarm").alias("alarm"),
        F.min("first").alias("drift_start"),
        F.max("last").alias("last"),
        F.bool_or("lasts").alias("lasts"),
        F.max("peak").alias("peak"),
    )
    return found.where(F.col("peak") > limit).select(
        "scope",
        "direction",
        F.col("alarm.event_id").alias("event_id"),
        "drift_start",
        F.col("alarm.start").alias("alarm_at"),
        F.when(~F.col("lasts"), F.col("last")).alias("drift_end"),
        "peak",
    )


def _steps(state: DataFrame, slack: float) -> DataFrame:
    """What each window adds to the sum of either direction."""
    error = finite_or_null("actual_gco2_kwh") - finite_or_null("forecast_gco2_kwh")
    windows = state.select("scope", "event_id", parse_utc("from_ts").alias("start"), error.alias("error")).dropna(
        subset=["scope", "start", "error"]
    )
    low = F.struct(F.lit("low").alias("direction"), (F.col("error") - slack).alias("step"))
    high = F.struct(F.lit("high").alias("direction"), (-F.col("error") - slack).alias("step"))
    return windows.select("scope", "event_id", "start", F.to_date("start").alias("day"), F.inline(F.array(low, high)))


def _running_sums(steps: DataFrame) -> DataFrame:
    """Add the sum after each window (``gathered``), the sum its day starts with and its place in the day."""
    day = ["scope", "direction", "day"]
    order = Window.partitionBy(*day).orderBy("start", "event_id", "step")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    local = steps.withColumns({"place": F.row_number().over(order), "total": F.sum("step").over(so_far)})
    local = local.withColumn("since_lowest", F.col("total") - F.min("total").over(so_far))

    days = local.groupBy(*day).agg(
        F.max("place").alias("places"),
        F.max_by("total", "place").alias("day_total"),
        F.max_by("since_lowest", "place").alias("day_since_lowest"),
    )
    by_day = Window.partitionBy("scope", "direction").orderBy("day")
    to_day = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("total_to_day", F.sum("day_total").over(to_day))
    highest = F.max(F.col("day_since_lowest") - F.col("total_to_day")).over(to_day)
    days = days.withColumn("after", _without_noise(F.col("total_to_day") + F.greatest(highest, F.lit(0.0))))
    carried = days.select(
        *day,
        "places",
        F.lag("after", 1, 0.0).over(by_day).alias("before"),
        F.lead("day").over(by_day).isNull().alias("last_day"),
    )
    gathered = F.greatest(F.col("before") + F.col("total"), F.col("since_lowest"))
    return local.join(carried, day).withColumn("gathered", _without_noise(gathered))


def _without_noise(total):
    return F.when(total > NOISE, total).otherwise(0.0)
