"""Forecast accuracy and intensity profiles over the latest revision of each window.

A window is paired when its forecast and actual are both present and not
NaN; its error is actual minus forecast.  Per-series figures are aggregates,
which Spark combines partially before the shuffle, so a hot series costs no
more than its share of the scan.  Where rows of a series must be seen in
order (rolling means, consecutive windows), the series is split by day with
the neighbouring rows each day needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrev.functions.measures import is_measured, nan_to_null
from gridrev.functions.times import parse_utc
from gridrev.operators.ordered import ordered_scan, with_day_context
from gridrev.operators.readings import latest_per_key, reading_order, valid_readings

HALF_HOUR_US = 1_800_000_000
# Index texts that count as high intensity (exact texts).
HIGH_INDEX_TEXTS = ["high", "very high"]


def paired_view(state: DataFrame) -> DataFrame:
    """Silver with ``window_start``, cleaned measures, ``paired`` and ``error``."""
    out = state if "window_start" in state.columns else state.withColumn("window_start", parse_utc("from_ts"))
    paired = is_measured("forecast_gco2_kwh") & is_measured("actual_gco2_kwh")
    return out.withColumns(
        {
            "forecast": nan_to_null("forecast_gco2_kwh"),
            "actual": nan_to_null("actual_gco2_kwh"),
            "paired": paired,
            "error": F.when(paired, F.col("actual_gco2_kwh") - F.col("forecast_gco2_kwh")),
        }
    )


def forecast_error_daily(state: DataFrame) -> DataFrame:
    """Per series and UTC day: windows, paired windows, bias and absolute error."""
    v = paired_view(state).withColumn("window_date", F.to_date("window_start"))
    return v.groupBy("scope", "window_date").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if("paired").alias("paired"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.max(F.abs("error")).alias("max_abs_error"),
    )


def forecast_error_by_hour(state: DataFrame) -> DataFrame:
    """Per series and half-hour slot of the UTC day (0 to 47): bias and absolute error."""
    v = paired_view(state).where("paired")
    slot = (F.hour("window_start") * 2 + F.floor(F.minute("window_start") / 30)).cast("int")
    return v.groupBy("scope", slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("paired"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
    )


def largest_forecast_errors(state: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` paired windows of each series with the largest absolute error.

    Ranked by absolute error, then earlier start, then key.  The rank filter
    becomes a group limit that also runs before the shuffle, so each task
    forwards at most ``k`` rows per series.
    """
    v = paired_view(state).where("paired")
    w = Window.partitionBy("scope").orderBy(F.abs("error").desc(), "window_start", "event_id")
    ranked = v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "scope", F.col("rank").cast("int"), "event_id", "window_start", "forecast", "actual", "error"
    )


def daily_intensity_profile(state: DataFrame) -> DataFrame:
    """Per series and UTC day: measured and forecast intensity and high-index windows."""
    v = paired_view(state).withColumn("window_date", F.to_date("window_start"))
    return v.groupBy("scope", "window_date").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count("actual").alias("actual_windows"),
        F.min("actual").alias("actual_min"),
        F.max("actual").alias("actual_max"),
        F.avg("actual").alias("actual_mean"),
        F.avg("forecast").alias("forecast_mean"),
        F.count_if(F.col("index").isin(*HIGH_INDEX_TEXTS)).alias("high_windows"),
    )


def rolling_day_mean(state: DataFrame, hours: int = 24) -> DataFrame:
    """For every window, the mean actual of its series over ``(start - hours, start]``.

    Rows of one instant under different spellings all count.  Each row is
    copied into the next day as context, so the range window runs per series
    and day instead of over a whole series.
    """
    v = paired_view(state).withColumn("_us", F.unix_micros("window_start"))
    ctx = with_day_context(v, "window_start", lookback_seconds=hours * 3600)
    w = (
        Window.partitionBy("scope", "_day")
        .orderBy("_us")
        .rangeBetween(-(hours * 3_600_000_000) + 1, 0)
    )
    out = ctx.withColumns(
        {"points": F.count("actual").over(w), "rolling_mean_actual": F.avg("actual").over(w)}
    ).where("_home")
    return out.select("scope", "event_id", "window_start", "points", "rolling_mean_actual")


def daily_lowest_window(state: DataFrame) -> DataFrame:
    """Per series and UTC day, the window with the lowest forecast (earlier start, then key, on ties)."""
    v = paired_view(state).where(F.col("forecast").isNotNull()).withColumn("window_date", F.to_date("window_start"))
    best = F.min(F.struct("forecast", "window_start", "event_id", "actual", "index")).alias("_b")
    return v.groupBy("scope", "window_date").agg(best).select(
        "scope",
        "window_date",
        F.col("_b.event_id").alias("event_id"),
        F.col("_b.window_start").alias("window_start"),
        F.col("_b.forecast").alias("forecast"),
        F.col("_b.actual").alias("actual"),
        F.col("_b.index").alias("index"),
    )


def regional_spread(state: DataFrame, national: str = "NATIONAL") -> DataFrame:
    """Per start instant: spread of regional actuals and the national actual beside them."""
    v = paired_view(state)
    regional = (
        v.where((F.col("scope") != F.lit(national)) & F.col("actual").isNotNull())
        .groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("regional_windows"),
            F.min("actual").alias("regional_min"),
            F.max("actual").alias("regional_max"),
            F.avg("actual").alias("regional_mean"),
        )
    )
    nat = (
        v.where(F.col("scope") == F.lit(national))
        .groupBy("window_start")
        .agg(F.max(F.struct("event_id", "actual")).getField("actual").alias("national_actual"))
    )
    return regional.join(nat, "window_start", "left").select(
        "window_start", "regional_windows", "regional_min", "regional_max", "regional_mean", "national_actual"
    )


def forecast_bias_fit(state: DataFrame) -> DataFrame:
    """Per series, the least-squares line actual = intercept + slope * forecast, with R²."""
    v = paired_view(state).where("paired")
    agg = v.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("actual", "forecast").alias("_slope"),
        F.regr_intercept("actual", "forecast").alias("_intercept"),
        F.regr_r2("actual", "forecast").alias("_r2"),
        F.var_pop("forecast").alias("_vx"),
        F.var_pop("actual").alias("_vy"),
    )
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        "scope",
        "n",
        F.when(fit, F.col("_slope")).alias("slope"),
        F.when(fit, F.col("_intercept")).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
    )


def worst_forecast_scopes(state: DataFrame, k: int = 10, min_paired: int = 10) -> DataFrame:
    """The ``k`` series with the greatest mean absolute error (at least ``min_paired`` windows)."""
    v = paired_view(state).where("paired")
    per = (
        v.groupBy("scope")
        .agg(
            F.count(F.lit(1)).alias("paired"),
            F.avg(F.abs("error")).alias("mean_abs_error"),
            F.avg("error").alias("mean_error"),
        )
        .where(F.col("paired") >= min_paired)
    )
    top = per.orderBy(F.col("mean_abs_error").desc(), "scope").limit(k)
    w = Window.orderBy(F.col("mean_abs_error").desc(), "scope")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "scope", "paired", "mean_abs_error", "mean_error"
    )


def hourly_means(state: DataFrame) -> DataFrame:
    """Per series and UTC hour with windows: mean forecast and mean actual."""
    v = paired_view(state).withColumn("hour_start", F.date_trunc("hour", "window_start"))
    return v.groupBy("scope", "hour_start").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("forecast").alias("forecast_mean"),
        F.avg("actual").alias("actual_mean"),
    )


def index_transitions(state: DataFrame) -> DataFrame:
    """Per series, counts of index moves between consecutive windows 30 minutes apart."""
    v = paired_view(state).where(F.col("scope").isNotNull())
    scanned = ordered_scan(
        v,
        group=["scope"],
        order=["window_start", "event_id"],
        bucket=F.to_date("window_start"),
        carry=["index"],
        next_=True,
    )
    n = F.col("_next")
    pair = (
        n.isNotNull()
        & (F.unix_micros(n.window_start) - F.unix_micros("window_start") == HALF_HOUR_US)
        & F.col("index").isNotNull()
        & n["index"].isNotNull()
    )
    return (
        scanned.where(pair)
        .groupBy("scope", F.col("index").alias("from_index"), n["index"].alias("to_index"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def error_anomalies(state: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Windows whose error lies more than ``threshold`` median absolute deviations from the series median.

    Medians are exact (an even count takes the mean of the two middle values);
    Spark's percentile aggregate keeps value counts and merges them partially.
    """
    v = paired_view(state).where("paired")
    med = v.groupBy("scope").agg(F.median("error").alias("median_error"))
    dev = v.join(med, "scope").withColumn("_absdev", F.abs(F.col("error") - F.col("median_error")))
    mad = dev.groupBy("scope").agg(F.median("_absdev").alias("mad"))
    out = dev.join(mad, "scope").where(
        (F.col("mad") > 0) & (F.col("_absdev") > F.lit(threshold) * F.col("mad"))
    )
    return out.select(
        "scope",
        "event_id",
        "window_start",
        "error",
        "median_error",
        "mad",
        ((F.col("error") - F.col("median_error")) / F.col("mad")).alias("score"),
    )


def forecast_error_quantiles(state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of forecast error per series (rank error about 1/accuracy)."""
    v = paired_view(state).where("paired")
    q = F.percentile_approx("error", [0.25, 0.5, 0.75], accuracy)
    return v.groupBy("scope").agg(F.count(F.lit(1)).alias("paired"), q.alias("_q")).select(
        "scope", "paired", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def forecast_skill(state: DataFrame) -> DataFrame:
    """Per series, whether forecasts beat the actual measured 24 hours earlier as a guess.

    ``skill`` is one minus the ratio of the two mean absolute errors, so it is above 0 exactly
    when the forecast is better; NULL when the guess is never wrong.  Of several windows that
    start at one time a day earlier, the greatest key with an actual gives the guess.
    """
    actual = nan_to_null("actual_gco2_kwh")
    v = state.where(F.col("scope").isNotNull()).select(
        "scope", "event_id", parse_utc("from_ts").alias("start"), nan_to_null("forecast_gco2_kwh").alias("forecast"), actual.alias("actual")
    ).where(F.col("actual").isNotNull())
    day_later = (F.col("start") + F.expr("INTERVAL 24 HOURS")).alias("start")
    guesses = v.groupBy("scope", day_later).agg(F.max_by("actual", "event_id").alias("guess"))
    pairs = v.where(F.col("forecast").isNotNull()).join(guesses, ["scope", "start"])
    errors = pairs.groupBy("scope").agg(
        F.count("*").alias("windows"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("forecast_error"),
        F.avg(F.abs(F.col("actual") - F.col("guess"))).alias("guess_error"),
    )
    ratio = F.col("forecast_error") / F.when(F.col("guess_error") != 0, F.col("guess_error"))
    return errors.withColumn("skill", 1 - ratio)


def forecast_vintages(bronze: DataFrame, hours: tuple[int, ...] = (12, 6, 3, 1)) -> DataFrame:
    """For each window, the forecast that was known so many hours ahead, beside the measured value.

    A forecast is known if it was fetched at or before that time; of several, the latest
    reading's counts.  All horizons come from one aggregation, in which each keeps the
    latest reading that is early enough.
    """
    valid = valid_readings(bronze)
    window = latest_per_key(valid, "event_id", ["window_start"]).select(
        "event_id", "scope", F.col("window_start").alias("start"), nan_to_null("actual_gco2_kwh").alias("actual")
    )
    forecasts = valid.where(nan_to_null("forecast_gco2_kwh").isNotNull())
    readings = forecasts.select("event_id", "fetched_at_ts", reading_order().alias("reading"))
    early = readings.join(window.select("event_id", "start"), "event_id")
    known = early.groupBy("event_id").agg(
        *[
            F.max(F.when(F.col("fetched_at_ts") <= F.col("start") - F.expr(f"INTERVAL {h} HOURS"), F.col("reading")))[
                "forecast_gco2_kwh"
            ].alias(f"forecast_{h}h")
            for h in hours
        ]
    )
    columns = ["event_id", "scope", F.col("start").alias("window_start"), "actual", *[f"forecast_{h}h" for h in hours]]
    return window.join(known, "event_id", "left").select(*columns)
