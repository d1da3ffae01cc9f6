"""Serving jobs over the existing latest-state table ``window_state``.

Jobs that take ``as_of`` use the end of the newest window as "now" and the
national series unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridrev.functions.keys import NATIONAL
from gridrev.operators import serving as ops
from gridrev.plans.common import load, state_as_of
from gridrev.session import job_folder
from gridrev.streaming.refresh import write_serving_tables


def serving_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Silver for serving: UTC times and forecast error of every window, in time order."""
    return ops.serving_frame(load(spark, folder, "window_state"))


def trend_series(spark: SparkSession, folder: str, as_of=None, scope: str = NATIONAL) -> DataFrame:
    """The trend chart's points: one series' windows in the trailing day."""
    state = load(spark, folder, "window_state")
    return ops.trend_series(state, as_of if as_of is not None else state_as_of(state), scope)


def index_distribution(spark: SparkSession, folder: str, as_of=None, scope: str = NATIONAL) -> DataFrame:
    """Windows per index in one series' trailing day, largest first."""
    state = load(spark, folder, "window_state")
    return ops.index_distribution(state, as_of if as_of is not None else state_as_of(state), scope)


def latest_kpis(spark: SparkSession, folder: str, scope: str = NATIONAL) -> DataFrame:
    """Headline figures of one series' newest window."""
    return ops.latest_kpis(load(spark, folder, "window_state"), scope)


def status_summary(spark: SparkSession, folder: str, scope: str = NATIONAL) -> DataFrame:
    """One status line for a series: coverage, latest fetch and source."""
    return ops.status_summary(load(spark, folder, "window_state"), scope)


def serving_refresh(spark: SparkSession, folder: str, as_of=None, scope: str = NATIONAL, out: str | None = None) -> DataFrame:
    """Recompute and write every dashboard table for a series; return its one-row status.

    The KPI, trend, index distribution and status tables are written under
    ``out`` (a new job folder by default) from one fresh Silver snapshot.
    """
    state = load(spark, folder, "window_state")
    as_of = as_of if as_of is not None else state_as_of(state)
    out = out or job_folder(spark, "serving")
    return write_serving_tables(spark, state, as_of, scope, out)


def latest_kpis_by_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the newest window of every series."""
    return ops.latest_kpis_by_scope(load(spark, folder, "window_state"))


def trailing_day_windows(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every series' windows in the trailing day with forecast error."""
    state = load(spark, folder, "window_state")
    return ops.trailing_day_windows(state, as_of if as_of is not None else state_as_of(state))


def index_distribution_by_scope(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Windows per series and index in the trailing day."""
    state = load(spark, folder, "window_state")
    return ops.index_distribution_by_scope(state, as_of if as_of is not None else state_as_of(state))


def status_by_scope(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Coverage, freshness, warm-up and trend readiness of every series."""
    state = load(spark, folder, "window_state")
    return ops.status_by_scope(state, as_of if as_of is not None else state_as_of(state))


def missing_actuals(spark: SparkSession, folder: str, as_of=None, grace_hours: int = 24) -> DataFrame:
    """Windows ended a day or more ago that still have no actual."""
    state = load(spark, folder, "window_state")
    return ops.missing_actuals(state, as_of if as_of is not None else state_as_of(state), grace_hours)
