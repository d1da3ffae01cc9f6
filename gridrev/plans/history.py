"""Revision-history and upsert-analysis jobs over Bronze and the existing Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridrev.operators import changes
from gridrev.operators import history as ops
from gridrev.plans.common import bronze_known_at, load
from gridrev.operators.serving import instant
from gridrev.session import job_folder


def revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: readings, distinct actuals, first and latest fetch and actual."""
    return ops.revision_counts(load(spark, folder, "bronze_readings"))


def keep_first_vs_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, windows that keep-first deduplication would get wrong."""
    return ops.keep_first_vs_latest(load(spark, folder, "bronze_readings"))


def as_of_snapshot(spark: SparkSession, folder: str, known_at=None) -> DataFrame:
    """Silver as known at ``known_at`` (default: midway through the fetch history)."""
    bronze = load(spark, folder, "bronze_readings")
    at = instant(known_at) if known_at is not None else bronze_known_at(bronze)
    return ops.as_of_snapshot(bronze, at)


def actual_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Change history of each window's actual."""
    return ops.actual_change_log(load(spark, folder, "bronze_readings"))


def window_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each window with validity intervals in fetch time."""
    return ops.window_versions(load(spark, folder, "bronze_readings"))


def actual_settlement_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per window, first-actual and settlement lag after the window ended."""
    return ops.actual_settlement_lag(load(spark, folder, "bronze_readings"))


def most_revised_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten windows whose actual took the most distinct values."""
    return ops.most_revised_windows(load(spark, folder, "bronze_readings"), 10)


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, readings arriving a day or more late and the windows they change."""
    return ops.late_revisions(load(spark, folder, "bronze_readings"))


def stale_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose Silver row is newer than Bronze's latest reading."""
    return changes.stale_updates(load(spark, folder, "window_state"), load(spark, folder, "bronze_readings"))


def upsert_change_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per outcome of a newer-wins upsert of Bronze into Silver."""
    return changes.upsert_change_kinds(load(spark, folder, "window_state"), load(spark, folder, "bronze_readings"))


def upsert_last_batch_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after one unconditional upsert of Bronze's latest readings."""
    return changes.last_batch_wins_merge(load(spark, folder, "window_state"), load(spark, folder, "bronze_readings"))


def batched_replay_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """How Silver grows when Bronze is applied one fetch day at a time."""
    bronze = load(spark, folder, "bronze_readings")
    return changes.replay_by_day(spark, bronze, f"{job_folder(spark, 'batched_replay')}/silver")
