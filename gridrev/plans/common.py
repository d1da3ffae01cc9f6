"""Shared pieces of the jobs: loading tables and data-derived defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.functions.times import parse_utc
from gridrev.session import configure
from gridrev.sources.tables import read_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read one table of the folder."""
    configure(spark)
    return read_table(spark, folder, name)


def state_as_of(state: DataFrame) -> Column:
    """Default ``as_of`` for serving figures: the end of the newest window in Silver.

    Replaying a recorded history has no meaningful wall clock, so "now" is
    the moment the last known window closed.  It is a scalar subquery,
    evaluated by Spark, not on the driver.
    """
    return state.select(F.max(parse_utc("to_ts"))).scalar()


def bronze_known_at(bronze: DataFrame) -> Column:
    """Default ``known_at`` for snapshots: midway between the first and last parsed fetch."""
    t = F.unix_micros(parse_utc("fetched_at"))
    return bronze.select(F.timestamp_micros(((F.min(t) + F.max(t)) / 2).cast("bigint"))).scalar()
