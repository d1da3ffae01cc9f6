"""Repair of a damaged Silver table from the Bronze history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrev.operators.changes import bronze_latest
from gridrev.operators.readings import latest_per_key
from gridrev.operators.upsert import add_to_key_index, silver_rows, to_silver_rows, turns, write_partitions
from gridrev.schemas import SILVER_COLUMNS, SILVER_SCHEMA, STATE_COLUMNS
from gridrev.sources.tables import path_exists, read_note, remove_folder, write_note

# Dates that are replaced together; a repair that stopped repeats at most so many.
DATES_AT_A_TIME = 16


def repaired(bronze: DataFrame, live: DataFrame) -> DataFrame:
    """One row per key: the latest valid Bronze reading, or else the latest of the key's live rows."""
    latest = bronze_latest(bronze).select(*STATE_COLUMNS)
    live = live.where(F.col("event_id").isNotNull()).select(*STATE_COLUMNS)
    only_live = live.join(latest.select("event_id"), "event_id", "left_anti")
    return latest.unionByName(latest_per_key(only_live).select(*STATE_COLUMNS))


def _differing_dates(rows: DataFrame, live: DataFrame) -> list[str]:
    """Dates whose rows differ between two tables (one per day, so a small list)."""
    both = rows.select(*SILVER_COLUMNS, F.lit(1).alias("side")).unionByName(live.select(*SILVER_COLUMNS, F.lit(-1).alias("side")))
    count = both.groupBy("window_date", F.xxhash64(*SILVER_COLUMNS).alias("row")).agg(F.sum("side").alias("more"))
    return sorted(str(r[0]) for r in count.where("more <> 0").select("window_date").distinct().collect())


def repair_silver(spark: SparkSession, bronze: DataFrame, path: str) -> None:
    """Make every key of the Silver table at ``path`` right again, without losing those that Bronze lacks.

    The repaired rows are written beside the table first, with the list of dates that
    differ.  These are then replaced a few at a time, and crossed off.  A repair that was
    stopped and is run again goes on with the dates that are left.  Dates that are right
    are not touched, so repairing a repaired table changes nothing.  No other application
    may write to the table meanwhile.
    """
    plan = f"{path.rstrip('/')}_repair"
    with turns[path.rstrip("/")]:
        if read_note(spark, f"{plan}/dates") is None:
            live = silver_rows(spark, path)
            to_silver_rows(repaired(bronze, live)).write.mode("overwrite").parquet(f"{plan}/rows")
            rows = spark.read.schema(SILVER_SCHEMA).parquet(f"{plan}/rows")
            write_note(spark, f"{plan}/dates", " ".join(_differing_dates(rows, live.where("event_id is not null"))))
        rows = spark.read.schema(SILVER_SCHEMA).parquet(f"{plan}/rows")
        dates = read_note(spark, f"{plan}/dates").split()
        while dates:
            some, dates = dates[:DATES_AT_A_TIME], dates[DATES_AT_A_TIME:]
            right = rows.where(F.col("window_date").isin(some))
            if path_exists(spark, f"{path.rstrip('/')}_keys/_SUCCESS"):
                add_to_key_index(right, path)
            # A row without a key replaces what stands on a date that has no rows any more.
            days = spark.createDataFrame([(d,) for d in some], "day string").select(F.to_date("day").alias("window_date"))
            none = days.join(right.select("window_date").distinct(), "window_date", "left_anti")
            write_partitions(right.unionByName(none, allowMissingColumns=True), path)
            write_note(spark, f"{plan}/dates", " ".join(dates))
        remove_folder(spark, plan)
