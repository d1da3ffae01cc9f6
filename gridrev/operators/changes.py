"""What an upsert of Bronze into an existing Silver table does, key by key."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrev.functions.codec import encode_value, with_reading
from gridrev.operators.readings import ORDER_COLUMNS, latest_per_key, valid_readings
from gridrev.operators.upsert import merge_into_silver, read_changes, upsert, write_partitions
from gridrev.schemas import READING_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA, STATE_COLUMNS
from gridrev.sources.tables import remove_folder

# Columns compared to tell a fetch-time-only update from a change of values.
VALUE_COLUMNS = ["from_ts", "to_ts", "forecast_gco2_kwh", "actual_gco2_kwh", "index", "source", "scope"]


def bronze_latest(bronze: DataFrame) -> DataFrame:
    """The latest valid reading of every key in Bronze, as state rows."""
    return latest_per_key(valid_readings(bronze)).select(*STATE_COLUMNS)


def newer_wins_merge(state: DataFrame, bronze: DataFrame) -> DataFrame:
    """Silver after a newer-wins upsert of all of Bronze into ``state``."""
    return upsert(state.select(*STATE_COLUMNS), bronze_latest(bronze), newer_wins=True)


def last_batch_wins_merge(state: DataFrame, bronze: DataFrame) -> DataFrame:
    """Silver after an unconditional upsert: Bronze's latest reading replaces a matched row."""
    return upsert(state.select(*STATE_COLUMNS), bronze_latest(bronze), newer_wins=False)


def stale_updates(state: DataFrame, bronze: DataFrame) -> DataFrame:
    """Keys whose Silver row is newer than Bronze's latest reading of them."""
    b = bronze_latest(bronze).select(
        "event_id",
        F.col("fetched_at_ts").alias("bronze_fetched_at"),
        F.col("actual_gco2_kwh").alias("bronze_actual"),
    )
    s = state.select(
        "event_id",
        "scope",
        F.col("fetched_at_ts").alias("state_fetched_at"),
        F.col("actual_gco2_kwh").alias("state_actual"),
    )
    j = s.join(b, "event_id").where(F.col("state_fetched_at") > F.col("bronze_fetched_at"))
    return j.select("event_id", "scope", "state_fetched_at", "bronze_fetched_at", "state_actual", "bronze_actual")


def upsert_change_kinds(state: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count keys by what a newer-wins upsert does to them.

    insert (only in Bronze), untouched (only in Silver), target_kept (Silver's
    row is the latest), update_fetch_only (Bronze wins with equal values) and
    update_values (Bronze wins with other values).
    """
    s = state.select("event_id", F.struct(*[F.col(c) for c in ORDER_COLUMNS]).alias("s"))
    b = bronze_latest(bronze).select("event_id", F.struct(*[F.col(c) for c in ORDER_COLUMNS]).alias("b"))
    j = s.join(b, "event_id", "full")
    same_values = F.lit(True)
    for c in VALUE_COLUMNS:
        same_values = same_values & F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}"))
    kind = (
        F.when(F.col("s").isNull(), F.lit("insert"))
        .when(F.col("b").isNull(), F.lit("untouched"))
        .when(F.greatest(F.col("s"), F.col("b")) == F.col("s"), F.lit("target_kept"))
        .when(same_values, F.lit("update_fetch_only"))
        .otherwise(F.lit("update_values"))
    )
    return j.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("key_count"))


def replay_by_day(spark: SparkSession, bronze: DataFrame, path: str) -> DataFrame:
    """Apply Bronze to an empty Silver at ``path`` one UTC fetch day at a time, and record its growth.

    Per batch date: valid readings, keys first seen that day (inserted), keys
    seen before and present again (updated), and Silver's rows after it.  The
    inserted keys are counted on the change feed that the merges write.
    """
    days = load_by_day(spark, bronze, path)
    inserts = read_changes(spark, path).where("change = 'insert'").groupBy("batch").count()
    inserted = {r["batch"]: r["count"] for r in inserts.collect()}
    growth, after = [], 0
    for day, readings, keys in days:
        new = inserted.get(str(day), 0)
        after += new
        growth.append((day, readings, new, keys - new, after))
    columns = "batch_date date, readings bigint, inserted bigint, updated bigint, silver_rows bigint"
    return spark.createDataFrame(growth, columns)


def load_by_day(spark: SparkSession, bronze: DataFrame, path: str) -> list[tuple[date, int, int]]:
    """Apply Bronze to the Silver table at ``path`` one UTC fetch day at a time, and feed its changes.

    Each day is a batch of its own, so a load that stopped continues where it was, and
    the change feed (``upsert.read_changes``) has each day's changes once.  Bronze is
    read once: the latest reading of every key and day goes to a table by day, of which
    each merge reads its own part.  Returns each day with its valid readings and keys.
    """
    stored = f"{path.rstrip('/')}_days-{uuid.uuid4().hex}"
    try:
        write_partitions(latest_by_day(bronze), stored, "batch_date")
        added = [T.StructField("readings", T.LongType()), T.StructField("batch_date", T.DateType())]
        by_day = spark.read.schema(T.StructType([*SILVER_SCHEMA.fields, *added])).parquet(stored)
        # One entry per day of the history.
        days = by_day.groupBy("batch_date").agg(F.sum("readings"), F.count(F.lit(1))).collect()
        for day, *_ in sorted(days):
            latest = by_day.where(F.col("batch_date") == F.lit(day))
            merge_into_silver(spark, latest, path, batch=str(day), stream="days", feed=str(day), stored=True)
    finally:
        remove_folder(spark, stored)
    return sorted(tuple(d) for d in days)


def latest_by_day(bronze: DataFrame) -> DataFrame:
    """Silver rows of every key's latest valid reading of each UTC fetch day, with that day's ``readings`` of it."""
    valid = valid_readings(bronze).withColumn("batch_date", F.to_date("fetched_at_ts"))
    latest = F.max(F.struct(*ORDER_COLUMNS, "window_start", "window_end")).alias("r")
    found = valid.groupBy("batch_date", "event_id").agg(latest, F.count(F.lit(1)).alias("readings"))
    rows = found.select("batch_date", "event_id", "readings", "r.*").withColumn("window_date", F.to_date("window_start"))
    return rows.select(*SILVER_COLUMNS, "readings", "batch_date")


def round_trip(state: DataFrame) -> DataFrame:
    """Encode rows as keyed JSON messages and parse them back with the reading schema."""
    msgs = state.select(F.encode(F.col("event_id"), "UTF-8").alias("key"), encode_value(*READING_COLUMNS))
    return with_reading(msgs, "_reading").select(*[f"_reading.{c}" for c in READING_COLUMNS], "key", "value")


def silver_differences(rebuilt: DataFrame, live: DataFrame) -> DataFrame:
    """Keys whose live row differs from the rebuilt one, with the first reason that applies.

    ``missing``: no live row; ``extra``: no rebuilt row; ``duplicated``: several
    live rows, even equal ones; ``changed``: another value in any reading column.
    The reading columns are the rebuilt row's.
    """
    values = [c for c in READING_COLUMNS if c != "event_id"]
    found = live.groupBy("event_id").agg(
        F.count("event_id").alias("live_rows"), F.any_value(F.struct(*values)).alias("live")
    )
    both = rebuilt.select("event_id", F.struct(*values).alias("row")).join(found, "event_id", "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"row.{c}").eqNullSafe(F.col(f"live.{c}"))
    difference = (
        F.when(F.col("live_rows").isNull(), "missing")
        .when(F.col("row").isNull(), "extra")
        .when(F.col("live_rows") > 1, "duplicated")
        .when(~same, "changed")
    )
    return (
        both.withColumn("difference", difference)
        .where(F.col("difference").isNotNull())
        .select("event_id", "difference", F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"), "row.*")
    )
