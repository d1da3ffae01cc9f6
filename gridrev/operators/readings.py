"""Readings: parsed times, validity, quarantine reasons and the latest revision.

A reading is valid when its key, both bounds and its fetch time are present
and all three times parse.  Only valid readings may enter Silver.

The latest reading of a key has the greatest parsed fetch time; ties go to
the greater actual, forecast, index, source, scope, from_ts, to_ts and
fetched_at, left to right, with NULL lowest and NaN highest.  That is a
descending sort with NULLs last (Spark sorts NaN above every number), and
the latest reading is rank 1 of it.  Spark turns the rank filter into a
group limit that also runs before the shuffle, so each task forwards one
row per key and a key with many readings is reduced on the map side.  Where
one pass needs several per-key figures, a ``max`` or ``min`` over a struct in
the same field order gives the same winner inside an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrev.functions.times import parse_utc
from gridrev.schemas import READING_COLUMNS

# Tie-break order of readings of one key after the fetch time.
TIE_BREAK = [
    "actual_gco2_kwh",
    "forecast_gco2_kwh",
    "index",
    "source",
    "scope",
    "from_ts",
    "to_ts",
    "fetched_at",
]
ORDER_COLUMNS = ["fetched_at_ts"] + TIE_BREAK

# Quarantine reasons, in the order they are tested.
REASONS = ["all_null", "missing_key", "missing_bounds", "missing_fetch", "bad_bounds", "bad_fetch"]


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Add ``fetched_at_ts``, ``window_start`` and ``window_end`` parsed from the texts.

    Columns already present (a compacted Bronze stores them) are used as
    they are.  The parsed values come out of a one-row generator, so a later
    filter on them cannot be pushed below the parse and make Spark parse
    every text a second time.
    """
    wanted = {"fetched_at_ts": "fetched_at", "window_start": "from_ts", "window_end": "to_ts"}
    missing = [parse_utc(text).alias(name) for name, text in wanted.items() if name not in df.columns]
    if not missing:
        return df
    return df.select("*", F.inline(F.array(F.struct(*missing))))


def is_valid() -> Column:
    """Validity of a reading that already carries its parsed times."""
    return (
        F.col("event_id").isNotNull()
        & F.col("from_ts").isNotNull()
        & F.col("to_ts").isNotNull()
        & F.col("fetched_at").isNotNull()
        & F.col("window_start").isNotNull()
        & F.col("window_end").isNotNull()
        & F.col("fetched_at_ts").isNotNull()
    )


def valid_readings(df: DataFrame) -> DataFrame:
    """Valid readings of a reading frame, with their parsed times."""
    return with_parsed_times(df).where(is_valid())


def quarantine_reason() -> Column:
    """The first reason a reading cannot enter Silver, or NULL when it is valid."""
    all_null = F.lit(True)
    for c in READING_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return (
        F.when(all_null, F.lit("all_null"))
        .when(F.col("event_id").isNull(), F.lit("missing_key"))
        .when(F.col("from_ts").isNull() | F.col("to_ts").isNull(), F.lit("missing_bounds"))
        .when(F.col("fetched_at").isNull(), F.lit("missing_fetch"))
        .when(F.col("window_start").isNull() | F.col("window_end").isNull(), F.lit("bad_bounds"))
        .when(F.col("fetched_at_ts").isNull(), F.lit("bad_fetch"))
    )


def with_quarantine_reason(df: DataFrame) -> DataFrame:
    """Parse the times of a reading frame and add ``reason`` (NULL for valid rows)."""
    return with_parsed_times(df).withColumn("reason", quarantine_reason())


def reading_order() -> Column:
    """Struct ordering readings of one key from first to latest."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def latest_per_key(df: DataFrame, key: str = "event_id", extra: list[str] | None = None) -> DataFrame:
    """The latest reading of every key, whole.

    ``df`` holds readings with ``fetched_at_ts``; ``extra`` columns are carried
    along with the winner (they take no part in the order).
    """
    extra = [c for c in (extra or []) if c not in ORDER_COLUMNS and c != key]
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in ORDER_COLUMNS])
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select(key, *ORDER_COLUMNS, *extra)


def as_state(df: DataFrame) -> DataFrame:
    """Project a latest-reading frame onto the nine reading columns and ``fetched_at_ts``."""
    return df.select(*READING_COLUMNS, "fetched_at_ts")
