"""From raw poll responses to keyed reading messages.

A poll whose status is 200 and whose body is a JSON object with a ``data``
array yields one element per array entry.  An element without string
``from`` and ``to`` is rejected on its own; the poll's other elements still
count.  Each kept element becomes a reading keyed by the hash of its raw
bound texts and the poll's series, stamped with the poll time, and is
published as a message whose key is that id and whose value is the reading
as JSON with explicit nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrev.functions.codec import encode_value, is_object, json_value, number_field, text_field
from gridrev.functions.keys import window_key
from gridrev.functions.times import fetch_stamp
from gridrev.schemas import READING_COLUMNS

# Provenance tag written on every reading unless the caller names another.
DEFAULT_SOURCE = "gridapi.example/intensity"


def _data(body: Column) -> Column:
    """The elements of a JSON body's ``data`` array, each of any type, else NULL."""
    return F.try_variant_get(body, "$.data", "array<variant>")


def _with_data(payloads: DataFrame) -> DataFrame:
    """Add ``_data``: the elements of a successful poll, else NULL."""
    parsed = payloads.withColumn("_body", F.when(F.col("http_status") == 200, json_value("body")))
    return parsed.withColumn("_data", _data(F.col("_body"))).drop("_body")


def _has_bounds(e: Column) -> Column:
    return text_field(e, "$.from").isNotNull() & text_field(e, "$.to").isNotNull()


def poll_elements(payloads: DataFrame) -> DataFrame:
    """One row per element of each successful poll's ``data``, with its 0-based position."""
    return _with_data(payloads).select(
        "poll_id", "scope", F.col("fetched_at").alias("_polled_at"), F.posexplode("_data").alias("element_pos", "_e")
    )


def rejected_elements(elements: DataFrame) -> DataFrame:
    """Elements lacking a string ``from`` or ``to``, as JSON."""
    return elements.where(~_has_bounds(F.col("_e"))).select(
        "poll_id", "scope", "element_pos", F.to_json("_e").alias("element")
    )


def shape_readings(elements: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Readings of the elements that have both bounds, keyed and stamped with the poll time."""
    e = F.col("_e")
    fields = elements.select(
        "poll_id",
        "element_pos",
        text_field(e, "$.from").alias("from_ts"),
        text_field(e, "$.to").alias("to_ts"),
        number_field(e, "$.intensity.forecast").alias("forecast_gco2_kwh"),
        number_field(e, "$.intensity.actual").alias("actual_gco2_kwh"),
        text_field(e, "$.intensity.index").alias("index"),
        fetch_stamp("_polled_at").alias("fetched_at"),
        F.lit(source).alias("source"),
        "scope",
    )
    kept = fields.where(F.col("from_ts").isNotNull() & F.col("to_ts").isNotNull())
    return kept.select("poll_id", "element_pos", window_key("from_ts", "to_ts", "scope").alias("event_id"), *READING_COLUMNS[1:])


def encode_messages(readings: DataFrame) -> DataFrame:
    """Add ``key`` (the id as UTF-8) and ``value`` (the reading as UTF-8 JSON)."""
    return readings.withColumns(
        {"key": F.encode(F.col("event_id"), "UTF-8"), "value": encode_value(*READING_COLUMNS)}
    )


def payloads_to_messages(payloads: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Keyed reading messages, one per kept element of every successful poll."""
    msgs = encode_messages(shape_readings(poll_elements(payloads), source))
    return msgs.select("poll_id", "element_pos", "key", "value", *READING_COLUMNS)


def poll_counts(payloads: DataFrame) -> DataFrame:
    """Per poll: elements in the response and readings it yields."""
    data = F.col("_data")
    return _with_data(payloads).select(
        "poll_id",
        "scope",
        "fetched_at",
        "http_status",
        F.coalesce(F.array_size(data), F.lit(0)).cast("int").alias("element_count"),
        F.coalesce(F.array_size(F.filter(data, _has_bounds)), F.lit(0)).cast("int").alias("event_count"),
    )


def with_payload_outcome(payloads: DataFrame) -> DataFrame:
    """Add ``outcome``: the first of no_response, http_error, not_json, no_data, partial, ok.

    The body is parsed once, in its own projection.
    """
    parsed = payloads.withColumn("_body", json_value("body")).withColumn("_data", _data(F.col("_body")))
    data = F.col("_data")
    outcome = (
        F.when(F.col("http_status").isNull(), F.lit("no_response"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("_body").isNull() | ~is_object(F.col("_body")), F.lit("not_json"))
        .when(data.isNull() | (F.array_size(data) == 0), F.lit("no_data"))
        .when(F.exists(data, lambda e: ~_has_bounds(e)), F.lit("partial"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("outcome", outcome).drop("_body", "_data")


def payload_failures(payloads: DataFrame) -> DataFrame:
    """Per series, UTC poll day and outcome: the number of polls."""
    return (
        with_payload_outcome(payloads.select("scope", "fetched_at", "http_status", "body"))
        .groupBy("scope", F.to_date("fetched_at").alias("poll_date"), "outcome")
        .agg(F.count(F.lit(1)).alias("polls"))
    )
