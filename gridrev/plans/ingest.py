"""Ingest jobs: poll responses to messages, per-poll counts and the codec round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridrev.operators import changes
from gridrev.operators import ingest as ops
from gridrev.plans.common import load
from gridrev.session import job_folder
from gridrev.sources.messages import write_messages

# Reference SQL (DuckDB) of the published messages, all columns but the JSON
# value, whose spacing and number format are free; tests parse the value back.
PAYLOAD_MESSAGES_SQL = """
WITH p AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                    AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS elems
    FROM poll_payloads
), pr AS (
    SELECT poll_id, scope, fetched_at, CAST(pos - 1 AS INTEGER) AS element_pos, e
    FROM (SELECT *, unnest(elems) AS e, unnest(generate_series(1, len(elems))) AS pos FROM p WHERE elems IS NOT NULL)
),
rd AS (
    SELECT poll_id, element_pos,
        sha256((CASE WHEN json_type(e, '$.from') = 'VARCHAR' THEN json_extract_string(e, '$.from') END) || '|' || (CASE WHEN json_type(e, '$.to') = 'VARCHAR' THEN json_extract_string(e, '$.to') END) || '|' || scope) AS event_id,
        (CASE WHEN json_type(e, '$.from') = 'VARCHAR' THEN json_extract_string(e, '$.from') END) AS from_ts, (CASE WHEN json_type(e, '$.to') = 'VARCHAR' THEN json_extract_string(e, '$.to') END) AS to_ts,
        (CASE WHEN json_type(e, '$.intensity.forecast') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.intensity.forecast') AS DOUBLE) END) AS forecast_gco2_kwh, (CASE WHEN json_type(e, '$.intensity.actual') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.intensity.actual') AS DOUBLE) END) AS actual_gco2_kwh,
        (CASE WHEN json_type(e, '$.intensity.index') = 'VARCHAR' THEN json_extract_string(e, '$.intensity.index') END) AS "index",
        strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS fetched_at,
        'gridapi.example/intensity' AS source, scope,
        fetched_at AT TIME ZONE 'UTC' AS polled
    FROM pr
    WHERE (CASE WHEN json_type(e, '$.from') = 'VARCHAR' THEN json_extract_string(e, '$.from') END) IS NOT NULL AND (CASE WHEN json_type(e, '$.to') = 'VARCHAR' THEN json_extract_string(e, '$.to') END) IS NOT NULL
)
SELECT poll_id, element_pos, encode(event_id) AS "key", event_id, from_ts, to_ts, forecast_gco2_kwh, actual_gco2_kwh, "index", fetched_at, source, scope
FROM rd
"""


def payloads_to_messages(
    spark: SparkSession, folder: str, source: str = ops.DEFAULT_SOURCE, root: str | None = None
) -> DataFrame:
    """Publish keyed reading messages from every successful poll response.

    Under ``root`` (a new job folder unless given) the messages go to the
    table ``messages``, elements without bounds to ``rejected`` and each
    poll's number of readings to ``poll_counts``.  Returns the messages.
    """
    payloads = load(spark, folder, "poll_payloads")
    root = root or job_folder(spark, "payloads_to_messages")
    messages = ops.payloads_to_messages(payloads, source)
    write_messages(messages, f"{root}/messages")
    ops.rejected_elements(ops.poll_elements(payloads)).write.mode("append").parquet(f"{root}/rejected")
    ops.poll_counts(payloads).write.mode("append").parquet(f"{root}/poll_counts")
    return spark.read.schema(messages.schema).parquet(f"{root}/messages")


def poll_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, elements returned and readings published."""
    return ops.poll_counts(load(spark, folder, "poll_payloads"))


def message_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows encoded as messages and parsed back."""
    return changes.round_trip(load(spark, folder, "window_state"))
