"""The two-hop flow end to end: poll responses to messages to Bronze to Silver.

Hop 0 publishes readings from landed poll responses to the message topic.
Hop 1 appends every message to Bronze.  Hop 2 keeps Silver up to date.
Each hop is its own streaming query with its own checkpoint, linked to the
next only through a table, so each resumes on its own after a stop and
Silver can be rebuilt from Bronze with a fresh checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridrev.operators.ingest import DEFAULT_SOURCE, payloads_to_messages
from gridrev.schemas import PAYLOAD_SCHEMA, READING_COLUMNS
from gridrev.sources.messages import read_messages
from gridrev.sources.tables import stream_table
from gridrev.streaming.bronze import append_bronze
from gridrev.streaming.silver import maintain_silver


@dataclass
class FlowPaths:
    """Tables and checkpoints of one deployment of the flow under ``root``."""

    root: str

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, hop: str) -> str:
        return f"{self.root}/_checkpoints/{hop}"


def publish_stream(payloads: DataFrame, topic_path: str, checkpoint: str, source: str = DEFAULT_SOURCE, available_now: bool = True) -> StreamingQuery:
    """Publish readings of a stream of poll responses to a Parquet message topic."""
    msgs = payloads_to_messages(payloads, source).select(
        "key",
        "value",
        F.lit("grid.intensity.readings").alias("topic"),
        F.lit(0).alias("partition"),
        # A file topic has no broker offsets; the poll and element position order records.
        F.try_add(F.try_multiply(F.col("poll_id"), F.lit(100_000).cast("bigint")), F.col("element_pos").cast("bigint")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    writer = (
        msgs.writeStream.format("parquet")
        .option("path", topic_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_flow(
    spark: SparkSession,
    payload_path: str,
    root: str,
    source: str = DEFAULT_SOURCE,
    newer_wins: bool = True,
    max_files_per_trigger: int | None = None,
) -> FlowPaths:
    """Run all three hops until the available input is processed, one after another.

    ``max_files_per_trigger`` bounds the micro-batches of every hop.
    """
    paths = FlowPaths(root)
    payloads = stream_table(spark, payload_path, PAYLOAD_SCHEMA, max_files_per_trigger)
    publish_stream(payloads, paths.topic, paths.checkpoint("publish"), source).awaitTermination()
    topic = read_messages(spark, paths.topic, max_files_per_trigger=max_files_per_trigger)
    append_bronze(topic, paths.bronze, paths.checkpoint("bronze")).awaitTermination()
    bronze = stream_table(spark, paths.bronze, readings_schema(spark, paths.bronze), max_files_per_trigger)
    maintain_silver(
        bronze.select(*READING_COLUMNS), paths.silver, paths.checkpoint("silver"), paths.quarantine, newer_wins
    ).awaitTermination()
    return paths


def readings_schema(spark: SparkSession, bronze_path: str):
    """Schema of a Bronze table written by the ingest hop."""
    return spark.read.parquet(bronze_path).schema
