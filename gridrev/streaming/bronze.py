"""Broker records to the append-only Bronze history.

Every record becomes one Bronze row: nothing is filtered or deduplicated,
so producer retries stay as repeated readings and an unreadable value gives
a row whose reading columns are all NULL.  The file sink's commit log and the
query checkpoint make the append exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridrev.functions.codec import with_reading
from gridrev.schemas import MESSAGE_SCHEMA, READING_COLUMNS
from gridrev.sources.messages import read_messages
from gridrev.sources.tables import path_exists

BRONZE_COLUMNS = ["topic", "partition", "offset"] + READING_COLUMNS


def parse_messages(messages: DataFrame) -> DataFrame:
    """Broker records to reading columns, keeping the record's topic, partition and offset."""
    read = with_reading(messages, "_reading")
    return read.select("topic", "partition", "offset", *[f"_reading.{c}" for c in READING_COLUMNS])


def append_bronze(
    messages: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the stream that appends every parsed record to Bronze at ``path``."""
    writer = (
        parse_messages(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_offsets(messages: DataFrame) -> DataFrame:
    """Per topic and partition, the greatest offset present (where "latest" starts)."""
    return messages.groupBy("topic", "partition").agg(F.max("offset").alias("start_after"))


def after_offsets(messages: DataFrame, start_after: DataFrame) -> DataFrame:
    """Records strictly after the recorded start offsets of their partition.

    Partitions that had no records when the offsets were taken start at
    their beginning.  ``start_after`` is one row per partition.
    """
    joined = messages.join(F.broadcast(start_after), ["topic", "partition"], "left")
    return joined.where(F.col("start_after").isNull() | (F.col("offset") > F.col("start_after"))).drop(
        "start_after"
    )


def append_bronze_from_latest(
    spark,
    topic: str,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append to Bronze only the records that arrive after the ingest first starts.

    On Kafka this is ``startingOffsets=latest``.  On a recorded topic table
    the end offset of every partition is taken when the job first starts and
    kept beside its checkpoint, so a restart resumes from the checkpoint and
    never re-reads the skipped records.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "latest", **(options or {})}
        return append_bronze(read_messages(spark, topic, "kafka", opts), path, checkpoint, available_now)
    start_path = f"{checkpoint}/start_offsets"
    if not path_exists(spark, start_path):
        latest_offsets(spark.read.schema(MESSAGE_SCHEMA).parquet(topic)).write.parquet(start_path)
    start = spark.read.parquet(start_path)
    messages = read_messages(spark, topic)
    return append_bronze(after_offsets(messages, start), path, f"{checkpoint}/stream", available_now)
