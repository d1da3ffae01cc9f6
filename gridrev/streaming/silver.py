"""Incremental maintenance of Silver, the latest revision of each window.

Each micro-batch of Bronze rows is validated; invalid rows go to the
quarantine table with their reason.  The batch is reduced to the latest
valid reading per key, and Silver is created from the first batch or
upserted with it.  Ranking is not allowed on a stream, so this runs inside
``foreachBatch``.  Replaying a batch after a failure leaves the same state:
quarantine output is keyed by stream and batch, and an upsert is staged under both
before it replaces rows.  A stream is known by the id that its checkpoint keeps, so
a new checkpoint, whose batches count from 0 again, is a new stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridrev.operators.readings import latest_per_key, with_quarantine_reason
from gridrev.operators.upsert import merge_into_silver
from gridrev.schemas import READING_COLUMNS


def silver_batch(
    spark: SparkSession,
    silver_path: str,
    quarantine_path: str | None = None,
    newer_wins: bool = True,
    after_merge: Callable[[DataFrame, int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that applies one batch of Bronze rows to Silver.

    ``after_merge`` receives the merged rows of the dates the batch touched.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
        # Parsed once for the quarantine and once for Silver, which takes less time and memory than to cache the batch.
        rows = with_quarantine_reason(batch.select(*READING_COLUMNS))
        if quarantine_path:
            (
                rows.where(F.col("reason").isNotNull())
                .select(*READING_COLUMNS, "reason", F.lit(stream).alias("stream"), F.lit(batch_id).alias("batch_id"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("stream", "batch_id")
                .parquet(quarantine_path)
            )
        valid = rows.where(F.col("reason").isNull())
        latest = latest_per_key(valid, "event_id", ["window_start", "window_end"])
        merged = merge_into_silver(spark, latest, silver_path, newer_wins, f"batch-{batch_id}", stream)
        if after_merge is not None:
            after_merge(merged, batch_id)

    return apply


def maintain_silver(
    bronze_stream: DataFrame,
    silver_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    newer_wins: bool = True,
    available_now: bool = True,
    processing_time: str | None = None,
    after_merge: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the stream that keeps Silver at ``silver_path`` up to date from Bronze."""
    spark = bronze_stream.sparkSession
    writer = (
        bronze_stream.writeStream.foreachBatch(
            silver_batch(spark, silver_path, quarantine_path, newer_wins, after_merge)
        )
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def rebuild_silver(bronze: DataFrame, root: str, quarantine: bool = True) -> str:
    """Rebuild Silver from a stream of the whole Bronze history into a new folder under ``root``.

    A rebuild needs a fresh checkpoint as well as a fresh table (a kept
    checkpoint would skip the history already read), so both go to a new
    ``rebuild-<id>`` folder.  The old table is left in place; point readers
    at the returned path once the rebuild has finished.
    """
    folder = f"{root.rstrip('/')}/rebuild-{uuid.uuid4().hex[:12]}"
    maintain_silver(
        bronze.select(*READING_COLUMNS),
        f"{folder}/silver",
        f"{folder}/_checkpoints/silver",
        f"{folder}/quarantine" if quarantine else None,
    ).awaitTermination()
    return f"{folder}/silver"
