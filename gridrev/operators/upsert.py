"""Keyed upsert of readings into a latest-state table, as DataFrames and on disk.

Two update rules exist.  With ``newer_wins`` a key keeps whichever candidate
(the existing row or an update) is latest in reading order, so the result
does not depend on how updates are batched.  Without it an update replaces
the matched row whatever its fetch time, so the last batch wins.  Both keep
unmatched rows, insert new keys and delete nothing; NULL measures in the
winner overwrite values.

On disk Silver is Parquet partitioned by ``window_date``, the UTC date of the
window start.  An upsert reads the dates its updates touch, and those where a
key stood before its bounds changed, merges them, and overwrites exactly those
partitions; other dates are neither read nor rewritten.  Where keys stand is in a
key index beside the table, in buckets of keys, of which a batch reads its own.

Overwriting replaces one date after another, so the merged rows are first written
to a staging folder of the stream and batch they come from.  A complete one is the
truth until it is applied: the stream's replay, or any other stream that comes
first, finishes it before doing anything else.  So several streams, each with its
own checkpoint, can feed one table.  Within an application their merges take turns;
two applications must not write to one table at the same time.

A date that a key moved away from gets one row without a key, so that it is
written even if no key is left; readers (``read_silver``) leave such rows out.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrev.functions.times import parse_utc
from gridrev.operators.readings import ORDER_COLUMNS, latest_per_key
from gridrev.schemas import READING_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from gridrev.sources.tables import child_names, path_exists, read_note, remove_folder, write_note

# Buckets of a key index; a table keeps the number it was created with.
KEY_BUCKETS = 16

# Merges into one table take turns, whichever stream of the application they belong to.
turns: defaultdict[str, Lock] = defaultdict(Lock)


def upsert(target: DataFrame, updates: DataFrame, key: str = "event_id", newer_wins: bool = True) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``key``; both hold the same columns.

    ``updates`` holds at most one row per key (the batch's latest reading).
    Rows with a NULL key never match and are all kept.
    """
    cols = target.columns
    updates = updates.select(*cols)
    if newer_wins:
        both = target.unionByName(updates)
        keyed = both.where(F.col(key).isNotNull())
        extra = [c for c in cols if c != key]
        merged = latest_per_key(keyed, key, extra).select(*cols)
        return merged.unionByName(both.where(F.col(key).isNull()))
    kept = target.join(updates.where(F.col(key).isNotNull()).select(key), key, "left_anti")
    return kept.unionByName(updates)


def to_silver_rows(latest: DataFrame) -> DataFrame:
    """Silver layout of latest readings: typed bounds and the ``window_date`` partition."""
    out = latest
    if "window_start" not in out.columns:
        out = out.withColumn("window_start", parse_utc("from_ts"))
    if "window_end" not in out.columns:
        out = out.withColumn("window_end", parse_utc("to_ts"))
    if "fetched_at_ts" not in out.columns:
        out = out.withColumn("fetched_at_ts", parse_utc("fetched_at"))
    return out.withColumn("window_date", F.to_date("window_start")).select(*SILVER_COLUMNS)


def write_partitions(rows: DataFrame, path: str, partition: str = "window_date") -> None:
    """Overwrite exactly the partitions present in ``rows``; other partitions stay.

    Rows are rebalanced by partition value first: adaptive execution merges
    small dates into few files and splits a large date over several tasks.
    """
    (
        rows.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def create_silver(latest: DataFrame, path: str) -> None:
    """Create Silver from a first batch of latest readings."""
    write_partitions(to_silver_rows(latest), path)


def silver_rows(spark: SparkSession, path: str) -> DataFrame:
    """Silver as stored, rows without a key included; empty when there is no table yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The whole current Silver table (lazy; date filters prune partitions)."""
    return silver_rows(spark, path).where(F.col("event_id").isNotNull())


def _bucket() -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(KEY_BUCKETS)).cast("int").alias("bucket")


def key_index(spark: SparkSession, path: str) -> DataFrame:
    """``event_id, window_date, bucket``: every date on which a key of the table at ``path`` has stood."""
    index = f"{path.rstrip('/')}_keys"
    if not path_exists(spark, f"{index}/_SUCCESS"):
        add_to_key_index(read_silver(spark, path), path)
    return spark.read.schema("event_id string, window_date date, bucket int").parquet(index)


def add_to_key_index(rows: DataFrame, path: str) -> None:
    """Record where the keys of ``rows`` stand.  Repeated entries do no harm, so a replay may add them again."""
    entries = rows.select("event_id", "window_date", _bucket())
    entries.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{path.rstrip('/')}_keys")


def touched_dates(updates: DataFrame, index: DataFrame) -> tuple[set, set, DataFrame]:
    """Dates of the updates, other dates where their keys have stood (one per day, so small sets), and their part of the index."""
    new = updates.select("event_id", F.col("window_date").alias("new_date"), _bucket())
    parts = new.select("bucket", "new_date").distinct().collect()
    known = index.where(F.col("bucket").isin({r["bucket"] for r in parts})).drop("bucket")
    moved = known.join(new, "event_id").where("new_date <> window_date").select("window_date").distinct()
    dates = {r["new_date"] for r in parts}
    return dates, {r[0] for r in moved.collect()} - dates, known


def merge_into_silver(
    spark: SparkSession,
    latest: DataFrame,
    path: str,
    newer_wins: bool = True,
    batch: str | None = None,
    stream: str = "batches",
    feed: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Upsert a batch of latest readings into Silver at ``path``, creating it when absent.

    A caller that may replay a batch names it with ``batch``, and with ``stream`` the
    sequence of batches it belongs to; a replay changes nothing.  With ``feed``, what the
    batch inserted and replaced is also written to the table's change feed under that
    name.  ``stored`` says that ``latest`` is read from a table; any other batch is stored
    for the time of the merge, since it is read more than once.  Returns the rows of the
    touched dates as stored.  A batch without rows changes nothing.
    """
    with turns[path.rstrip("/")]:
        staged = Staging(spark, path)
        mine = f"{stream}/{batch or uuid.uuid4().hex}"
        dates = staged.applied_before(mine)
        if dates is None:
            if not staged.is_complete(mine):
                staged.finish_others(mine)
                if not _stage(spark, latest, path, newer_wins, staged.folder(mine), feed, stored):
                    return silver_rows(spark, path).limit(0)
            dates = staged.apply(mine)
            if staged.finish_others(mine):  # these came after the batch that is replayed here
                staged.retire(mine)
            else:
                staged.retire_others(mine, keep_notes=feed is not None)
            if batch is None:
                remove_folder(spark, staged.folder(mine))
    return silver_rows(spark, path).where(F.col("window_date").isin(dates))


def _stage(
    spark: SparkSession, latest: DataFrame, path: str, newer_wins: bool, folder: str, feed: str | None, stored: bool
) -> bool:
    """Write what the batch makes of the dates it touches to its staging folder; False if it has no rows."""
    rows, updates = to_silver_rows(latest), f"{path.rstrip('/')}_updates-{uuid.uuid4().hex}"
    try:
        if not stored:
            rows.write.parquet(updates)
            rows = spark.read.schema(SILVER_SCHEMA).parquet(updates)
        new, left, _ = touched_dates(rows, key_index(spark, path))
        if not new:
            return False
        target = read_silver(spark, path).where(F.col("window_date").isin(new | left))
        merged = merged_rows(target, rows, newer_wins, with_replaced=feed is not None)
        if left:
            # A row without a key keeps the date in what is written, even if all its keys moved away.
            days = spark.createDataFrame([(d,) for d in left], "window_date date")
            merged = merged.unionByName(days, allowMissingColumns=True)
        write_note(spark, f"{folder}/dates", " ".join(sorted(str(d) for d in new | left)))
        if feed is not None:
            write_note(spark, f"{folder}/feed", feed)
        merged.write.mode("overwrite").parquet(f"{folder}/rows")
    finally:
        if not stored:
            remove_folder(spark, updates)
    return True


def merged_rows(target: DataFrame, updates: DataFrame, newer_wins: bool, with_replaced: bool) -> DataFrame:
    """``upsert`` of Silver rows by the same rules, in one pass that also tells what it did.

    ``placed`` marks keys that are new on their date.  With ``with_replaced``, ``change``
    is insert or update where a row differs from before, and ``replaced`` is the old row.
    """
    keys = Window.partitionBy("event_id")
    latest_first = [F.col(c).desc_nulls_last() for c in ORDER_COLUMNS] + [F.col("_update").asc()]
    order = keys.orderBy(*(latest_first if newer_wins else [F.col("_update").desc()]))
    both = target.withColumn("_update", F.lit(False)).unionByName(updates.withColumn("_update", F.lit(True)))
    old = F.struct(*(SILVER_COLUMNS if with_replaced else ["window_date"]))
    ranked = both.select(
        "*", F.row_number().over(order).alias("_rank"), F.lead(old).over(order).alias("_old"), F.first("_update").over(order).alias("_updated")
    )
    kept = ranked.where((F.col("_rank") == 1) if newer_wins else (F.col("_update") | ~F.col("_updated")))
    is_new = F.col("_old").isNull()
    placed = F.col("_update") & (is_new | (F.col("_old.window_date") != F.col("window_date")))
    columns = [*SILVER_COLUMNS, placed.alias("placed")]
    if with_replaced:
        differs = F.col("_update") & ~F.struct(*SILVER_COLUMNS).eqNullSafe(F.col("_old"))
        columns += [F.when(differs, F.when(is_new, "insert").otherwise("update")).alias("change"), F.col("_old").alias("replaced")]
    return kept.select(*columns)


def changed_rows(staged: DataFrame) -> DataFrame:
    """Keys that a merge changed: ``change``, the new row, and the replaced one as ``old_<column>``."""
    columns = [c for c in READING_COLUMNS if c != "event_id"]
    old = [F.col(f"replaced.{c}").alias(f"old_{c}") for c in columns]
    return staged.where(F.col("change").isNotNull()).select("event_id", "change", *columns, *old)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The change feed of Silver at ``path``, with the name of the ``batch`` that made each change."""
    feed = f"{path.rstrip('/')}_changes"
    if not path_exists(spark, feed):
        none = spark.createDataFrame([], SILVER_SCHEMA)
        return changed_rows(merged_rows(none, none, True, with_replaced=True)).withColumn("batch", F.lit(""))
    return spark.read.option("recursiveFileLookup", "true").parquet(feed)


class Staging:
    """Merged rows of batches before and while they replace those in Silver.

    Each batch has a folder ``<stream>/<batch>``.  It is complete once its ``rows`` are,
    and applied once it has a marker that lists its dates.  When a later batch has been
    applied, only that marker is left; for earlier batches of one stream it goes too,
    unless they have a change feed, which a replay must not write anew.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.root = f"{self.path}_staging"

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def is_complete(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.folder(name)}/rows/_SUCCESS")

    def applied(self, name: str) -> list[str] | None:
        """Dates of an applied batch, None if it is not applied."""
        note = read_note(self.spark, f"{self.folder(name)}/applied")
        return None if note is None else note.split()

    def applied_before(self, name: str) -> list[str] | None:
        """Dates of a batch that was applied before a later one, else None."""
        return None if self.is_complete(name) else self.applied(name)

    def others(self, name: str) -> list[str]:
        streams = child_names(self.spark, self.root)
        found = [f"{s}/{b}" for s in streams for b in child_names(self.spark, f"{self.root}/{s}")]
        return [f for f in found if f != name]

    def apply(self, name: str) -> list[str]:
        """Replace the dates of a complete batch in Silver; doing it twice changes nothing."""
        staged = self.spark.read.parquet(f"{self.folder(name)}/rows")
        add_to_key_index(staged.where("placed"), self.path)
        write_partitions(staged.select(*SILVER_COLUMNS), self.path)
        feed = read_note(self.spark, f"{self.folder(name)}/feed")
        if feed is not None:
            changes = changed_rows(staged).withColumn("batch", F.lit(feed))
            changes.write.mode("overwrite").parquet(f"{self.path}_changes/{name}")
        dates = read_note(self.spark, f"{self.folder(name)}/dates").split()
        write_note(self.spark, f"{self.folder(name)}/applied", " ".join(dates))
        return dates

    def finish_others(self, name: str) -> bool:
        """Apply complete batches of other streams that stopped before they were applied."""
        unfinished = [o for o in self.others(name) if self.is_complete(o) and self.applied(o) is None]
        for other in unfinished:
            self.apply(other)
        return bool(unfinished)

    def retire(self, name: str) -> None:
        """Keep only the marker of an applied batch, since a later one may have changed its dates."""
        remove_folder(self.spark, f"{self.folder(name)}/rows")

    def retire_others(self, name: str, keep_notes: bool) -> None:
        stream = name.split("/")[0]
        for other in self.others(name):
            if other.split("/")[0] == stream and not keep_notes:
                remove_folder(self.spark, self.folder(other))
            else:
                self.retire(other)
