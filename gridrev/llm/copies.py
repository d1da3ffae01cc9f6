"""Exact duplicates by radix partitioning on successive bytes.

Texts are split into groups by their length and first bytes, then by their next
bytes, and so on.  A text alone in its group has no copy and drops out; a group
whose texts have ended holds equal texts, whatever their number.  Each pass
counts groups, so many copies of a text shrink to one row per task before they
move, and splits only groups that still hold several texts.  Later passes
read more bytes at a time: almost only copies get that far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrev.llm.saved import cut, saved

FIRST_BYTES = 64
# Bytes that the later passes read: the first one, the growth, and the most that one row may hold.
NEXT_BYTES, GROWTH, MOST_BYTES = 4096, 16, 1 << 20


def split_by_start(docs: DataFrame) -> DataFrame:
    """Every document with its group by length and first bytes, saved.

    Columns: ``kept_columns`` (the document's own), ``row`` (a row number),
    ``doc_id, n_bytes, text_sha256``, ``part`` (the group, NULL for a text alone in
    it) and ``bytes`` (the text, where there is a group).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("kept_columns"), "doc_id", F.encode(text, "UTF-8").alias("bytes"))
    rows = rows.withColumns({"n_bytes": F.octet_length("bytes"), "start": F.substring("bytes", 1, FIRST_BYTES)})
    shared = rows.groupBy("n_bytes", "start").agg(F.count("n_bytes").alias("n")).where("n > 1")
    shared = cut(shared.select("n_bytes", "start", F.monotonically_increasing_id().alias("part")))
    placed = rows.join(shared, ["n_bytes", "start"], "left").select(
        "kept_columns",
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_bytes",
        F.sha2("bytes", 256).alias("text_sha256"),
        "part",
        F.when(F.col("part").isNotNull(), F.col("bytes")).alias("bytes"),
    )
    return saved(placed, "copies")


def find_copies(docs: DataFrame) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays.

    Returns ``kept_columns`` (a struct of the document's own columns), ``doc_id,
    keep_id, group_size, kept, text_sha256``, one row per input row.  Of equal
    texts the row with the largest ``doc_id`` stays; of repeated rows with that
    ``doc_id`` one stays.  NULL texts equal empty ones; a NULL ``doc_id`` is the
    smallest.
    """
    placed = split_by_start(docs)
    columns = ["kept_columns", "doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    alone = placed.where("part is null").select(
        "kept_columns", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    texts = placed.where("part is not null")
    active = texts.select("row", "doc_id", "part", "n_bytes")
    done = []
    read, width = FIRST_BYTES, NEXT_BYTES
    while True:
        # The next bytes split every group; its parts are numbered anew.
        digits = texts.select("row", F.substring("bytes", read + 1, width).alias("digit"))
        split = active.join(digits, "row")
        last = F.struct("doc_id", "row")
        parts = split.groupBy("part", "digit").agg(F.count("row").alias("group_size"), F.max(last).alias("last"))
        parts = cut(parts.withColumn("next", F.monotonically_increasing_id()))
        placed_again = cut(
            split.join(parts, ["part", "digit"]).select("row", "doc_id", F.col("next").alias("part"), "n_bytes", "group_size", "last")
        )
        read += width
        width = min(width * GROWTH, MOST_BYTES)
        ended = (F.col("group_size") == 1) | (F.col("n_bytes") <= read)
        done.append(placed_again.where(ended))
        active = placed_again.where(~ended).select("row", "doc_id", "part", "n_bytes")
        if active.isEmpty():
            break
    grouped = done[0]
    for more in done[1:]:
        grouped = grouped.unionByName(more)
    equal = texts.drop("part", "doc_id", "n_bytes", "bytes").join(grouped, "row").select(
        "kept_columns",
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("last.row") == F.col("row")).alias("kept"),
        "text_sha256",
    )
    return alone.unionByName(equal.select(*columns))
