"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and one shorter first
piece.  Pieces are placed longest first, each where the squared counts of open
sequences per residual gap become smallest, which keeps gaps of every length at
hand and leaves little room unused; a sequence is opened only when no open one
has room.  The shuffle that deals pieces to tasks needs their lengths, not
their texts, and every task packs its own pieces: only each task's last few
sequences are not full.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrev.llm.byte_bpe import load_byte_bpe
from gridrev.llm.texts import map_texts, read_bytes


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every whole text with an end id, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: one row per piece, numbered
    from 0, with its place among the document's ids and the ids as
    little-endian unsigned 32-bit integers.  NULL and empty texts give one piece
    with the end id alone; repeated rows each give their pieces.
    """
    content = read_bytes(docs.sparkSession, vocabulary)
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        bpe = load_byte_bpe(content)
        for texts in batches:
            yield {"all_ids": [bpe.encode(t) + end for t in texts]}

    encoded = map_texts(docs, encode, {"all_ids": "binary"})
    total = F.expr("octet_length(all_ids) div 4")
    first = (total - 1) % capacity + 1  # length of the first piece
    rows = encoded.withColumn("first", first).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.ceil((total - F.col("first")) / capacity).cast("int")))
    )
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity)
    return rows.select("doc_id", "piece", start.cast("bigint").alias("start"), length.cast("bigint").alias("length"), "all_ids").select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.expr("substring(all_ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"),
    )


class OpenSequences:
    """The sequences of one task that still have room, by the size of their gap."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        having = self.counts[length:]
        # Moving a sequence from gap g to g - length changes the sum of squares by twice this.
        change = np.where(having > 0, self.counts[: self.capacity + 1 - length] - having + 1.0, np.inf)
        if having[0]:
            change[0] = 0.5 - having[0]  # a full sequence is no longer open
        rest = int(change.argmin())
        if change[rest] < np.inf:
            sequence, gap = self.open[rest + length].pop(), rest + length
            self.counts[gap] -= 1
        else:
            sequence, gap = self.sequences, self.capacity
            rest = gap - length
            self.sequences += 1
        if rest:
            self.open[rest].append(sequence)
            self.counts[rest] += 1
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place pieces of up to ``capacity`` tokens into as few sequences as possible.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``; its other columns are
    kept.  Adds ``sequence_id`` (unique, not dense) and ``offset``; the pieces
    of a sequence follow each other without a gap from offset 0.
    """
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = (
        pieces.select(*kept).repartition("doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room, base = OpenSequences(capacity), TaskContext.get().partitionId() << 36
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_pylist()
            placed = np.array([room.place(n) for n in lengths], dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in dealt.dtypes)
    return dealt.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
