"""Packing documents into training sequences without padding, by minimum bin slack.

Each sequence is one window to fill.  It takes the longest waiting piece; a
subset-sum over the lengths of the other pieces, kept as the bits of one number,
then shows which totals can be reached, and reading it backwards gives how many
pieces of each length come closest to the room left.  What stays open after that is
filled with the front part of another piece, so documents are cut only where no set
of whole ones fits.  The last tokens of a task go to sequences whose lengths are
powers of two, which need no padding either.

A task packs the documents it encodes, so nothing is shuffled, and it holds only a
bounded number of tokens at a time beside those of one batch.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridrev.llm.texts import bound_batches, keyed_texts, read_bytes
from gridrev.llm.word_bpe import load_word_bpe

# Sequences' worth of tokens that a task keeps waiting, so that good sets can be found.
WAITING_SEQUENCES = 256


def closest_set(lengths: list[int], available: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length add up closest to ``room`` without exceeding it.

    ``lengths`` are the rising distinct lengths and ``available`` their counts.  Bit n
    of ``reached`` says whether pieces can add up to n.
    """
    reached, full, steps = 1, (1 << room + 1) - 1, []
    for at in range(bisect_left(lengths, room + 1) - 1, -1, -1):
        length = lengths[at]
        left, take = min(available[length], room // length), 1
        while left:  # any count up to ``left`` is a sum of these
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << take * length & full
            left -= take
            take *= 2
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= take * length
    return used


class Waiting:
    """Pieces that wait for a place, by length.  A piece is ``(document, start, length)``."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.pieces: dict[int, list[tuple]] = {}
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, document: object, start: int, length: int) -> None:
        """Let a piece wait."""
        if length not in self.pieces:
            self.pieces[length], self.counts[length] = [], 0
            insort(self.lengths, length)
        self.pieces[length].append((document, start, length))
        self.counts[length] += 1
        self.tokens += length

    def take(self, length: int) -> tuple:
        """A waiting piece of this length."""
        piece = self.pieces[length].pop()
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.pieces[length], self.counts[length], self.lengths[bisect_left(self.lengths, length)]
        self.tokens -= length
        return piece

    def take_front(self, length: int) -> tuple:
        """The front part of the longest waiting piece; the rest of it waits on."""
        document, start, whole = self.take(self.lengths[-1])
        if whole > length:
            self.add(document, start + length, whole - length)
        return document, start, min(whole, length)

    def next_sequence(self) -> list[tuple]:
        """Pieces that fill a sequence, or a power of two once fewer tokens wait."""
        size = self.capacity if self.tokens >= self.capacity else 1 << self.tokens.bit_length() - 1
        found = [self.take_front(size)]
        room = size - found[0][2]
        if room:
            for length, times in closest_set(self.lengths, self.counts, room).items():
                found += [self.take(length) for _ in range(times)]
                room -= times * length
        if room:
            found.append(self.take_front(room))
        return found


def fill_sequences(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Token ids of every whole text with an end id, placed in sequences without padding.

    ``vocabulary`` is a BPE file with word ends; ``capacity`` must be a power of two.
    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id,
    offset``, with the piece's place among the document's ids, its ids as little-endian
    unsigned 32-bit integers, the document's number of ids, and its place in a sequence.
    A sequence holds ``capacity`` tokens or a smaller power of two, without gaps.  NULL
    and empty texts give one piece with the end id alone; repeated rows each give their
    pieces.  Sequence ids are unique, not dense.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")
    bound_batches(docs.sparkSession)
    content, end = read_bytes(docs.sparkSession, vocabulary), struct.pack("<I", end_id)
    source = keyed_texts(docs)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, waiting, sequence = load_word_bpe(content), Waiting(capacity), TaskContext.get().partitionId() << 36
        kind = None

        def filled(at_most: int) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            while waiting.tokens > at_most:
                offset = 0
                for (key, ids), start, length in waiting.next_sequence():
                    rows.append((key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset))
                    offset += length
                sequence += 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], COLUMNS)

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = bpe.encode(text) + end
                waiting.add((key, ids), 0, len(ids) // 4)
            yield filled(WAITING_SEQUENCES * capacity)
        if kind is not None:
            yield filled(0)

    kinds = [source.schema["doc_id"].dataType.simpleString(), "bigint", "bigint", "binary", "bigint", "bigint", "bigint"]
    return source.mapInArrow(place, ", ".join(f"`{name}` {kind}" for name, kind in zip(COLUMNS, kinds)))


COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
