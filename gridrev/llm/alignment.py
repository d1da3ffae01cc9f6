"""Which tokens of two tokenizers cover the same text, and how often each pair does so in a corpus.

One tokenizer is a byte-level BPE vocabulary, the other a SentencePiece model.
Both read a text with a space in front.  The ends that their tokens share are found by
divide and conquer: the shared end nearest to the middle of a text, looked up by
bisection, splits it in two halves, which are split likewise; tokens between two
neighbouring shared ends form a group.  All intervals of a batch of texts are split at
the same time, so each step is one operation on whole arrays.

How many documents hold a pair of ids is then counted over the whole corpus.  The
few pairs that hold much of all links are joined by broadcast, since no more than a
fixed number can be that frequent; the others are joined by shuffle, where none of
them is large.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridrev.llm.byte_bpe import load_byte_bpe
from gridrev.llm.saved import saved
from gridrev.llm.texts import map_texts, read_bytes

# A pair of ids as one number: the first id in the upper bits, the second in the lower ones.
SECOND_ID_BITS = 24
# A pair with more than one in so many of all links is frequent; there can be no more such pairs than this.
FREQUENT_PAIRS = 100_000


def nearest_shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval, the place in ``a_ends[low:high]`` of the shared end nearest to its middle, or -1."""
    found = np.full(len(low), -1)
    middle, waiting, away = (low + high) // 2, np.flatnonzero(low < high), 0
    while len(waiting):
        for side in (-away, away):
            at = middle[waiting] + side
            inside = (low[waiting] <= at) & (at < high[waiting])
            at, here = at[inside], waiting[inside]
            shared = b_ends[np.searchsorted(b_ends, a_ends[at])] == a_ends[at]
            found[here[shared]] = at[shared]
        away += 1
        waiting = waiting[(found[waiting] < 0) & (high[waiting] - low[waiting] > 2 * away - 1)]
    return found


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each end in ``a_ends`` is also in ``b_ends``, for texts with the tokens ``low`` to ``high``.

    Both lists of ends rise over all texts, and every text finishes at a shared end.
    """
    shared = np.zeros(len(a_ends), dtype=bool)
    shared[high[high > low] - 1] = True
    high = high - 1  # only ends before the last can split a text
    while len(low):
        cut = nearest_shared_ends(a_ends, b_ends, low, high)
        split = cut >= 0  # the others are groups
        cut, low, high = cut[split], low[split], high[split]
        shared[cut] = True
        low, high = np.stack([low, cut + 1], axis=1).ravel(), np.stack([cut, high], axis=1).ravel()
    return shared


class Aligner:
    """Aligns the tokens of two tokenizers."""

    def __init__(self, vocabulary: bytes, model: bytes) -> None:
        self.a, self.b = load_byte_bpe(vocabulary).encoding, SentencePieceProcessor(model_proto=model)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        self.a_sizes = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        # How each id is written: followed by another of its group, or by the end of its group's ids.
        self.a_shown = np.array([f"{i}{mark}" for mark in ",|" for i in range(self.a.n_vocab)], dtype=object)
        self.b_shown = np.array([f"{i}{mark}" for mark in ",;" for i in range(len(pieces))], dtype=object)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if the text is empty or their tokens don't spell it."""
        if not text:
            return [], []
        a, b, spelled = self.a.encode_ordinary(" " + text), self.b.encode(text), (" " + text).encode()
        if self.a.decode_bytes(a) != spelled or b"".join(map(self.b_bytes.__getitem__, b)) != spelled:
            return [], []
        return a, b

    def align(self, texts: list[str]) -> dict[str, object]:
        """Output columns of a batch of texts."""
        encoded = [self.encode(text) for text in texts]
        n_a, n_b = (np.array([len(ids[side]) for ids in encoded], dtype=np.int64) for side in (0, 1))
        a, b = (np.array([i for ids in encoded for i in ids[side]], dtype=np.int64) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_to = np.cumsum(n_a)
        last_a = shared_ends(a_ends, b_ends, a_to - n_a, a_to)
        last_b = np.zeros(len(b), dtype=bool)
        group_a, group_b = np.flatnonzero(last_a), np.searchsorted(b_ends, a_ends[last_a])
        last_b[group_b] = True
        owner_a = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(owner_a[group_a], minlength=len(texts))

        # Ids as text: those of the first tokenizer before those of the second in each group.
        shown = np.empty(len(a) + len(b), dtype=object)
        before_a = np.concatenate([[0], group_b + 1])[np.cumsum(last_a) - last_a]
        before_b = (group_a + 1)[np.cumsum(last_b) - last_b]
        shown[np.arange(len(a)) + before_a] = self.a_shown[a + last_a * self.a.n_vocab]
        shown[np.arange(len(b)) + before_b] = self.b_shown[b + last_b * len(self.b_bytes)]
        ends = np.cumsum(n_a + n_b)
        groups = ["".join(shown[at:to].tolist())[:-1] for at, to in zip(ends - n_a - n_b, ends)]

        # Between two neighbouring ends lies the overlap of exactly one token of each.
        overlaps = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        overlaps = overlaps[np.diff(overlaps, prepend=0) > 0]
        at_a = np.searchsorted(a_ends, overlaps)
        pairs = a[at_a] << SECOND_ID_BITS | b[np.searchsorted(b_ends, overlaps)]
        distinct, number = np.unique(pairs, return_inverse=True)
        keys, times = np.unique(owner_a[at_a] * max(len(distinct), 1) + number, return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * max(len(distinct), 1)).astype(np.int32)
        return {
            "groups": groups,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "pairs": pa.ListArray.from_arrays(bounds, distinct[keys % max(len(distinct), 1)]),
            "times": pa.ListArray.from_arrays(bounds, times),
        }


@functools.lru_cache(maxsize=2)
def load_aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """The two tokenizers, prepared once per Python process."""
    return Aligner(vocabulary, model)


ALIGNED = {
    "groups": "string",
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "pairs": "array<bigint>",
    "times": "array<bigint>",
}


def align_tokens(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same text, for every whole text.

    ``vocabulary`` is a byte-level BPE file, ``model`` a SentencePiece file.  Returns
    one row per input row: ``doc_id``; ``groups``, such as ``5,8|7;2|4,9`` for ids of the
    first and second tokenizer; the numbers of tokens and groups; ``pairs``, the
    distinct pairs of ids whose texts overlap, as numbers, and ``times``, how often each
    does.  Texts that are NULL or empty, or that a tokenizer does not spell exactly,
    have no tokens.  Special tokens in texts are plain text.
    """
    contents = read_bytes(docs.sparkSession, vocabulary), read_bytes(docs.sparkSession, model)

    def align(batches: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        yield from map(load_aligner(*contents).align, batches)

    return map_texts(docs, align, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how common their links are in the whole corpus.

    ``aligned`` has the columns ``pairs`` and ``times`` of ``align_tokens``, which are
    replaced by ``n_links``; ``n_best``, the links whose pair is in as many documents as
    any pair of its first id; and ``count_sum``, over all links, the number of documents
    with the link's pair.  Rows that repeat count as documents of their own.
    """
    # Saved, so that texts are encoded once and row numbers stay the same.
    rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counted = links.groupBy("pair").agg(F.count("*").alias("documents"))
    counted = saved(counted.withColumn("first_id", F.shiftright("pair", SECOND_ID_BITS)), "pair_counts")
    most = counted.groupBy("first_id").agg(F.max("documents").alias("most"))
    known = counted.join(most, "first_id").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    total = counted.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    frequent = F.col("documents") * FREQUENT_PAIRS > F.lit(total)

    def per_row(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )

    looked_up = links.join(F.broadcast(known.where(frequent)), "pair", "left")
    rest = looked_up.where("documents is null").select("row", "pair", "times").join(known.where(~frequent), "pair")
    sums = per_row(looked_up.where("documents is not null")).unionByName(per_row(rest))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    n_links = F.aggregate("times", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return (
        rows.withColumn("n_links", n_links)
        .drop("pairs", "times")
        .join(sums, "row", "left")
        .drop("row")
        .fillna(0, ["n_best", "count_sum"])
    )
