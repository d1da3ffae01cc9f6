"""Drawing documents that resemble a target text collection, by importance weights.

Texts are compared by hashed runs of one to three words.  Counting every bucket over
all documents and over the target gives each bucket a gain, the log ratio of its two
shares; a document's weight is the sum of gains over its runs.  Adding Gumbel noise and
taking the highest scores draws documents in proportion to their weights, without
replacement.

Buckets are CRC-32 values.  The distinct runs of a batch are grouped by their number
of bytes, each group is one two-dimensional byte array, and the checksums of all its
rows advance together, one column at a time.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrev.llm.saved import saved
from gridrev.llm.texts import bound_batches

# What the low byte of a CRC-32 register turns into when it is shifted out.
CRC_STEP = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], dtype=np.uint32)

LONGEST_RUN = 3
# Bytes of a group's array that are worked on at a time.
CHUNK_BYTES = 1 << 22

# Letters A-Z become small; ASCII characters other than letters and digits separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def checksums(buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the given stretches of ``buffer``."""
    found = np.empty(len(starts), dtype=np.uint32)
    order = np.argsort(lengths, kind="stable")
    bounds = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for low, high in zip(bounds, bounds[1:]):
        length = int(lengths[order[low]])
        step = max(1, CHUNK_BYTES // length)
        for at in range(low, high, step):
            rows = order[at : min(at + step, high)]
            # One row per column of the matrix, so that each step reads memory in order.
            matrix = buffer[starts[rows] + np.arange(length)[:, None]]
            crc = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
            for column in matrix:
                crc = CRC_STEP[(crc ^ column) & 0xFF] ^ (crc >> 8)
            found[rows] = ~crc
    return found


def run_buckets(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all word runs of the texts, the number of runs of each text, and of words."""
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
    words = [text.encode().translate(WORD_BYTES).split() for text in texts]
    n_words = np.array([len(w) for w in words], dtype=np.int64)
    every = [word for found in words for word in found]
    buffer = np.frombuffer(b" ".join(every), dtype=np.uint8)
    ids = np.fromiter(map(numbers.__getitem__, every), dtype=np.int64, count=len(every))
    sizes = np.fromiter(map(len, every), dtype=np.int64, count=len(every))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    document = np.repeat(np.arange(len(texts)), n_words)
    found, owners = [], []
    run = ids  # the number of each run among the distinct runs of its number of words
    for n in range(1, LONGEST_RUN + 1):
        last = np.arange(n - 1, len(every))
        inside = document[last] == document[last - n + 1]
        if n > 1:
            run = run[: len(last)] * len(numbers) + ids[last]
        _, first, run = np.unique(run, return_index=True, return_inverse=True)
        crc = checksums(buffer, starts[first], ends[first + n - 1] - starts[first])
        found.append((crc % buckets).astype(np.int64)[run][inside])
        owners.append(document[last][inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    n_runs = sum(np.maximum(n_words - n, 0) for n in range(LONGEST_RUN))
    return np.concatenate(found)[order], n_runs, n_words


def hashed_runs(texts: DataFrame, buckets: int, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``runs`` (the buckets of its word runs, 4 bytes each) and ``n_words``."""
    bound_batches(texts.sparkSession)
    kept = [c for c in texts.columns if c != text]
    source = texts.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n_runs, n_words = run_buckets(batch.column(len(kept)).to_pylist(), buckets)
            parts = np.split(found.astype("<u4"), np.cumsum(n_runs)[:-1]) if len(n_runs) else []
            runs = pa.array([p.tobytes() for p in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], runs, pa.array(n_words)], [*kept, "runs", "n_words"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in source.dtypes if name != text)
    return source.mapInArrow(run, f"{schema + ', ' if kept else ''}runs binary, n_words bigint")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all rows fall in each bucket; a fixed number of counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_buffer(), dtype="<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = hashed.select("runs").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    s, t, buckets = corpus.astype(np.float64), target.astype(np.float64), len(corpus)
    ratio = ((t + 1) * (s.sum() + buckets)) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def sum_gains(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``runs`` by ``n_features``, their number, and ``weight``, the sum of their gains."""
    kept = [c for c in hashed.columns if c != "runs"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(r.as_buffer(), dtype="<u4") for r in batch.column(len(kept))]
            sums = [[len(r) for r in runs], [int(gains[r].sum()) for r in runs]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], *(pa.array(s, pa.int64()) for s in sums)], [*kept, "n_features", "weight"]
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in hashed.dtypes if name != "runs")
    return hashed.select(*kept, "runs").mapInArrow(add, f"{schema}, n_features bigint, weight bigint")


def gumbel_noise(key: str, seed: int) -> Column:
    """A thousand times a standard Gumbel value, rounded down, that depends on the key and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, shortest: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``shortest`` words, those like ``target`` likelier.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns one row per input
    row: ``doc_id``; ``n_features``, its number of word runs; ``weight``; ``score``, the
    weight with noise; and ``rank``, from 1 for the highest score, NULL where not drawn.
    Equal scores rank by smaller ``doc_id``, a NULL one first.  NULL and empty texts have no
    runs and weight 0.  Repeated rows are drawn each on their own.
    """
    hashed = saved(hashed_runs(docs.select("doc_id", "text"), buckets), "hashed_runs")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_runs(target.select("text"), buckets), buckets))
    scored = sum_gains(hashed, gains).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    return ranked(scored, F.col("n_words") >= shortest, percent).drop("n_words")


def ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank`` to the highest ``percent`` of the eligible rows.

    Rows are sorted into ranges and saved with their place in their range; the sizes
    of the ranges before it, one number for each, make that a rank over all rows.
    """
    # Saved, since sorting reads its input twice, the first time for the limits of the ranges.
    scored = saved(scored.withColumn("eligible", F.coalesce(eligible, F.lit(False))), "scored")
    placed = scored.orderBy(F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    placed = saved(placed.withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("n_eligible"))
    before, start = 0, {}
    rows = sorted(sizes.collect())
    for row in rows:
        start[row["part"]] = before
        before += row["n"]
    drawn = percent * sum(row["n_eligible"] for row in rows) // 100
    starts = placed.sparkSession.createDataFrame(list(start.items()), "part bigint, start bigint")
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    found = placed.withColumn("part", part).join(F.broadcast(starts), "part", "left")
    return found.withColumn("rank", F.when(rank <= drawn, rank)).drop("part", "start", "place", "eligible")
