"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints at most four bits apart have a value in the middle that is at
most two bits from either.  So each fingerprint emits every variant with up to
two bits flipped, and fingerprints that meet on a variant are near: a link from
each to the next one on the variant connects them all without forming pairs.

A whole ball has 2,081 variants, and most fingerprints have no neighbour.  They
drop out first in the same way on parts of the fingerprint: of three blocks of
bits, leaving out the one where two near fingerprints differ most leaves at most
two differing bits, so they meet there with one flip each, on 44 or so variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrev.llm.components import components
from gridrev.llm.saved import cut
from gridrev.llm.texts import map_texts

BITS = 64
SEED = 42
BLOCKS = [range(0, 21), range(21, 42), range(42, 64)]
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half of their hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    groups = [words[i:] for i in range(shingle)] if len(words) > shingle else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*groups))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every whole text as a signed 64-bit integer.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words, NULL
    included, has fingerprint zero.
    """

    def read(batches: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        for texts in batches:
            yield {"bits": [fingerprint(t, shingle) for t in texts]}

    return map_texts(docs, read, {"bits": "bigint"})


def signed(value: int) -> int:
    """An unsigned 64-bit integer as the signed one with the same bits."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of ``bits``."""
    return [signed(sum(1 << b for b in some)) for n in range(most + 1) for some in combinations(bits, n)]


def with_company(distinct: DataFrame, radius: int) -> DataFrame:
    """The fingerprints that may have another within ``radius`` (4 at most), and all that do."""
    differing = radius - -(-radius // len(BLOCKS))  # at most, without the block that differs most
    views = []
    for left_out, block in enumerate(BLOCKS):
        rest = [b for b in range(BITS) if b not in block]
        mask = signed(sum(1 << b for b in rest))
        variants = F.explode(F.lit(flips(rest, (differing + 1) // 2)))
        part = distinct.select("bits", F.lit(left_out).cast("tinyint").alias("view"), variants.alias("flip"))
        views.append(part.select("bits", "view", F.col("bits").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("variant")))
    met = Window.partitionBy("view", "variant").orderBy("bits")
    rows = views[0].unionByName(views[1]).unionByName(views[2])
    rows = rows.select("bits", F.lag("bits").over(met).alias("before"), F.lead("bits").over(met).alias("after"))
    return rows.where("before is not null or after is not null").select("bits").distinct()


def near_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` differing bits of each other."""
    variants = with_company(distinct, radius).select("bits", F.explode(F.lit(flips(list(range(BITS)), radius // 2))).alias("flip"))
    variants = variants.select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("variant"))
    before = F.lag("bits").over(Window.partitionBy("variant").orderBy("bits"))
    met = variants.select(F.col("bits").alias("a"), before.alias("b")).where("b is not null").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id, bits, component_id``, one row per input row: the
    fingerprint and the smallest ``doc_id`` that can be reached over links
    between fingerprints with at most ``radius`` (even, up to 4) differing bits.
    Copies share a fingerprint and so a group; texts without words form one
    group.  A NULL ``doc_id`` is never the smallest unless the group has no other.
    """
    if radius not in (2, 4):
        raise ValueError("the radius must be 2 or 4")
    rows = cut(fingerprints(docs, shingle))
    lowest = cut(rows.groupBy("bits").agg(F.min("doc_id").alias("lowest")))
    groups = components(near_links(lowest.select("bits"), radius))
    named = lowest.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    named = named.withColumn("component", F.coalesce("component", "bits"))
    ids = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    by_bits = cut(named.join(ids, "component").select("bits", "component_id"))
    return rows.join(by_bits, "bits").select("doc_id", "bits", "component_id")
