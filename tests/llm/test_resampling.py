"""Importance resampling against a plain computation, and its draw against the target's likeness."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from gridrev.llm.resampling import checksums, resample
from tests.llm.odd_texts import ODD, random_texts


def features(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)


def expected(docs, target, percent, shortest):
    found = {i: features(text) for i, text in docs}
    s, t = Counter(), Counter()
    for runs, _ in found.values():
        s.update(runs)
    for text in target:
        t.update(features(text)[0])
    S, T = sum(s.values()), sum(t.values())
    rows = {}
    for i, (runs, n_words) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in runs)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((i for i in found if found[i][1] >= shortest), key=lambda i: (-rows[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(order[: percent * len(order) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_checksums_equal_zlib():
    pick = random.Random(7)
    buffer = bytes(pick.choices(range(256), k=500))
    spans = [(a := pick.randint(0, 480), pick.randint(a + 1, 500)) for _ in range(400)]
    starts, ends = np.array(spans).T
    assert checksums(np.frombuffer(buffer, np.uint8), starts, ends - starts).tolist() == [zlib.crc32(buffer[a:b]) for a, b in spans]


def test_weights_scores_and_ranks(spark):
    texts = [*ODD, *random_texts(400), None, "the tokenization " * 4000, "Same text 12 " * 9, "Same text 12 " * 9]
    target = ["the tokenization of texts", None, "", *random_texts(40, seed=8)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, runs string, part int")
    wanted = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string")
    found = resample(docs.repartition(5), wanted, percent=30, shortest=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert rows == expected(list(enumerate(texts)), target, 30, 20)


def test_draws_what_resembles_the_target(spark):
    pick = random.Random(9)
    kinds = ["sun moon river stone green quiet".split(), "profit market share price bond rate".split()]
    texts = [(i, " ".join(pick.choices(kinds[i % 10 == 0], k=50))) for i in range(1000)]
    target = spark.createDataFrame([(" ".join(pick.choices(kinds[1], k=50)),) for _ in range(20)], "text string")
    drawn = resample(spark.createDataFrame(texts, "doc_id bigint, text string"), target, percent=5).where("rank is not null")
    assert [r.doc_id % 10 for r in drawn.collect()] == [0] * 50


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20)] * 2 + [(1, "a b " * 20)] * 3, "doc_id bigint, text string")
    found = resample(docs, docs, percent=50)
    assert sorted(r.rank for r in found.where("rank is not null").collect()) == [1, 2]
    assert found.count() == 5
    none = docs.limit(0)
    assert resample(none, docs).count() == 0
    assert {r.n_features for r in resample(docs, none).collect()} == {117}
