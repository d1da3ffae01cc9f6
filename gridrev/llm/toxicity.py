"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits used as letters become the letters they stand for, and everything else
becomes a space.  An automaton finds the lexicon's words and word beginnings in one
pass.  Their weights are summed, hits inside harmless phrases left out, and the
sum is set in relation to the number of words, so one odd word in a long
text says little.  Harmless phrases are word pairs around a hit that clean
documents hold at least as often as toxic ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrev.llm.texts import map_texts

# Labelled rows that the lexicon and the scores are fitted on, at most.
TRAINING_ROWS = 8_000
# Terms of the lexicon, at most; each is in so many toxic training documents at least.
LEXICON_TERMS = 3_000
LEAST_SUPPORT = 8
LEAST_WEIGHT = 1.5
BEGINNINGS = range(4, 9)

# Phrases in which a lexicon word is always harmless; more are learned from clean documents.
HARMLESS = ("trash can", "trash bag", "class clown", "clown fish", "pond scum", "worthless check")

# Letters and signs that look like a Latin letter.
LOOKALIKES = {
    "a": "аɑα@4",
    "b": "Ьв8",
    "c": "сϲ",
    "e": "еєε3",
    "h": "һн",
    "i": "іι1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "ո",
    "o": "оοσ0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υս",
    "v": "ν",
    "x": "хχ",
    "y": "уγ",
}


class Folding(dict):
    """Translation table of single characters, filled as they occur."""

    def __init__(self) -> None:
        super().__init__({ord(sign): letter for letter, signs in LOOKALIKES.items() for sign in signs})

    def __missing__(self, code: int) -> str:
        sign = chr(code)
        self[code] = sign if sign.isalpha() else " "
        return self[code]


FOLDING = Folding()


def fold(text: str) -> list[str]:
    """The words of a text after folding."""
    return text.lower().translate(FOLDING).split()


def terms_of(word: str) -> Iterator[str]:
    """What the lexicon may hold of a word: its beginnings, and the whole of it."""
    for length in BEGINNINGS:
        if length < len(word):
            yield f" {word[:length]}"
    yield f" {word} "


def held_out(key: Column) -> Column:
    """Rows that no model learns from: the CRC-32 of the key as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``toxic, text`` of the labelled documents to learn from: a fixed random choice of at most ``TRAINING_ROWS``."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")


def count_terms(training: DataFrame, find: Callable[[list[str]], Iterable[str]]) -> DataFrame:
    """``term, bad, good, weight``: how many toxic and clean training documents hold each term.

    ``find`` gives the terms of a folded text; ``weight`` is the log of how much more frequent a
    term is in toxic documents.
    """

    def count(batches: Iterator) -> Iterator:
        counts: Counter = Counter()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts.update((t, toxic) for t in set(find(fold(text or ""))))
        rows = [(term, toxic, n) for (term, toxic), n in counts.items()]
        names = ["term", "toxic", "n"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([("term", pa.string()), ("toxic", pa.int32()), ("n", pa.int64())]))

    totals = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    counts = training.mapInArrow(count, "term string, toxic int, n bigint").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    weight = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("good") + 0.5) / clean)
    return counts.withColumn("weight", weight)


def learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Terms that are far more frequent in toxic documents, with the log of how much more."""
    counts = count_terms(training, lambda words: (t for w in set(words) for t in terms_of(w)))
    telling = counts.where((F.col("bad") >= LEAST_SUPPORT) & (F.col("weight") >= LEAST_WEIGHT))
    best = telling.orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "term").limit(LEXICON_TERMS)
    return {r["term"]: r["weight"] for r in best.collect()}


def learn_harmless(training: DataFrame, weights: dict[str, float]) -> list[str]:
    """Word pairs with a lexicon hit that are no more frequent in toxic documents than in clean ones."""

    def pairs(words: list[str]) -> Iterator[str]:
        known = {w: any(t in weights for t in terms_of(w)) for w in set(words)}
        return (f"{a} {b}" for a, b in zip(words, words[1:]) if known[a] or known[b])

    clean = count_terms(training, pairs).where((F.col("good") >= LEAST_SUPPORT) & (F.col("weight") <= 0))
    return [r["term"] for r in clean.orderBy(F.desc("good"), "term").limit(LEXICON_TERMS).collect()]


class Lexicon:
    """The automaton over a lexicon and the harmless phrases."""

    def __init__(self, weights: dict[str, float], harmless: Iterable[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in (*HARMLESS, *harmless):
            term = f" {' '.join(fold(phrase))} "
            self.automaton.add_word(term, (len(term), None))
        self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float]:
        """Weight of all hits, and weight for each word; one hit counts for a word, the heaviest."""
        words = fold(text)
        hits: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in harmless))
        return math.log1p(total), math.log1p(1000 * total / (len(words) + 10))


def fit_scores(features: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Coefficients of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
    return beta.tolist()


def lexicon_features(lexicon: Lexicon, texts: list[str]) -> np.ndarray:
    """The features of several texts as rows."""
    return np.array([lexicon.features(t or "") for t in texts]).reshape(-1, 2)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """How likely each whole text would be labelled toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows that ``held_out`` marks
    are not learned from.  Returns ``doc_id, held_out, score, predicted``, one
    row per input row.  NULL and empty texts score as texts without a hit.
    Without any label every score is 0.
    """
    training = training_rows(docs, labels).persist()
    try:
        weights = learn_lexicon(training)
        harmless = learn_harmless(training, weights)

        def measure(batches: Iterator) -> Iterator:
            lexicon = Lexicon(weights, harmless)
            for batch in batches:
                found = lexicon_features(lexicon, batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], ["toxic", "total", "share"]
                )

        # At most TRAINING_ROWS rows of three numbers.
        rows = np.array(training.mapInArrow(measure, "toxic int, total double, share double").collect()).reshape(-1, 3)
    finally:
        training.unpersist()
    beta = fit_scores(rows[:, 1:], rows[:, 0]) if len(rows) else None

    def score(batches: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        lexicon = Lexicon(weights, harmless)
        for texts in batches:
            if beta is None:
                yield {"score": [0.0] * len(texts)}
                continue
            sums = [beta[0] * a + beta[1] * b + beta[2] for a, b in map(lexicon.features, texts)]
            yield {"score": [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums]}

    scored = map_texts(docs, score, {"score": "double"})
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
