"""Secrets in documents: patterns, and a character network for what they miss.

Patterns find assignments to password-like names, access keys and long
hexadecimal strings; these findings always stand.  Every other long string
with letters and digits is a candidate that the network judges with the text
around it.  The network learns from examples in known formats and from all of
the documents' own labelled strings: pattern findings as secrets, and
candidates of a known harmless form as none.  What is neither is left for the
network to judge.  Half of the examples come without their surroundings, so that
a secret is known by its characters too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrev.llm.char_network import CharNetwork, encode
from gridrev.llm.secret_examples import is_plain, labelled_examples
from gridrev.llm.texts import keyed_texts, map_texts
from gridrev.session import job_folder
from gridrev.sources.tables import remove_folder

ASSIGN = re.compile(
    r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
    r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 16
OTHER = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)
# Kinds in the order in which findings at the same place are listed.
KINDS = ["assign", "access", "hex", "other"]

# The network sees windows of this many characters, over a candidate and the text on both sides.
WIDTH, STEP, AROUND = 72, 36, 24
BATCH_WINDOWS = 1_024

FINDING = ["seen", "start", "end", "secret"]
# Labelled findings that one copy of the network learns from, about, and the known examples beside them.
SHARE_FINDINGS = 4_000
KNOWN_EXAMPLES = 3_000
# Rounds of learning from all findings, how often a copy sees its share in each, and how fast it learns.
ROUNDS, ROUND_EPOCHS, ROUND_RATE = 4, 3, 0.005
# The recall that the threshold must reach.
LEAST_RECALL = 0.98

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Findings of the patterns: kind, start and end in characters, by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, known: list[Span]) -> list[Span]:
    """Other long strings with letters and digits; of one that overlaps known findings, the parts beside them."""
    spans = []
    for m in OTHER.finditer(text):
        at = m.start()
        for start, end in [*((a, b) for _, a, b in known if a < m.end() and m.start() < b), (m.end(), m.end())]:
            part = text[at:start]
            if len(part) >= SHORTEST and any(c.isdigit() for c in part) and any(c.isalpha() for c in part):
                spans.append(("other", at, start))
            at = max(at, end)
    return spans


def windows(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """The text of each window over a candidate, and the candidate's place there.

    Windows overlap by half, so that a key inside a long candidate is seen whole.
    """
    first, stop = max(0, start - AROUND), min(len(text), end + AROUND)
    last = max(first, stop - WIDTH)
    return [(text[at : at + WIDTH], max(0, start - at), min(end - at, WIDTH)) for at in [*range(first, last, STEP), last]]


@dataclass
class SecretModel:
    """A fitted network with the probability from which a candidate is a secret."""

    network: CharNetwork
    threshold: float

    def choose(self, text: str, spans: list[Span]) -> list[Span]:
        """The candidates that are secrets, each by its highest-scored window."""
        if not spans:
            return []
        seen = [(i, *w) for i, (_, start, end) in enumerate(spans) for w in windows(text, start, end)]
        chosen = set()
        for at in range(0, len(seen), BATCH_WINDOWS):
            some = seen[at : at + BATCH_WINDOWS]
            p = self.network.probability(encode([w[1] for w in some], [w[2:] for w in some], WIDTH))
            chosen |= {w[0] for w, x in zip(some, p) if x >= self.threshold}
        return [s for i, s in enumerate(spans) if i in chosen]

    def spans(self, text: str) -> list[Span]:
        """All findings in a text, by start and kind."""
        known = pattern_spans(text)
        more = self.choose(text, candidates(text, known))
        return sorted(known + more, key=lambda s: (s[1], KINDS.index(s[0])))


def labelled_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, end, secret`` of the strings in a text that are surely secrets or surely harmless.

    Of an assignment only the value counts, and only if it looks like a key.
    """
    known = pattern_spans(text)
    found = []
    for kind, start, end in known:
        start = ASSIGN.match(text, start).start(1) if kind == "assign" else start
        if candidates(text[start:end], []) and not is_plain(text[start:end]):
            found.append((start, end, 1))
    return found + [(start, end, 0) for _, start, end in candidates(text, known) if is_plain(text[start:end])]


def labelled_windows(text: str, start: int, end: int, secret: int) -> list[tuple[str, int, int, int]]:
    """``seen, start, end, secret`` of a labelled string; harmless parts of a secret are left out."""
    return [(*w, secret) for w in windows(text, start, end) if not secret or not is_plain(w[0][w[1] : w[2]])]


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``seen, start, end, secret`` for the windows of all documents' labelled strings."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                for labelled in labelled_spans(text):
                    rows += labelled_windows(text, *labelled)
            columns = list(zip(*rows)) if rows else [[]] * 4
            types = [pa.string(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], FINDING)

    return keyed_texts(docs).mapInArrow(read, "seen string, start int, end int, secret int")


def encoded(rows: Sequence[tuple]) -> np.ndarray:
    """Windows, given as ``seen, start, end`` and more, as the network reads them."""
    return encode([r[0] for r in rows], [r[1:3] for r in rows], WIDTH)


def train(network: CharNetwork, rows: Sequence[tuple], **how: float) -> None:
    """Fit the network to labelled windows, each with and without its surroundings."""
    whole, y = encoded(rows), np.array([r[3] for r in rows], dtype=np.float32)
    network.fit(np.concatenate([whole, whole * whole[:, :, -1:]]), np.concatenate([y, y]), **how)


def raw_scores(network: CharNetwork, rows: Sequence[tuple]) -> np.ndarray:
    """Raw outputs for windows in whole hundredths, rounded down."""
    parts = [network.raw(encoded(rows[at : at + BATCH_WINDOWS])) for at in range(0, len(rows), BATCH_WINDOWS)]
    return np.floor(np.concatenate(parts) * 100).astype(np.int64)


def trained_on_shares(network: CharNetwork, findings: DataFrame, shares: int, known: list[tuple]) -> CharNetwork:
    """The mean of copies of the network, each trained further on one share of the findings and the known examples."""

    def learn(share: pd.DataFrame) -> pd.DataFrame:
        own = network.with_weights(network.weights())
        rows = share.sort_values(["number", *FINDING])[FINDING].itertuples(index=False, name=None)
        train(own, [*rows, *known], epochs=ROUND_EPOCHS, rate=ROUND_RATE)
        return pd.DataFrame({"place": range(len(own.weights())), "weight": own.weights().astype(float)})

    copies = findings.repartition(shares, "share").groupBy("share").applyInPandas(learn, "place int, weight double")
    means = dict(copies.groupBy("place").agg(F.avg("weight")).collect())
    return network.with_weights(np.array([means[i] for i in range(len(means))])) if means else network


def held_back_scores(network: CharNetwork, findings: DataFrame) -> list[tuple[int, int, int]]:
    """``secret, score, times``: how often the network gives each raw score to findings of either kind."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = list(batch[FINDING].itertuples(index=False, name=None))
                yield pd.DataFrame({"secret": batch["secret"], "score": raw_scores(network, rows)})

    scored = findings.mapInPandas(score, "secret int, score bigint")
    return [tuple(r) for r in scored.groupBy("secret", "score").count().collect()]


def fit_model(findings: DataFrame) -> SecretModel:
    """Train, calibrate and set the threshold on known examples and all findings.

    The network first learns the known examples.  Then, in a few rounds, copies of it
    learn on from shares of about ``SHARE_FINDINGS`` findings, each in a task of its own,
    and their mean goes into the next round.  Every share is joined by all known examples,
    so that these weigh the same however many findings there are.

    A quarter is held back.  On it the outputs are calibrated, and the threshold
    is set just above its best-scored harmless string, at one half at least, but never so
    high that less than ``LEAST_RECALL`` of its secrets are found.
    Equal findings count once, so that copies do not outweigh others.
    """
    known = [w for example in labelled_examples(KNOWN_EXAMPLES) for w in labelled_windows(*example)]
    known, held = [w for i, w in enumerate(known) if i % 4], known[::4]
    network = CharNetwork()
    train(network, known)

    spark = findings.sparkSession
    path = job_folder(spark, "secret_findings")
    try:
        findings.distinct().withColumn("number", F.xxhash64(*FINDING)).write.parquet(path)
        stored = spark.read.parquet(path)
        shares = max(1, round(stored.count() / SHARE_FINDINGS))
        place = F.pmod("number", F.lit(4 * shares))
        rows = stored.withColumn("share", F.pmod(place, F.lit(shares))).withColumn("held", place < shares)
        for _ in range(ROUNDS):
            network = trained_on_shares(network, rows.where("not held"), shares, known)
        scores = held_back_scores(network, rows.where("held"))
    finally:
        remove_folder(spark, path)  # no copies of secrets are left behind
    scores += [(w[3], s, shares) for w, s in zip(held, raw_scores(network, held))]
    y, raw, times = np.array(sorted(scores, key=lambda s: s[1]), dtype=np.float64).T
    raw /= 100
    network.calibrate(raw, y, times)
    p = network.calibrated(raw)
    found = np.cumsum(times[y == 1])
    for_recall = p[y == 1][np.searchsorted(found, int((1 - LEAST_RECALL) * found[-1]), side="right")]
    return SecretModel(network, float(min(for_recall, max(0.5, p[y == 0].max() + 0.01))))


def find_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """All findings in every whole text.

    Returns ``doc_id`` and ``spans``, an array of ``kind, start, end`` (characters,
    end exclusive) by start and kind, one row per input row; empty for NULL and
    empty texts.  Without ``model`` one is fitted on the documents' own findings.
    """
    model = model or fit_model(labelled_findings(docs))

    def find(batches: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        for texts in batches:
            yield {"spans": [[dict(zip(("kind", "start", "end"), s)) for s in model.spans(t)] for t in texts]}

    return map_texts(docs, find, {"spans": "array<struct<kind:string,start:int,end:int>>"})


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with every finding replaced by a mark; overlapping findings share one."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """The documents with all their columns and rows, and no secrets in ``text``; NULL texts stay NULL."""
    model = model or fit_model(labelled_findings(docs))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, model.spans(t)), na_action="ignore")

    return docs.withColumn("text", clean("text"))
