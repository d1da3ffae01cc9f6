"""Byte-level BPE: token counts and token ids of whole texts.

A vocabulary file of the ``tokenizers`` library gives the strings and their
merge order.  Counting does not merge most text: vocabulary strings are proved
once to encode alone as one token, so a pre-token among them counts one and only
the others are merged.  Texts are cut before single spaces that start a
pre-token, and what a piece encodes to is remembered across rows and tasks.
"""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Callable, Iterator

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrev.llm.texts import map_texts, read_bytes

# The published split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_PIECES = 300_000
REMEMBERED_LENGTH = 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Values of a function by piece; emptied when it grows past its bound."""

    def __init__(self, function: Callable[[str], object]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, piece: str) -> object:
        value = self.function(piece)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = value
        return value


class ByteBpe:
    """A byte-level BPE vocabulary that counts and encodes texts."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("a byte-level BPE vocabulary without normalizer and prefix space is needed")
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        alphabet = byte_alphabet()
        ranks = {
            bytes(alphabet[c] for c in token): rank for token, rank in model["vocab"].items() if token not in self.added
        }
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the merge order")
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self.whole = self.proved_whole(ranks)
        self.special = re.compile("|".join(f"({re.escape(t)})" for t in self.added)) if self.added else None
        self.counts = self.reader(self.count_piece)
        self.ids = self.reader(self.encode_piece)

    def proved_whole(self, ranks: dict[bytes, int]) -> frozenset[str]:
        """Vocabulary strings that are one pre-token and encode alone as one token."""
        readable = []
        for token in ranks:
            try:
                readable.append(token.decode("utf-8"))
            except UnicodeDecodeError:
                continue  # part of a character, which no text holds alone
        encoded = self.encoding.encode_ordinary_batch(readable, num_threads=1)
        return frozenset(t for t, ids in zip(readable, encoded) if len(ids) == 1 and len(self.pre_tokens(t)) == 1)

    def count_piece(self, piece: str) -> int:
        """Tokens of a piece: whole pre-tokens count one, the others are merged."""
        found = self.pre_tokens(piece)
        rest = [t for t in found if t not in self.whole]
        return len(found) - len(rest) + sum(len(self.encoding.encode_ordinary(t)) for t in rest)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a piece as little-endian unsigned 32-bit integers."""
        ids = self.encoding.encode_ordinary(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    @staticmethod
    def reader(function: Callable[[str], object]) -> Callable[[str], Iterator]:
        """Values of ``function`` for the pieces of a text, in order.

        A space before a non-space always starts a pre-token, so a text falls
        apart there.  Where every space is of that kind a plain split does.
        """
        first, later = Remembered(function), Remembered(lambda piece: function(" " + piece))
        inner_space, starts = re.compile(r" (?!\S)").search, re.compile(r" (?=\S)").split

        def values(text: str) -> Iterator:
            head, *tail = starts(text) if inner_space(text) else text.split(" ")
            yield first[head]
            yield from map(later.__getitem__, tail)

        return values

    def parts(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text between added tokens, and the added tokens' ids."""
        if self.special is None or not self.special.search(text):
            yield text, None
            return
        for part in self.special.split(text):
            if part:
                yield part, self.added.get(part)

    def count(self, text: str) -> int:
        """Number of tokens of a text, added tokens in it counting one."""
        return sum(sum(self.counts(part)) if token is None else 1 for part, token in self.parts(text))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(
            b"".join(self.ids(part)) if token is None else struct.pack("<I", token) for part, token in self.parts(text)
        )


@functools.lru_cache(maxsize=2)
def load_byte_bpe(content: bytes) -> ByteBpe:
    """The vocabulary, built once per Python process."""
    return ByteBpe(content)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Token count of every whole text.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row.
    NULL and empty texts have no bytes and no tokens; repeated rows are each
    counted.
    """
    content = read_bytes(docs.sparkSession, vocabulary)

    def count(batches: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        bpe = load_byte_bpe(content)
        for texts in batches:
            yield {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [bpe.count(t) for t in texts]}

    counted = map_texts(docs, count, {"n_bytes": "bigint", "n_tokens": "bigint"})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
