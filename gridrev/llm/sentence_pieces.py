"""SentencePiece BPE encoding and decoding with a table of last tokens.

BPE gives every prefix of a text exactly one encoding, and two neighbouring
tokens can stand side by side only if the two strings joined encode to just
those two.  So encoding needs no merge queue over the text: an automaton lists the
pieces that end at each position, the one that is compatible with the last
token before it becomes the last token of that prefix, and the ids are read
backwards from the end.  Pair tests are small merges that are remembered.
"""

from __future__ import annotations

import codecs
import functools
import re
import struct
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from gridrev.llm.byte_bpe import Remembered
from gridrev.llm.texts import map_texts, read_bytes

SPACE = "▁"
REMEMBERED_PAIRS = 1_000_000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_each_byte)


class SentencePieces:
    """A SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, content: bytes) -> None:
        model = model_format.ModelProto()
        model.ParseFromString(content)
        norm, train = model.normalizer_spec, model.trainer_spec
        kinds = {p.type for p in model.pieces}
        plain = norm.add_dummy_prefix and not norm.precompiled_charsmap and not norm.remove_extra_whitespaces
        if train.model_type != 2 or not train.byte_fallback or not plain or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("a BPE model with byte fallback, dummy prefix and no normalisation is needed")
        self.pieces = [p.piece for p in model.pieces]
        self.lengths = [len(p) for p in self.pieces]
        self.score = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.id = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) or any(c not in self.id for c in p) for p in self.score):
            raise ValueError("pieces must hold spaces only in front and be made of known characters")
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.begin = next(i for i, p in enumerate(model.pieces) if p.piece == (train.bos_piece or "<s>"))
        self.end = next(i for i, p in enumerate(model.pieces) if p.piece == (train.eos_piece or "</s>"))
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.words = Remembered(lambda word: self.encode_word(SPACE + word))

        # Decoding: the text of each id; bytes of longer characters need their neighbours.
        self.shown = [p.replace(SPACE, " ") for p in self.pieces]
        self.raw = [s.encode() for s in self.shown]
        for i, p in enumerate(model.pieces):
            if p.type == CONTROL:
                self.shown[i], self.raw[i] = "", b""
            elif p.type == UNKNOWN:
                self.shown[i] = train.unk_surface or " ⁇ "
                self.raw[i] = self.shown[i].encode()
        for byte, i in self.byte_ids.items():
            self.shown[i] = chr(byte) if byte < 128 else None
            self.raw[i] = bytes([byte])

    def merge(self, text: str) -> list[int]:
        """Ids of a short text by merging the best-scored neighbours, leftmost first."""
        parts = list(text)
        while True:
            best = max(
                ((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score),
                default=None,
            )
            if best is None:
                return [self.id[p] for p in parts]
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before``; 0 stands for a start or an unknown character."""
        pair = [before, token] if before else [token]
        return self.merge("".join(self.pieces[i] for i in pair)) == pair

    def encode_word(self, word: str) -> bytes:
        """Ids of a word with its leading spaces, as little-endian unsigned 32-bit integers."""
        last, fits = [0] * (len(word) + 1), self.fits
        for at, (length, token) in self.automaton.iter(word):
            if last[at + 1]:
                continue
            before = last[at + 1 - length]
            pair = before << 32 | token
            fit = fits.get(pair)
            if fit is None:
                if len(fits) >= REMEMBERED_PAIRS:
                    fits.clear()
                fit = fits[pair] = self.compatible(before, token)
            if fit:
                last[at + 1] = token
        ids, at = [], len(word)
        while at:
            if token := last[at]:
                ids.append(token)
                at -= self.lengths[token]
            else:
                at -= 1
                ids += [self.byte_ids[b] for b in reversed(word[at].encode())]
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        """Begin id, ids of the text and end id, as little-endian unsigned 32-bit integers.

        No piece holds a space behind another character, so every run of
        spaces starts a word that encodes on its own.
        """
        body = b""
        if text:
            text = text.replace(SPACE, " ")
            if "  " in text or text[0] == " ":
                words = [run[1:].replace(" ", SPACE) for run in re.findall(" +[^ ]*", " " + text)]
            else:
                words = text.split(" ")
            body = b"".join(map(self.words.__getitem__, words))
        return struct.pack("<I", self.begin) + body + struct.pack("<I", self.end)

    def decode(self, ids: bytes) -> str:
        """Text of ids given as little-endian unsigned 32-bit integers.

        The space that encoding puts in front goes; bytes that form no
        character become one replacement character each.
        """
        tokens = struct.unpack(f"<{len(ids) // 4}I", ids)
        try:
            text = "".join(map(self.shown.__getitem__, tokens))
        except TypeError:
            text = b"".join(map(self.raw.__getitem__, tokens)).decode("utf-8", "replace-each-byte")
        first = next((i for i in tokens if self.raw[i]), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


@functools.lru_cache(maxsize=2)
def load_sentence_pieces(content: bytes) -> SentencePieces:
    """The model, built once per Python process."""
    return SentencePieces(content)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Ids of every whole text, and the text that the ids decode to.

    Returns ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit integers
    with begin and end ids) and ``decoded``, one row per input row.  NULL and
    empty texts have the begin and end ids alone and decode to an empty text.
    """
    content = read_bytes(docs.sparkSession, model)

    def encode(batches: Iterator[list[str]]) -> Iterator[dict[str, list]]:
        pieces = load_sentence_pieces(content)
        for texts in batches:
            ids = [pieces.encode(t) for t in texts]
            yield {"ids": ids, "decoded": [pieces.decode(i) for i in ids]}

    return map_texts(docs, encode, {"ids": "binary", "decoded": "string"})
