"""Both tokenizers against their libraries, and packing against its own rules."""

import os
import random
import struct
from collections import defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridrev.llm.byte_bpe import ByteBpe, count_tokens
from gridrev.llm.packing import pack, token_pieces
from gridrev.llm.queries import BYTE_VOCABULARY, PIECE_MODEL, tokenizer_file
from gridrev.llm.sentence_pieces import SentencePieces, encode_and_decode

ODD = ["", " ", "a  b", "x ", "\n\n x", "▁ a▁b", "<s></s>", "a<|endoftext|>b", "it's 'S", "x \x1c y", " " * 50 + "x", "🎉 中é"]


def texts():
    """Odd texts and random ones made up for the test."""
    pick = random.Random(1)
    return ODD + ["".join(pick.choices(" \n\tabTHEthe's12é!?▁🎉中", k=pick.randint(0, 60))) for _ in range(2000)]


def ids(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


@pytest.fixture(scope="module")
def rows(spark):
    data = [(i, t, f"{i}") for i, t in enumerate(ODD)] + [(99, None, "x"), (99, None, "x"), (None, "word " * 5000, None)]
    return spark.createDataFrame(data, "doc_id bigint, text string, ids string")


def test_byte_bpe_equals_the_library():
    path = tokenizer_file(BYTE_VOCABULARY)
    bpe, library = ByteBpe(open(path, "rb").read()), Tokenizer.from_file(path)
    for text in texts():
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(bpe.encode(text)) == expected, repr(text)
        assert bpe.count(text) == len(expected), repr(text)


def test_sentence_pieces_equal_the_library():
    path = tokenizer_file(PIECE_MODEL)
    pieces, library = SentencePieces(open(path, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in texts():
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert ids(pieces.encode(text)) == expected, repr(text)
        assert pieces.decode(pieces.encode(text)) == library.decode(expected), repr(text)


def test_every_row_is_encoded_and_counted(rows):
    coded = encode_and_decode(rows, tokenizer_file(PIECE_MODEL)).collect()
    counted = count_tokens(rows, tokenizer_file(BYTE_VOCABULARY)).collect()
    assert len(coded) == len(counted) == len(ODD) + 3
    assert [r.decoded for r in coded if r.doc_id == 99] == ["", ""]
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in counted if r.doc_id == 99] == [(0, 0, False)] * 2
    assert [r.over_limit for r in counted if r.doc_id is None] == [True]


def test_packed_pieces_fill_sequences_without_gaps(spark, rows):
    more = spark.range(1000, 3000).selectExpr("id as doc_id", "repeat('some words ', cast(id % 300 as int)) as text")
    pieces = token_pieces(rows.select("doc_id", "text").unionByName(more), tokenizer_file(BYTE_VOCABULARY), 256)
    placed = pack(pieces, 256).collect()
    assert len(placed) == pieces.count()
    sequences = defaultdict(list)
    for r in placed:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= 256
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in placed) / 256 + 8 * 2


def test_only_the_first_piece_is_shorter(rows):
    pieces = token_pieces(rows, tokenizer_file(BYTE_VOCABULARY), 256).where("doc_id is null").orderBy("piece").collect()
    assert [r.length for r in pieces[1:]] == [256] * (len(pieces) - 1)
    assert [r.start for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
    assert ids(pieces[-1].ids)[-1] == 2


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(token_pieces(none, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))).count() == 0
