"""Aligned tokens of two tokenizers against their libraries and a quadratic comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridrev.llm.alignment import SECOND_ID_BITS, align_tokens, count_links, shared_ends
from gridrev.llm.byte_bpe import byte_alphabet
from gridrev.llm.queries import BYTE_VOCABULARY, PIECE_MODEL, tokenizer_file
from tests.llm.odd_texts import ODD, random_texts

TEXTS = [*ODD, *random_texts(300), None, "x" * 3000 + "é" * 500, "the same", "the same", "word " * 20_000]


class Libraries:
    def __init__(self):
        self.a = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
        self.byte = byte_alphabet()

    def tokens(self, text):
        """Ids and bytes of the tokens of both tokenizers."""
        a = self.a.encode(" " + text, add_special_tokens=False).ids
        b = self.b.encode(text)
        a_bytes = [bytes(self.byte[c] for c in self.a.id_to_token(i)) for i in a]
        b_bytes = []
        for i in b:
            piece = self.b.id_to_piece(i)
            byte = re.fullmatch("<0x(..)>", piece) if self.b.is_byte(i) else None
            b_bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        return a, b, a_bytes, b_bytes

    def align(self, text):
        """Groups as text and all linked pairs."""
        if not text:
            return "", 0, 0, []
        a, b, a_bytes, b_bytes = self.tokens(text)
        if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            return "", 0, 0, []
        a_ends, b_ends = [0, *accumulate(map(len, a_bytes))], [0, *accumulate(map(len, b_bytes))]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups, pairs, i, j = [], [], 0, 0
        for end in cuts[1:]:
            i_to, j_to = a_ends.index(end, i), b_ends.index(end, j)
            groups.append(",".join(map(str, a[i:i_to])) + "|" + ",".join(map(str, b[j:j_to])))
            pairs += [
                (a[x], b[y])
                for x in range(i, i_to)
                for y in range(j, j_to)
                if max(a_ends[x], b_ends[y]) < min(a_ends[x + 1], b_ends[y + 1])
            ]
            i, j = i_to, j_to
        return ";".join(groups), len(a), len(b), pairs


@pytest.fixture(scope="module")
def expected():
    libraries = Libraries()
    return [libraries.align(text) for text in TEXTS]


@pytest.fixture(scope="module")
def aligned(spark):
    data = [(i, text, "clash", i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, groups string, n_links int")
    return align_tokens(docs, tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL)).persist()


def test_groups_and_pairs_equal_the_libraries(aligned, expected):
    found = {r.doc_id: r for r in aligned.collect()}
    assert len(found) == len(TEXTS)
    for i, (groups, n_a, n_b, pairs) in enumerate(expected):
        row = found[i]
        assert (row.groups, row.n_a, row.n_b) == (groups, n_a, n_b), repr(TEXTS[i])[:80]
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert dict(zip(row.pairs, row.times)) == Counter(a << SECOND_ID_BITS | b for a, b in pairs)


@pytest.mark.parametrize("frequent", [0, 30, 100_000])
def test_links_are_counted_over_the_corpus(aligned, expected, monkeypatch, frequent):
    monkeypatch.setattr("gridrev.llm.alignment.FREQUENT_PAIRS", frequent)
    documents = Counter(pair for *_, pairs in expected for pair in set(pairs))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: r for r in count_links(aligned).collect()}
    for i, (*_, pairs) in enumerate(expected):
        assert found[i].n_links == len(pairs)
        assert found[i].n_best == sum(documents[p] == best[p[0]] for p in pairs)
        assert found[i].count_sum == sum(documents[p] for p in pairs)


def test_divide_and_conquer_finds_every_shared_end():
    pick = random.Random(4)
    a_ends, b_ends, low, high, at = [], [], [], [], 0
    for _ in range(500):
        end = pick.randint(0, 60)
        low.append(len(a_ends))
        if end:
            for ends in (a_ends, b_ends):
                ends += sorted({*(at + i for i in pick.sample(range(1, end + 1), pick.randint(0, end))), at + end})
        high.append(len(a_ends))
        at += end
    shared = shared_ends(*map(np.array, (a_ends, b_ends, low, high)))
    assert [e for e, s in zip(a_ends, shared) if s] == sorted(set(a_ends) & set(b_ends))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert count_links(align_tokens(none, tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL))).count() == 0
