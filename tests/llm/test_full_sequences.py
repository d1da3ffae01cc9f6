"""Unpadded sequences: ids against the library, sets of lengths against brute force, and their own rules."""

import random
import struct
from collections import defaultdict
from itertools import product

from tokenizers import Tokenizer

from gridrev.llm.full_sequences import Waiting, closest_set, fill_sequences
from gridrev.llm.queries import WORD_VOCABULARY, tokenizer_file
from gridrev.llm.word_bpe import WordBpe
from tests.llm.odd_texts import ODD, random_texts

PATH = tokenizer_file(WORD_VOCABULARY)


def test_word_bpe_equals_the_library():
    bpe, library = WordBpe(open(PATH, "rb").read()), Tokenizer.from_file(PATH)
    for text in [*ODD, *random_texts(3000), "a\x85b c d", "ΑΣ ΑΣ.Α", "x" * 5000]:
        ids = bpe.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_closest_set_is_the_closest():
    pick = random.Random(5)
    for _ in range(300):
        available = {pick.randint(1, 30): pick.randint(1, 3) for _ in range(pick.randint(0, 5))}
        room = pick.randint(1, 60)
        sums = [sum(n * k for n, k in zip(available, counts)) for counts in product(*(range(c + 1) for c in available.values()))]
        used = closest_set(sorted(available), available, room)
        assert all(0 < k <= available[n] for n, k in used.items())
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= room)


def test_documents_are_rarely_cut():
    pick, waiting = random.Random(6), Waiting(2048)
    lengths = [min(int(pick.lognormvariate(5, 1)) + 1, 2048) for _ in range(5000)]
    for i, length in enumerate(lengths):
        waiting.add(i, 0, length)
    placed = []
    while waiting.tokens:
        placed += waiting.next_sequence()
    assert len(placed) <= len(lengths) + 12


def test_every_id_has_one_place(spark):
    library = Tokenizer.from_file(PATH)
    texts = [*ODD, *random_texts(500), None, "same text", "same text", "long " * 30_000]
    data = [(i, text, 7, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, length int, sequence_id string")
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in fill_sequences(docs, PATH, capacity=256, end_id=1).collect():
        assert len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    for parts in sequences.values():
        size = sum(length for _, length in parts)
        assert size <= 256 and size & size - 1 == 0
        assert [offset for offset, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
    for i, text in enumerate(texts):
        ids = b"".join(part for _, part, _ in sorted(pieces[i]))
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == expected
        assert {n for *_, n in pieces[i]} == {len(expected)}


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, None)], "doc_id string, text string")
    assert [r.doc_id for r in fill_sequences(docs, PATH).collect()] == [None] * 3
    assert fill_sequences(docs.limit(0), PATH).count() == 0
