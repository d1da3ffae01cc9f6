"""Exact and near duplicates against brute force on texts made up for the test."""

import random

from corpus_pipeline import keep_one_near_copy
from gridrev.llm.components import components
from gridrev.llm.copies import find_copies
from gridrev.llm.near_duplicates import fingerprint, near_duplicates, near_links


def groups(nodes, linked):
    """Lowest member of each node's group, by following all links."""
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(of[a], of[b])
            changed |= (of[a], of[b]) != (low, low)
            of[a] = of[b] = low
    return of


def documents(spark):
    pick = random.Random(3)
    long = ["w%d " % pick.randrange(99) * 1500 for _ in range(3)]  # equal for thousands of bytes, then not
    texts = ["", None, "a", "b", "a b c d e"] + [long[0] + x for x in ("x", "y", "x")] + long
    base = [" ".join(pick.choices("red green blue cyan pink grey".split(), k=200)) for _ in range(20)]
    texts += base + [b + " more" for b in base] + base[:5] * 20
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(3, "b", True), (None, "a", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept boolean")


def test_copies_equal_grouping_by_text(spark):
    docs = documents(spark)
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.text or "", []).append(r.doc_id)
    found = find_copies(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        same = texts[r.kept_columns.text or ""]
        assert r.group_size == len(same)
        assert r.keep_id == max(i for i in same if i is not None)
    assert sum(r.kept for r in found) == len(texts)


def test_near_duplicates_equal_brute_force(spark):
    docs = documents(spark)
    prints = {(r.doc_id, r.text): fingerprint(r.text or "") & (1 << 64) - 1 for r in docs.collect()}
    values = set(prints.values())
    linked = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    of = groups(values, linked)
    lowest = {}
    for (doc_id, _), value in prints.items():
        if doc_id is not None:
            lowest[of[value]] = min(doc_id, lowest.get(of[value], doc_id))
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    expected = {(k[0], v): lowest[of[v]] for k, v in prints.items()}
    assert {(r.doc_id, r.bits & (1 << 64) - 1): r.component_id for r in found} == expected


def test_one_row_of_each_near_copy_group_stays(spark):
    copied, other = "a quiet river under the old stone bridge", "twelve boats left the harbour before dawn today"
    rows = [(1, copied), (2, copied), (2, other), (None, copied), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, keep_one_near_copy(spark, docs, "").collect())) == [(1, copied), (2, other)]


def test_links_connect_values_up_to_four_bits_apart(spark):
    pick = random.Random(5)
    start = [pick.getrandbits(63) for _ in range(30)]
    near = [v ^ sum(1 << b for b in pick.sample(range(63), n)) for v in start for n in (1, 2, 3, 4, 5, 6)]
    values = sorted(set(start + near))
    table = spark.createDataFrame([(v,) for v in values], "bits bigint")
    links = [(r.a, r.b) for r in near_links(table).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    exact = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert groups(values, links) == groups(values, exact)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == groups({n for link in links for n in link}, links)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert find_copies(none).count() == 0
    assert near_duplicates(none).count() == 0
