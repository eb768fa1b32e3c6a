"""Exact and near copies, on small rows made up for these tests, against plain Python."""

import random
from hashlib import sha256

from clicktable.llm import near_copies
from clicktable.llm.components import connected
from clicktable.llm.exact_copies import drop_exact_copies, exact_copies
from clicktable.llm.near_copies import drop_near_copies

DOCS = "doc_id long, text string, kept string, group_size long"


def rows():
    long = "Word " * 50_000
    return [(1, "A b", "x", 0), (2, "a B", None, 1), (3, "a b ", "x", 0), (4, None, "x", 0), (5, "", "x", 0), (6, "É", "x", 0), (7, "é", "x", 0), (8, long, "x", 0), (9, long.upper(), "x", 0), (9, long.upper(), "x", 0), (None, "a b", "x", 0)]


def test_exact_copies(spark):
    found = exact_copies(spark.createDataFrame(rows(), DOCS), keep="largest").collect()
    got = sorted(((r.doc_id or 0), r.keep_id, r.group_size, r.kept) for r in found)
    assert got == [(0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True), (7, 7, 1, True), (8, 9, 3, False), (9, 9, 3, False), (9, 9, 3, True)]
    assert {r.text_sha256 for r in found if r.doc_id in (1, 2)} == {sha256(b"a b").hexdigest()}


def test_one_group_over_many_partitions(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('t', id), 'same') AS text")
    found = exact_copies(docs).filter("text_sha256 = sha2('same', 256)")
    assert [tuple(r) for r in found.select("keep_id", "group_size").distinct().collect()] == [(1, 1333)]
    assert [r.doc_id for r in found.filter("kept").collect()] == [1]
    assert drop_exact_copies(docs).count() == 668


def test_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(rows(), DOCS)
    for drop in (drop_exact_copies, drop_near_copies):
        assert drop(docs).schema.names == docs.schema.names
        assert drop(docs.limit(0)).count() == 0
    assert sorted(r.doc_id for r in drop_exact_copies(docs).collect()) == [1, 3, 4, 6, 7, 8]


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(texts, n):
    """Smallest linked id of each text, all pairs compared."""
    sets, part = {i: shingles(t, n) for i, t in texts.items()}, {i: i for i in texts}
    linked = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            part[a] = part[b] = min(part[a], part[b])
    return part


def edited_texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for group in range(12):
        base = draw.choices(words, k=draw.choice([3, 9, 60, 200]))
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts) + 10] = " ".join(copy)
    return texts | {1: None, 2: " \n", 3: "one", 4: "One", 5: "one two"}


def test_near_copies_against_all_pairs(spark, monkeypatch):
    texts = edited_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = expected(texts, 4)
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs, words=4).collect()} == want
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 3)  # groups in many blocks
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs, words=4).collect()} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (101, 100)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}
