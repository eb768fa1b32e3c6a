"""Mixing, sharding and packing, on small rows made up for these tests."""

import os
from collections import defaultdict

import numpy as np

from clicktable.llm.mixing import mix, mix_plan
from clicktable.llm.packing import pack
from clicktable.llm.sharding import shard

DOCS = "doc_id long, text string, source string, size long"


def docs(spark, n=600):
    rows = [(i, "word " * (i % 37), ["a", "b", "c", None, ""][min(i % 9, 4)], -1) for i in range(n)]
    return spark.createDataFrame([*rows, (n, None, "a", 0), (n + 1, "x  \n y " * 3000, "b", 0), (n + 1, "x  \n y " * 3000, "b", 0), (None, "no id", "c", 0)], DOCS)


def test_mix_reaches_its_targets(spark):
    found = mix_plan(docs(spark)).toPandas()
    assert len(found) == 604
    assert (found["taken"] <= 2 * found["size"]).all() and (found["taken"] % found["size"].clip(lower=1) == 0).all()
    sources = found.groupby(["_no_source", "_source"]).agg(source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    assert ((sources["taken"] - sources["target"]).abs() <= sources["most"]).all()
    assert abs(sources["target"].sum() - 1.5 * found["size"].sum()) < 1e-6 * found["size"].sum()
    # Sources in order: '', a, b, c, null weigh 3, 1, 2, 3, 1; those below the common level are at their cap.
    level = (sources["target"] / [3, 1, 2, 3, 1]).max()
    capped = sources["target"] == 2 * sources["source_size"]
    assert (capped | np.isclose(sources["target"], level * np.array([3, 1, 2, 3, 1]))).all()


def test_mixed_documents(spark):
    own = docs(spark)
    plan = {r.doc_id: r.copies for r in mix_plan(own).collect()}
    taken = defaultdict(int)
    for r in mix(own).collect():
        taken[r.doc_id] += 1
    assert all(taken[i] == plan[i] for i in range(600))
    assert mix(own).schema.names == own.schema.names and mix(own.limit(0)).count() == 0


def test_shards_are_equal_and_groups_whole(spark):
    own = spark.createDataFrame([(i, "hot" if i % 3 == 0 else f"text {i // 2 % 500} " * (i % 5 + 1)) for i in range(6000)], "doc_id long, text string")
    found = shard(own).join(own, "doc_id").toPandas()
    by_shard = found.groupby("shard")
    assert len(by_shard) == 8 and by_shard["size"].sum().max() <= 1.02 * by_shard["size"].sum().min()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in by_shard)
    assert (found[found["text"] != "hot"].groupby("text")["shard"].nunique() == 1).all()
    assert found[found["text"] == "hot"]["shard"].nunique() > 1  # a third of all rows can't share one shard
    assert shard(own.limit(0)).count() == 0


def test_packed_ids_are_the_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["", None, "a  b", " lead", "trail ", "tab\t x\n\n y", "don't <|endoftext|> stop", "é ü  z", "\x1c \x1d", "漢字 かな", "word " * 5000]
    rows = [(i, t, "s" if i % 3 else None) for i, t in enumerate(odd * 3)]
    found = pack(spark.createDataFrame([*rows, (0, odd[0], None)], "doc_id long, text string, source string")).toPandas()
    ids = found["ids"].map(lambda b: np.frombuffer(b, "<u4").tolist())
    assert (ids.map(len) == found["length"]).all()
    for i, text, _ in rows[1:]:
        pieces = found[found["doc_id"] == i].sort_values("start").index
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sum((ids[p] for p in pieces), []) == want and (found.loc[pieces, "doc_tokens"] == len(want)).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert sequence["offset"].tolist() == [0, *ends[:-1]]
        assert bin(int(ends.iloc[-1])).count("1") == 1 and ends.iloc[-1] <= 2048


def test_long_white_space_is_packed_whole(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000 + "c d", "x" * 100_000 + " y"]
    found = pack(spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)], DOCS)).groupBy("doc_id").agg({"length": "sum"})
    assert dict(map(tuple, found.collect())) == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_each_round_holds_its_proportions(spark):
    own = spark.createDataFrame([(i, "word " * 20, "big" if i % 4 else "small") for i in range(4000)], "doc_id long, text string, source string")
    found = pack(own, sequences=2).join(own.select("doc_id", "source"), "doc_id").toPandas()
    full = found.groupby("sequence_id").filter(lambda g: g["length"].sum() == 2048)
    part = full[full["source"] == "small"]["length"].sum() / full["length"].sum()
    assert abs(part - 0.25) < 0.02 and full["sequence_id"].nunique() > 20
    assert pack(own.limit(0)).count() == 0


def shares(found, source):
    """The part of ``source`` in each full sequence, in order."""
    full = found.groupby("sequence_id").filter(lambda g: g["length"].sum() == 2048)
    return (full["length"] * (full["source"] == source)).groupby(full["sequence_id"]).sum() / 2048


def test_each_sequence_holds_its_proportions(spark):
    rows = [(i, "word " * 20, "big" if i % 4 else "small") for i in range(8000)] + [(8000, "word " * 40000, "small")]
    own = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = pack(own).join(own.select("doc_id", "source"), "doc_id").toPandas()
    total = found[found["source"] == "small"]["length"].sum() / found["length"].sum()
    parts = shares(found, "small")
    assert len(parts) > 50 and (parts - total).abs().max() < 0.03
    # Half of each sequence is from a until it ends; then b and c share all the room.
    own = spark.createDataFrame([(i, "word " * 20, "a" if i % 9 == 0 else "bc"[i % 2]) for i in range(18000)], "doc_id long, text string, source string")
    found = pack(own, proportions={"a": 2.0, "b": 1.0, "c": 1.0}).join(own.select("doc_id", "source"), "doc_id").toPandas()
    a, b = shares(found, "a"), shares(found, "b")
    assert (a > 0.47).sum() > 30 and (a == 0).sum() > 60 and ((a > 0.03) & (a < 0.47)).sum() <= 2
    assert (b[a > 0.47] - 0.25).abs().max() < 0.03 and (b[a == 0] - 0.5).abs().max() < 0.03
