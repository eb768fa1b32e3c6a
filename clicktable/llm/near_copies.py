"""Near copies by bottom-k sketches from a single hash function.

A text's set holds the hashes of its distinct word shingles, and its sketch the
``SKETCH`` smallest of them.  Inverted lists of the sketches' values give
candidate pairs, the joint sketch of a pair estimates its similarity, and pairs
that may reach the threshold are confirmed on their full sets.

Two sets of similarity 0.8 share about four fifths of their joint sketch; the
chance that they share less than ``LEAST`` of it is about 1 in a million.  So a
list is needed only for the values that come first when a sketch is ordered from
rare to common, up to what ``LEAST`` leaves out: passages that many texts share
make no long lists.  Sets that are equal count as one.

The lists of a group of near copies have nearly the same members.  Lists are
therefore merged by their most typical member, so that a text is sent on once
for each group it may belong to, not once for each list.  A group is compared
by matrix products, in blocks of bounded size, and only as many links leave a
task as hold its texts together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.components import connected
from clicktable.llm.words import map_batches, mix, slices, word_numbers
from clicktable.session import staged
from clicktable.sources.tables import read_table

SKETCH = 64
LEAST = 36 / 64
#: Texts, and shingles of all its texts, that a block holds at most, about.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle, one without words has none."""
    numbers, _, at = word_numbers(texts)
    step = np.uint64(0xD6E8FEB86659FD93)
    rolled = numbers[: max(0, len(numbers) - words + 1)].copy()
    for j in range(1, words):
        rolled = rolled * step + numbers[j : j + len(rolled)]
    rolled = mix(rolled).view(np.int64)
    for low, high in zip(at[:-1], at[1:]):
        if high - low >= words:
            yield np.unique(rolled[low : high - words + 1])
        elif high > low:
            whole = np.full(1, high - low, np.uint64)
            for number in numbers[low:high]:
                whole = mix(whole * step + number)
            yield whole.view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def sketches(words: int):
    def apply(batches):
        for batch in slices(batches, "_text"):
            sets = list(shingle_sets(batch.column("_text"), words))
            yield pa.RecordBatch.from_pydict({
                "_id": batch.column("_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "_set": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                "_sketch": lists([s[:SKETCH] for s in sets]),
            })

    return apply


def full_sets(words: int):
    def apply(batches):
        for batch in slices(batches, "_text"):
            yield pa.RecordBatch.from_pydict({"_id": batch.column("_id"), "_all": lists(list(shingle_sets(batch.column("_text"), words)))})

    return apply


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[value] > 1
    owner, value = owner[shared], (np.cumsum(often > 1) - 1)[value[shared]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    found = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, 1024):
        a, b = np.searchsorted(value, [low, low + 1024])
        holds = np.zeros((len(sets), min(1024, int(value[-1]) + 1 - low)), np.float32)
        holds[owner[a:b], value[a:b] - low] = 1
        found += holds @ holds.T
    return found


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that hold together what reaches the similarity: sketches filter, full sets confirm."""
    sizes = np.array([len(s) for s in sets], np.float32)
    kept = np.minimum(sizes, SKETCH)
    likely = overlaps([s[:SKETCH] for s in sets]) >= LEAST * np.minimum(kept[:, None], kept)
    np.fill_diagonal(likely, False)
    some = np.flatnonzero(likely.any(axis=1))
    if not len(some):
        return []
    shared = overlaps([sets[i] for i in some])
    own, shared = sizes[some].astype(np.int64), shared.astype(np.int64)
    linked = likely[np.ix_(some, some)] & (100 * shared >= percent * (own[:, None] + own - shared))
    found, new = [], np.ones(len(some), bool)
    for root in range(len(some)):
        edge = [root] if new[root] else []
        new[root] = False
        while edge:
            at = edge.pop()
            more = np.flatnonzero(linked[at] & new)
            new[more] = False
            edge += more.tolist()
            found += [(some[at], some[x]) for x in more]
    return found


def block_links(percent: int):
    def apply(group: pa.Table) -> pa.Table:
        found = links_within([x.values.to_numpy() for x in group.column("_all")], percent) if group.num_rows > 1 else []
        a, b = (group.column("_id").take(pa.array([link[i] for link in found], pa.int64())) for i in (0, 1))
        return pa.table({"a": a, "b": b})

    return apply


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept``.

    Texts are linked if 100 * shared shingles >= ``percent`` * all shingles of
    both.  Null and wordless texts have no shingles and no links.  Rows without
    id are not linked either: they are kept, with a null component.
    """
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    kind = dict(rows.dtypes)["_id"]
    all_rows = staged(map_batches(rows, sketches(words), f"_id {kind}, n_shingles long, _set binary, _sketch array<long>"), "sketches")
    linkable = all_rows.filter("n_shingles > 0 AND _id IS NOT NULL")
    classes = staged(linkable.groupBy("_set").agg(F.min("_id").alias("_id"), F.first("n_shingles").alias("n_shingles"), F.first("_sketch").alias("_sketch")), "equal-sets")

    values = classes.select("_id", F.size("_sketch").alias("_size"), F.explode("_sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("_often")).filter("_often > 1")
    shared = values.join(common, "value").groupBy("_id", "_size").agg(F.sum("_often").alias("_typical"), F.sort_array(F.collect_list(F.struct("_often", "value"))).alias("_values"))  # at most SKETCH each
    first = F.floor((1 - LEAST) * F.col("_size")) + 1 - (F.col("_size") - F.size("_values"))
    listed = staged(shared.filter(first > 0).select("_id", "_typical", F.explode(F.slice("_values", F.lit(1), first.cast("int"))["value"]).alias("value")), "inverted-lists")

    groups = listed.groupBy("value").agg(F.max(F.struct("_typical", "_id"))["_id"].alias("_group"), F.count("*").alias("_often")).filter("_often > 1")
    members = staged(listed.join(groups, "value").select("_group", "_id").distinct(), "groups")
    texts = rows.join(members.select("_id").distinct(), "_id", "left_semi")
    sets = map_batches(texts, full_sets(words), f"_id {kind}, _all array<long>").dropDuplicates(["_id"])
    members = staged(members.join(sets, "_id"), "full-sets")

    blocks = members.groupBy("_group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.size("_all")) / BLOCK_SHINGLES)).cast("int").alias("_blocks"))
    own, other = F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int"), F.col("_other")
    dealt = members.join(blocks, "_group").withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.filter("_own != _other OR _blocks = 1").select("_id", "_all", "_group", F.least("_own", other).alias("_one"), F.greatest("_own", other).alias("_two"))
    links = dealt.groupBy("_group", "_one", "_two").applyInArrow(block_links(percent), f"a {kind}, b {kind}")
    parts = staged(connected(links), "components")

    whole = classes.select("_set", F.col("_id").alias("_class")).join(parts.withColumnRenamed("node", "_class"), "_class", "left")
    found = all_rows.drop("_sketch").join(whole.select("_set", F.coalesce("component", "_class").alias("component_id")), "_set", "left")
    component = F.when(F.col("_id").isNull() | (F.col("n_shingles") == 0), F.col("_id")).otherwise(F.col("component_id"))
    return found.select(F.col("_id").alias(id), "n_shingles", component.alias("component_id"), F.coalesce(F.col("_id") == component, F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group of near copies: that of the smallest id."""
    dropped = staged(near_copies(docs, id=id, text=text, **settings).filter("NOT kept").select(id), "near-copies")
    return docs.join(dropped, id, "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their shingles of four words."""
    return near_copies(read_table(spark, folder, "documents"), words=4)
