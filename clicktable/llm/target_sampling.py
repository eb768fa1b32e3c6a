"""Draw the documents that are most like a target, by hashed importance resampling.

Features are runs of consecutive words, hashed to buckets by the CRC-32 of their
bytes.  How much more often the target uses a bucket than the documents do is
the bucket's gain; a document's weight sums up its features' gains, and the
documents of largest weight plus random (Gumbel) noise are drawn.

Words are told apart in Arrow, so a batch hashes each of its distinct words
once.  The frequent words and pairs of the whole corpus form the head of the
vocabulary: their CRC-32 is computed once and sent to all tasks.  Those of the
tail are hashed where they occur; a longer run goes on from the state of its
beginning.  A feature with a share of ``HEAD`` of all words has it in some batch
too, so each batch sends on its own frequent ones alone, and none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.words import map_batches, slices, text_bytes
from clicktable.operators.numbering import numbered, placed
from clicktable.session import staged
from clicktable.sources.tables import read_table

#: Share of a batch's words from which on a word or pair is frequent, the number of either kept, and their longest length in bytes.
HEAD = 1 / 8192
HEAD_SIZE = 16_384
HEAD_BYTES = 64
#: Each byte in lower case; 0 for those that separate words.
LETTERS = np.zeros(256, np.uint8)
LETTERS[0x30:0x3A] = np.arange(0x30, 0x3A)
LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
LETTERS[0x80:] = np.arange(0x80, 0x100)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the text each belongs to."""
    data, at = text_bytes(texts)
    lowered = LETTERS[data]
    inside = lowered > 0
    new = np.zeros(len(data) + 1, bool)
    new[at] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | new[1:-1]
    last[:-1] &= ~inside[1:] | new[1:-1]
    starts = np.flatnonzero(first)
    ends = np.cumsum(np.append(0, np.flatnonzero(last) + 1 - starts))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(lowered[inside])])
    return words, np.searchsorted(at, starts, side="right") - 1


@dataclass
class Head:
    """Frequent words and their CRC-32; frequent pairs as sorted numbers (first * words + second) and theirs."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.large_binary()))
    states: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pair_states: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    @classmethod
    def of(cls, features: list[bytes]) -> Head:
        words = [f for f in features if b" " not in f]
        number = {w: i for i, w in enumerate(words)}
        pairs = [(number[a] * len(words) + number[b], crc32(a + b" " + b)) for a, b in (f.split(b" ") for f in features if b" " in f) if a in number and b in number]
        pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        return cls(pa.array(words, pa.large_binary()), np.array([crc32(w) for w in words], np.uint32), pairs[:, 0], pairs[:, 1].astype(np.uint32))


def runs(texts: pa.Array, longest: int, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Callable[[int], bytes]]]:
    """For runs of 1 to ``longest`` words: each distinct run's CRC-32, each occurrence's run and text, and how a distinct run is spelled."""
    words, owner = split_words(texts)
    coded = words.dictionary_encode()
    word, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    known = pc.index_in(coded.dictionary, value_set=head.words).fill_null(-1).to_numpy()
    states = np.zeros(len(names), np.uint32)
    states[known >= 0] = head.states[known[known >= 0]]
    for i in np.flatnonzero(known < 0):
        states[i] = crc32(names[i])
    run, spelled = word, names.__getitem__
    yield states, run, owner, spelled
    for length in range(2, longest + 1):
        whole = owner[length - 1 :] == owner[: max(0, len(owner) - length + 1)]
        keys = run[: len(whole)][whole] * len(names) + word[length - 1 :][whole]
        distinct, own = np.unique(keys, return_inverse=True)
        before, last = distinct // max(1, len(names)), distinct % max(1, len(names))
        longer, tail = np.zeros(len(distinct), np.uint32), np.ones(len(distinct), bool)
        if length == 2 and len(head.pairs):
            pair = np.where((known[before] >= 0) & (known[last] >= 0), known[before].astype(np.int64) * len(head.words) + known[last], -1)
            at = np.minimum(np.searchsorted(head.pairs, pair), len(head.pairs) - 1)
            tail = head.pairs[at] != pair
            longer[~tail] = head.pair_states[at[~tail]]
        for i in np.flatnonzero(tail):
            longer[i] = crc32(b" " + names[last[i]], int(states[before[i]]))
        spelled = lambda i, start=spelled, before=before, last=last: start(before[i]) + b" " + names[last[i]]
        run, states = np.full(len(whole), -1), longer
        run[whole] = own
        yield states, own, owner[: len(whole)][whole], spelled


def frequent_batches(longest: int):
    """Each batch's frequent words and pairs, with their counts."""

    def apply(batches):
        for batch in slices(batches, "_text"):
            features, counts, least = [], [], 0
            for states, run, _, spelled in runs(batch.column("_text"), min(2, longest), Head()):
                least = least or max(2, len(run) * HEAD)
                often = np.bincount(run, minlength=len(states))
                for i in np.flatnonzero(often >= least):
                    if len(name := spelled(i)) <= HEAD_BYTES:
                        features.append(name)
                        counts.append(often[i])
            yield pa.RecordBatch.from_pydict({"feature": pa.array(features, pa.binary()), "n": pa.array(counts, pa.int64())})

    return apply


def frequent(texts: DataFrame, longest: int) -> Head:
    """The head of the vocabulary of ``_text``: at most ``HEAD_SIZE`` words and as many pairs, of bounded length."""
    found = map_batches(texts, frequent_batches(longest), "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    pair = F.instr(F.decode("feature", "UTF-8"), " ") > 0
    kept = [found.filter(kind).orderBy(F.desc("n"), "feature").limit(HEAD_SIZE) for kind in ([~pair, pair] if longest > 1 else [~pair])]
    return Head.of([bytes(r.feature) for part in kept for r in part.collect()])


def bucket_totals(texts: DataFrame, longest: int, buckets: int, head: Head) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Every task sends on one row for each bucket at most."""

    def apply(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "_text"):
            for states, run, _, _ in runs(batch.column("_text"), longest, head):
                total += np.bincount(states[run] % buckets, minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": own, "n": total[own]})

    found = map_batches(texts, apply, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down; one is added to every count."""
    own, target = own.astype(float), target.astype(float)
    ratio = (target + 1) * (own.sum() + len(own)) / ((own + 1) * (target.sum() + len(own)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(texts: DataFrame, longest: int, gain: np.ndarray, head: Head) -> DataFrame:
    """``_id, n_words, n_features, weight`` of each row of ``_id, _text``."""

    def apply(batches):
        for batch in slices(batches, "_text"):
            n = batch.num_rows
            found, weight = [], np.zeros(n)
            for states, run, owner, _ in runs(batch.column("_text"), longest, head):
                found.append(np.bincount(owner, minlength=n))
                weight += np.bincount(owner, gain[states % len(gain)][run], n)
            yield pa.RecordBatch.from_pydict({"_id": batch.column("_id"), "n_words": found[0], "n_features": sum(found), "weight": weight.astype(np.int64)})

    return map_batches(texts, apply, f"_id {dict(texts.dtypes)['_id']}, n_words long, n_features long, weight long")


def rank_like(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, words: int = 20, seed: int = 2024, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, ``n_features``, ``weight``, ``score`` and ``rank`` among the drawn (null: not drawn).

    Of the documents with at least ``words`` words, ``percent`` in a hundred are
    drawn: those of the highest scores, ties to the smaller id.  A word is a run
    of letters, digits and non-ASCII characters, in lower case.  Null texts have
    no features and weight 0; the noise depends on ``seed`` and the id alone.
    """
    rows = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    wanted = target.select(F.col(text).alias("_text"))
    head = frequent(rows.select("_text").unionByName(wanted), longest)
    gain = gains(*(bucket_totals(part, longest, buckets, head) for part in (rows.select("_text"), wanted)))
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))
    scored = staged(weigh(rows, longest, gain, head).withColumn("score", score), "weights")
    drawn = scored.filter(F.col("n_words") >= words).count() * percent // 100
    scored = scored.withColumns({"_short": F.col("n_words") < words, "_last": -F.col("score"), "_no_id": F.col("_id").isNull()})
    order = ["_short", "_last", "_no_id", "_id"]
    ranked = numbered(placed(scored, [], order), [], order, "_at")
    return ranked.select(F.col("_id").alias(id), "n_features", "weight", "score", F.when(F.col("_at") < drawn, F.col("_at") + 1).alias("rank"))


def draw_like(docs: DataFrame, target: DataFrame, id: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents in their own columns; rows that repeat a drawn id come with it."""
    drawn = staged(rank_like(docs, target, id=id, **settings).filter("rank IS NOT NULL").select(id), "drawn")
    return docs.join(drawn, id, "left_semi").select(*docs.columns)


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' ranks by how much their words are those of the benchmark; a tenth of them is drawn."""
    return rank_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), longest=1)
