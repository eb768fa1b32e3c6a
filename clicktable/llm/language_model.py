"""Log probability of texts under a hashed maximum-entropy model.

Words are the leaves of a tree of classes: a softmax between two classes at each
node leads to the word (class-factored softmax), so probabilities sum to 1 over
all words whatever the weights are.  Without weights a node follows the counts;
weights of features of the words before move it: the preceding word, the pair of
preceding words, the one before the last alone (a skip), and the last frequent
word, which tells languages apart.  Words too rare for a leaf of their own share
one with others, and are told apart there by their counts.

The weight table grows with the text.  It is kept in parts, each with the tokens
that follow its share of the words, so a part is trained by gradient updates and
then scores its tokens in one task, and no weights pass through the driver.  What
follows very common words is spread over several parts.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.words import map_batches, mix, slices, summed, word_numbers
from clicktable.session import staged
from clicktable.sources.tables import read_table

#: Words that make up at least one in so many tokens have their own leaf; there can't be more of them.
FREQUENT = 1 << 20
#: Rarer words share leaves, about so many to one, in at most ``FREQUENT`` leaves.
SHARING = 16
#: The end of a text, and what stands before its beginning.
END = 0
#: The most frequent words, one of which is the last frequent word of a token.
TOP = 64
#: Tokens to a part of the model, about, and weights in it.
PART = 2_000_000
SLOTS = 1 << 23
#: Different tokens to a gradient update, and updates to a part, at least.
BATCH = 8192
UPDATES = 100
#: A token: its leaf, its text, the two words before it, and the last frequent one (plus 128 if it isn't learned from).
TOKEN = {"leaf": np.uint32, "row": np.uint32, "last": np.uint32, "before": np.uint32, "top": np.uint8}


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each text's words followed by ``END``, and where texts start."""
    numbers, _, at = word_numbers(texts)
    found = np.zeros(len(numbers) + len(at) - 1, np.uint64)
    found[np.arange(len(numbers)) + np.repeat(np.arange(len(at) - 1), np.diff(at))] = numbers
    return found, at + np.arange(len(at))


def count_words(df: DataFrame) -> DataFrame:
    """How often each word number occurs: key, n."""

    def apply(batches):
        for keys, n in summed(word_ids(b.column("_text"))[0] for b in slices(batches, "_text")):
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "n": pa.array(n)})

    return map_batches(df, apply, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Tree(NamedTuple):
    """For each leaf and node: the node above (-1: none), the side it lies on there, the log odds of its first side, and its depth."""

    above: np.ndarray
    side: np.ndarray
    odds: np.ndarray
    depth: np.ndarray


def class_tree(sizes: np.ndarray) -> Tree:
    """The tree of the shortest paths to leaves of these sizes (Huffman's)."""
    count = 2 * len(sizes) - 1
    above, side, odds, depth = np.full(count, -1, np.int32), np.ones(count, np.float32), np.zeros(count, np.float32), np.zeros(count, np.int16)
    open_ = list(zip(sizes.tolist(), range(len(sizes))))
    heapify(open_)
    for node in range(len(sizes), count):
        (a, one), (b, two) = heappop(open_), heappop(open_)
        above[one] = above[two] = node
        side[two], odds[node] = -1, np.log(a / b)
        heappush(open_, (a + b, node))
    for i in range(count - 2, -1, -1):
        depth[i] = depth[above[i]] + 1
    return Tree(above, side, odds, depth)


class Part:
    """Weights of one part of the model, each beside the sum of its squared slopes, so that both are read at once."""

    def __init__(self, tree: Tree):
        self.tree = tree
        self.cells = np.zeros(SLOTS, np.uint64)  # two 32-bit floats each

    def follow(self, tokens: dict[str, np.ndarray], often: np.ndarray | None = None, pace: float = 0.15) -> np.ndarray:
        """Log probability of each token's leaf; if told how ``often`` each token occurs, weights learn from them on the way."""
        order = np.argsort(-self.tree.depth[tokens["leaf"]], kind="stable")
        at, last, before, top = (tokens[c][order].astype(np.uint64) for c in ("leaf", "last", "before", "top"))
        at, found = at.astype(np.int64), np.zeros(len(order))
        depth, often = self.tree.depth[at], None if often is None else often[order].astype(np.float32)
        kinds = [last << np.uint64(2) | np.uint64(1), before << np.uint64(2) | np.uint64(2), last << np.uint64(32) | before, top << np.uint64(2) | np.uint64(3)]
        features = np.stack([mix(x) for x in kinds])
        for level in range(int(depth.max(initial=0))):
            n = int(np.searchsorted(-depth, -level))  # tokens that lie deeper than this
            node, side = self.tree.above[at[:n]].astype(np.int64), self.tree.side[at[:n]]
            slots = (features[:, :n] ^ node.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - SLOTS.bit_length())
            cells = self.cells[slots.view(np.int64)]
            z = side * (self.tree.odds[node] + cells.view(np.float32)[:, ::2].sum(axis=0))
            small = np.exp(-np.abs(z))
            found[:n] += np.minimum(z, 0) - np.log(1 + small)
            if often is not None:
                slopes = often[:n] * side * np.where(z > 0, small, 1) / (1 + small)
                self.update(slots.ravel(), cells.ravel(), np.tile(slopes, len(slots)), pace)
            at[:n] = node
        back = np.empty_like(found)
        back[order] = found
        return back

    def update(self, slots: np.ndarray, cells: np.ndarray, slopes: np.ndarray, pace: float) -> None:
        """One step along the slopes added up by weight, shorter for weights that have moved much; ``cells`` is what the slots hold."""
        keys = slots << np.uint64(32) | np.arange(len(slots), dtype=np.uint64)
        keys.sort()
        slots, place = (keys >> np.uint64(32)).view(np.int64), keys.astype(np.uint32)
        end = np.flatnonzero(np.diff(slots, append=-1))
        total = np.diff(np.cumsum(slopes[place], dtype=float)[end], prepend=0).astype(np.float32)
        own = cells[place[end]]
        weights, squares = own.view(np.float32)[::2], own.view(np.float32)[1::2]
        squares += total**2
        weights += np.float32(pace) * total / np.sqrt(squares + np.float32(1e-6))
        self.cells[slots[end]] = own

    def train(self, tokens: dict[str, np.ndarray]) -> None:
        """Learn from all tokens; equal ones after equal words count together."""
        key = mix(mix(tokens["last"].astype(np.uint64) << np.uint64(32) | tokens["before"]) ^ (tokens["leaf"].astype(np.uint64) << np.uint64(8) | tokens["top"]))
        _, first, often = np.unique(key, return_index=True, return_counts=True)
        steps = ceil(len(first) / BATCH)
        for i in range(ceil(UPDATES / steps) if steps else 0):
            order = np.random.default_rng(i).permutation(len(first))
            for low in range(0, len(order), BATCH):
                some = order[low : low + BATCH]
                self.follow({c: x[first[some]] for c, x in tokens.items()}, often[some])


class Vocabulary(NamedTuple):
    """Numbers and counts of the words with own leaves, sorted by number; each one's place among the ``TOP``; sizes of shared leaves."""

    keys: np.ndarray
    counts: np.ndarray
    top: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, tokens: int) -> Vocabulary:
        own = F.col("n") * FREQUENT >= tokens
        frequent = words.filter(own).toPandas()  # at most FREQUENT rows
        keys, counts = frequent["key"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
        if END not in keys:
            keys, counts = np.append(keys, np.uint64(END)), np.append(counts, 0)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        top = np.zeros(len(keys), np.uint8)
        first = np.lexsort((keys, -counts))
        first = first[keys[first] != END][:TOP]
        top[first] = np.arange(1, len(first) + 1)
        rare = words.filter(~own)
        leaves = 1
        while leaves < min(FREQUENT, rare.count() / SHARING):
            leaves *= 2
        sizes = rare.groupBy(F.col("key").bitwiseAND(leaves - 1).alias("leaf")).agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
        shared = np.ones(leaves)  # for words never seen
        shared[sizes["leaf"].to_numpy(np.int64)] += sizes["n"].to_numpy(float)
        return cls(keys, counts, top, shared)

    def tree(self) -> Tree:
        return class_tree(np.concatenate([self.counts + 1.0, self.shared]))


def before(words: np.ndarray, left: np.ndarray, back: int) -> np.ndarray:
    """The word so many places before each one, ``END`` before a text begins."""
    found = np.zeros_like(words)
    found[back:] = words[:-back]
    return np.where(left >= back, found, np.uint64(END))


def deal_tokens(vocabulary: Vocabulary, parts: int, tokens: int):
    """A row for each text with what its words' counts tell, and its tokens dealt to the model's parts by the word before them."""
    keys, counts, top, shared = vocabulary
    log_counts, log_shared = np.log10(counts + 1.0), np.log10(shared)
    wide = 1 + (2 * parts * counts // max(tokens, 1)).astype(np.uint64)

    def apply(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "_text"):
            if not batch.num_rows:
                continue
            words, at = word_ids(batch.column("_text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(at))
            left = np.arange(len(words)) - at[text]
            place = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
            known = keys[place] == words
            leaf = (words & np.uint64(len(shared) - 1)).astype(np.int64)
            add = lambda values: np.add.reduceat(values, at[:-1])
            rare = np.concatenate([[0], np.cumsum(~known)])
            yield pa.RecordBatch.from_pydict({
                "_part": pa.array((row + np.arange(batch.num_rows)) % parts, pa.int32()),
                "_row": pa.array(row + np.arange(batch.num_rows)),
                "_id": batch.column("_id"),
                "held_out": batch.column("held_out"),
                "n_tokens": pa.array(np.diff(at)),
                "_known": pa.array(add((known & (counts[place] > 0)).astype(np.int64))),
                "_sum": pa.array(add(np.where(known, log_counts[place], 0.0))),
                "_score": pa.array(-add(np.where(known, 0.0, log_shared[leaf]))),
                "_rare": pa.ListArray.from_arrays(pa.array(rare[at], pa.int32()), pa.array(words[~known].view(np.int64))),
                "_tokens": pa.nulls(batch.num_rows, pa.binary()),
            })
            last, frequent = before(words, left, 1), np.where(known, top[place], 0)
            latest = np.maximum.accumulate(np.where((frequent > 0) | (words == END), np.arange(len(words)), 0))
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)[text]
            columns = {
                "leaf": np.where(known, place, len(keys) + leaf),
                "row": text,
                "last": last >> np.uint64(32),
                "before": before(words, left, 2) >> np.uint64(32),
                "top": np.concatenate([[0], frequent[latest][:-1]]) + 128 * held_out,
            }
            # What follows a very common word is spread by text and by place in it.
            follows = np.where(left > 0, np.concatenate([[0], place[:-1]]), np.searchsorted(keys, np.uint64(END)))
            spread = np.where(keys[follows] == last, wide[follows], np.uint64(1))
            part = ((mix(last) >> np.uint64(8)) + mix((row + text + (left >> 12 << 20)).astype(np.uint64)) % spread) % np.uint64(parts)
            order = np.lexsort((last, part))
            ends = np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64))
            columns = {c: columns[c][order].astype(kind) for c, kind in TOKEN.items()}
            full = np.flatnonzero(np.diff(ends))
            blocks = [b"".join(x[ends[p] : ends[p + 1]].tobytes() for x in columns.values()) for p in full]
            none = {f.name: pa.nulls(len(full), f.type) for f in batch.schema if f.name != "_text"}
            yield pa.RecordBatch.from_pydict({
                "_part": pa.array(full, pa.int32()), "_row": pa.array(np.full(len(full), row)), **{c: none[c] for c in ("_id", "held_out")},
                **{c: pa.nulls(len(full), kind) for c, kind in (("n_tokens", pa.int64()), ("_known", pa.int64()), ("_sum", pa.float64()), ("_score", pa.float64()), ("_rare", pa.list_(pa.int64())))},
                "_tokens": pa.array(blocks, pa.binary()),
            })
            row += batch.num_rows

    return apply


def unpack(blocks: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The tokens of all blocks, and how many each block holds."""
    width = sum(np.dtype(kind).itemsize for kind in TOKEN.values())
    sizes, found, skip = np.array([len(b) // width for b in blocks], np.int64), {}, 0
    for c, kind in TOKEN.items():
        found[c] = np.concatenate([np.zeros(0, kind), *(np.frombuffer(b, kind, n, skip * n) for b, n in zip(blocks, sizes))])
        skip += np.dtype(kind).itemsize
    return found, sizes


def train_and_score(tree: Tree):
    """Arrow function over one part: its texts' rows as they are, and a row with the log10 probability of each text's tokens in it."""

    def apply(group: pa.Table) -> pa.Table:
        texts = group.filter(group.column("_tokens").is_null()).drop_columns(["_part", "_tokens"])
        dealt = group.filter(group.column("_tokens").is_valid()).sort_by("_row")
        tokens, sizes = unpack(dealt.column("_tokens").to_pylist())
        rows = np.repeat(dealt.column("_row").to_numpy(), sizes) + tokens.pop("row")
        held_out = tokens["top"] >= 128
        tokens["top"] &= 127
        model = Part(tree)
        model.train({c: x[~held_out] for c, x in tokens.items()})
        logs = [model.follow({c: x[low : low + BATCH] for c, x in tokens.items()}) for low in range(0, len(rows), BATCH)]
        rows, at = np.unique(rows, return_inverse=True)
        sums = np.bincount(at, np.concatenate([np.zeros(0), *logs]), len(rows)) / np.log(10)
        scored = {f.name: pa.nulls(len(rows), f.type) for f in texts.schema} | {"_row": pa.array(rows, pa.int64()), "_score": pa.array(sums)}
        return pa.concat_tables([texts, pa.table(scored, schema=texts.schema)])

    return apply


def model_scores(docs: DataFrame, held_out: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the texts that aren't ``held_out`` and score all: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``base_score`` is the text's log10 probability by single words, ``score``
    that by the model; both give words never seen one more count.  A text's
    tokens are its words and its end, so null and empty texts have one.
    Rows that repeat an id, or have none, are scored each by itself.
    """
    rows = docs.select(F.col(id).alias("_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("_text"))
    words = staged(count_words(rows.filter("NOT held_out").select("_text")), "word-counts")
    tokens, different = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    vocabulary = Vocabulary.of(words, tokens)

    kind = dict(rows.dtypes)["_id"]
    schema = f"_row long, _id {kind}, held_out boolean, n_tokens long, _known long, _sum double, _score double, _rare array<long>"
    dealt = map_batches(rows, deal_tokens(vocabulary, tokens // PART + 1, tokens), f"_part int, {schema}, _tokens binary")
    scored = staged(dealt.groupBy("_part").applyInArrow(train_and_score(vocabulary.tree()), schema), "scored-parts")

    # Words without a leaf of their own are looked up in the table of all words.
    rare = scored.select("_row", F.explode("_rare").alias("key")).join(words, "key").groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_rest"))
    parts = scored.filter("n_tokens IS NULL").select("_row", "_score", F.lit(0).cast("long").alias("_more"), F.lit(0.0).alias("_rest"))
    parts = parts.unionByName(rare.withColumn("_score", F.lit(0.0))).groupBy("_row").agg(*[F.sum(c).alias(f"{c}s") for c in ("_score", "_more", "_rest")])
    return scored.filter("n_tokens IS NOT NULL").join(parts, "_row").select(
        F.col("_id").alias(id),
        "held_out",
        "n_tokens",
        (F.col("_known") + F.col("_mores")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_sum") + F.col("_rests") - F.col("n_tokens") * float(np.log10(tokens + different + 1))).alias("base_score"),
        (F.col("_score") + F.col("_scores") + F.col("_rests")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is, learned from six sevenths of the documents."""
    return model_scores(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
