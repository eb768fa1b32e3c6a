"""Quality of texts, learned from good examples and unlabelled text alone.

The classifier minimises the non-negative unbiased risk: unlabelled text stands
in for bad text after the share expected to be good (the class prior) is taken
off, and that difference is kept from falling below zero.  It sees how often
each byte occurs, how long words are and how much a text repeats itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.words import map_batches, slices, text_bytes, word_numbers
from clicktable.sources.tables import read_table

CHUNK = 1 << 20


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: roots of the byte frequencies, then length and repetition of words."""
    data, at = text_bytes(texts)
    found = np.zeros((len(at) - 1, 260))
    row = np.searchsorted(at, np.arange(0, len(data), CHUNK), side="right") - 1
    for low, first in zip(range(0, len(data), CHUNK), row):
        high = min(low + CHUNK, len(data))
        last = int(np.searchsorted(at, high - 1, side="right")) - 1
        sizes = np.diff(np.clip(at[first : last + 2], low, high))
        of = np.repeat(np.arange(len(sizes)) * 256, sizes) + data[low:high]
        found[first : last + 1, :256] += np.bincount(of, minlength=len(sizes) * 256).reshape(-1, 256)
    length = np.maximum(np.diff(at), 1)
    found[:, :256] = np.sqrt(found[:, :256] / length[:, None])
    numbers, _, starts = word_numbers(texts)
    for i, (low, high) in enumerate(zip(starts[:-1], starts[1:])):
        if high > low:
            words = numbers[low:high]
            pairs = words[1:] * np.uint64(3) + words[:-1]
            found[i, 256:] = np.log1p(high - low), length[i] / (high - low), len(np.unique(words)) / (high - low), len(np.unique(pairs)) / max(1, len(pairs))
    return found


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.03, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the intercept) that minimise the non-negative unbiased logistic risk, by Adam."""
    good, unlabelled = (np.hstack([x, np.ones((len(x), 1))]) for x in (good, unlabelled))
    w, m, v = np.zeros(good.shape[1]), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for t in range(1, steps + 1):
        g, u = good @ w, unlabelled @ w
        as_bad = lambda x, z: x.T @ sigmoid(z) / len(z)  # slope of the loss of calling x bad
        bad = as_bad(unlabelled, u) - prior * as_bad(good, g)
        if softplus(u).mean() - prior * softplus(g).mean() < 0:
            slope = -bad
        else:
            slope = bad - prior * good.T @ sigmoid(-g) / len(g)
        slope[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def sample_features(df: DataFrame) -> np.ndarray:
    """Features of a bounded sample, brought to the driver."""

    def apply(batches):
        for batch in slices(batches, "_text"):
            rows = features(batch.column("_text")).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"x": pa.array([r.tobytes() for r in rows], pa.binary())})

    rows = map_batches(df, apply, "x binary").toArrow().column("x").to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, 260)


def train(docs: DataFrame, labels: DataFrame, most: int = 10_000, id: str = "doc_id", text: str = "text", quality: str = "quality") -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Mean and spread of the features, and weights; None without good examples.

    ``docs`` may be learned from; ``labels`` mark some of them 1 (good) or 0.
    At most ``most`` good and ``most`` unlabelled texts are used, those whose
    ids hash lowest among about twice as many.  The class prior is the good share of all labels.
    """
    ids = docs.filter(F.col(id).isNotNull()).select(F.col(id).alias("_id")).distinct()
    known = labels.filter(F.col(quality).isNotNull()).groupBy(F.col(id).alias("_id")).agg(F.min(quality).alias("_good")).join(ids, "_id")
    n, good = known.agg(F.count("*"), F.sum("_good")).first()
    if not good:
        return None
    def lowest(df: DataFrame, size: int) -> DataFrame:
        near = F.pmod(F.shiftright(F.xxhash64("_id"), 1), F.lit(1 << 40)) < (1 << 40) * 2.0 * most / max(size, 1)
        return df.select("_id").filter(near).orderBy(F.xxhash64("_id"), "_id").limit(most)

    # All text serves as unlabelled; which of it has labels isn't used.
    texts = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    x_good, x_any = (sample_features(texts.join(F.broadcast(lowest(*s)), "_id")) for s in ((known.filter("_good = 1"), good), (ids, ids.count())))
    mean, spread = x_any.mean(axis=0), x_any.std(axis=0) + 0.01
    return mean, spread, fit((x_good - mean) / spread, (x_any - mean) / spread, min(good / n, 0.99))


def score(docs: DataFrame, model: tuple | None, name: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with the probability that each text is good in column ``name``; 1 if nothing could be learned.

    Null texts count as empty.  A column of that name is replaced.
    """
    own = [c for c in docs.columns if c != name]

    def apply(batches):
        for batch in slices(batches, text):
            if model:
                mean, spread, w = model
                found = sigmoid(((features(batch.column(text)) - mean) / spread) @ w[:-1] + w[-1])
            else:
                found = np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in own], pa.array(found, pa.float64())], [*own, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*own).schema)
    return map_batches(docs.select(*own), apply, f"{schema}, `{name}` double")


def held_out(id: str = "doc_id"):
    """A third of all ids, set aside to measure the classifier; null ids are not held out."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs.filter(~held_out()), read_table(spark, folder, "labels").filter(~held_out()))
    scored = score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The ``docs`` whose quality reaches ``least``, in their own columns."""
    name = max(docs.columns, key=len) + "_quality"  # longer than any column of docs
    return score(docs, train(docs, labels), name).filter(F.col(name) >= least).select(*docs.columns)
