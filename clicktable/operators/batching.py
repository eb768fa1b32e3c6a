"""Batching, interleaving, sharding and seeded ordering of training rows.

Data-parallel trainers read record files in a fixed order: consecutive
records of a file form batches, batches of several open files are
interleaved, and worker ``i`` of ``w`` takes every ``w``-th batch.  These
operators compute that order as columns, so the assignment can be written
out (``partitionBy("worker")``) or joined to the records.

Random orders are seeded by hashing ``seed:key`` with MD5, so they do not
depend on partitioning, file order or ``rand()`` state; positions come from
the gap-free rank of :mod:`clicktable.operators.vocab`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktable.functions.arrays import pad_right
from clicktable.operators.vocab import rank_in_order


def seeded_key(seed, key: Column, *salts) -> Column:
    """Uniform, reproducible sort key: MD5 of ``seed[:salt...]:key`` plus the key itself.

    The key is appended after a separator so two rows never share a sort
    key, even in the astronomically unlikely case of an MD5 collision.
    """
    parts = [F.lit(str(seed))] + [s if isinstance(s, Column) else F.lit(str(s)) for s in salts] + [key.cast("string")]
    return F.concat(F.md5(F.concat_ws(":", *parts)), F.lit(":"), key.cast("string"))


def shuffle_positions(df: DataFrame, key: str, seed: int = 42, group_cols=(), salts=()) -> DataFrame:
    """Add ``position``: 0-based place of each row in a seeded random order per group."""
    keyed = df.withColumn("_order", seeded_key(seed, F.col(key), *salts))
    ranked = rank_in_order(keyed, list(group_cols), ["_order"], "_rank")
    return ranked.withColumn("position", F.col("_rank") - 1).drop("_order", "_rank")


def train_valid_split(df: DataFrame, key: str, test_size: float = 0.33, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_size * n)`` rows are ``'valid'``.

    The held-out rows are the first of the seeded order, so the choice
    depends only on seed and key.  ``n`` is one count action.
    """
    n = df.count()
    n_valid = math.ceil(round(test_size * n, 9))
    ranked = shuffle_positions(df, key, seed)
    split = F.when(F.col("position") < n_valid, F.lit("valid")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("position")


def repeat_epochs(df: DataFrame, key: str, epochs: int = 5, seed: int = 42) -> DataFrame:
    """One row per (row, epoch) with ``position`` in that epoch's own seeded order."""
    replayed = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    replayed = replayed.withColumn("epoch", F.col("epoch").cast("int"))
    return shuffle_positions(replayed, key, seed, group_cols=["epoch"], salts=[F.col("epoch")])


def epoch_steps(counts: DataFrame, batch: int = 2048, workers: int = 5) -> DataFrame:
    """Steps per worker and epoch: ``floor(max(floor(n / batch) + 1, workers) / workers)``."""
    steps = F.floor(F.greatest(F.floor(F.col("n") / batch) + 1, F.lit(workers)) / workers)
    return counts.select("split", "n", steps.cast("bigint").alias("steps"))


def steps_per_epoch(rows: int, batch: int = 2048, workers: int = 5) -> int:
    """:func:`epoch_steps` for a known number of rows, such as a manifest's."""
    return max(rows // batch + 1, workers) // workers


def assign_batches(records: DataFrame, batch: int = 2048) -> DataFrame:
    """Add ``batch = pos div batch``: consecutive records of one file, never spanning files."""
    return records.withColumn("batch", F.floor(F.col("pos") / batch).cast("bigint"))


def interleave_schedule(batch_counts: list[tuple[str, int]], cycle: int, block: int) -> list[tuple[str, int, int, int]]:
    """Chunks ``(file, first batch, count, first seq)`` of the interleaved stream.

    Files queue in ascending name order and are visited in ``cycle`` slots
    in turn.  A visit to an empty slot opens the next queued file; a visit
    takes up to ``block`` batches; a file that runs out, even before giving
    any batch in this visit, empties its slot and ends the visit.  Works on
    one row per file (batch counts), never on the records themselves.
    """
    queue = sorted(batch_counts)
    slots: list[list | None] = [None] * cycle
    nxt, seq, out, j = 0, 0, [], 0
    while nxt < len(queue) or any(s is not None for s in slots):
        if slots[j] is None and nxt < len(queue):
            name, count = queue[nxt]
            slots[j] = [name, 0, count]
            nxt += 1
        slot = slots[j]
        if slot is not None:
            name, taken, count = slot
            k = min(block, count - taken)
            if k > 0:
                out.append((name, taken, k, seq))
                seq += k
                slot[1] += k
            if k < block:
                slots[j] = None
        j = (j + 1) % cycle
    return out


def interleave_files(batches: DataFrame, cycle: int = 4, block: int = 2048, group_col: str | None = None) -> DataFrame:
    """Add ``seq``, each (file, batch)'s place in the interleaved stream (per group).

    Batch counts per file are aggregated by Spark and collected (one row
    per file); the schedule of chunks is computed from them and joined
    back, so the records never leave the executors.
    """
    spark = batches.sparkSession
    g = [group_col] if group_col else []
    counts = batches.groupBy(*g, "file").agg((F.max("batch") + 1).alias("n")).collect()
    groups: dict = {}
    for r in counts:
        groups.setdefault(r[group_col] if group_col else None, []).append((r["file"], int(r["n"])))
    rows = []
    for key, files in groups.items():
        for name, first, count, seq0 in interleave_schedule(files, cycle, block):
            rows.append((name, first, count, seq0))
    chunks = spark.createDataFrame(rows, "file string, _first bigint, _count bigint, _seq0 bigint")
    cond = (
        (batches["file"] == chunks["file"])
        & (batches["batch"] >= chunks["_first"])
        & (batches["batch"] < chunks["_first"] + chunks["_count"])
    )
    joined = batches.join(chunks, cond).drop(chunks["file"])
    return joined.withColumn("seq", (F.col("_seq0") + F.col("batch") - F.col("_first")).cast("bigint")).drop(
        "_first", "_count", "_seq0"
    )


def assign_shards(stream: DataFrame, workers: int = 5) -> DataFrame:
    """Worker ``seq mod w`` takes the batch as its step ``seq div w``."""
    return stream.withColumns(
        {
            "worker": F.pmod(F.col("seq"), F.lit(workers)).cast("int"),
            "step": F.floor(F.col("seq") / workers).cast("bigint"),
        }
    )


def densify_batch(records: DataFrame, list_cols: list[str], batch_cols=("file", "batch")) -> DataFrame:
    """Right-pad each list to the longest list of the same column in its batch.

    Batches hold at most ``batch`` records, so the window per batch is
    bounded whatever the data size.
    """
    w = Window.partitionBy(*batch_cols)
    cols = []
    for c in records.columns:
        if c in list_cols:
            cols.append(pad_right(F.col(c), F.max(F.size(c)).over(w)).alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*cols)
