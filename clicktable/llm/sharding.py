"""Put documents into shards that are equal in bytes, words and rows at once.

Vector bin packing: every group of equal texts has a vector of three sizes,
and goes to the shard whose residual capacity has the largest dot product with
it.  Only groups that matter on their own are placed one by one; the many small
ones are packed in a fixed number of bundles.  What the driver places is
therefore bounded, however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.words import word_count
from clicktable.operators.numbering import numbered, placed
from clicktable.session import staged
from clicktable.sources.tables import read_table

SIZES = ["size", "_words", "_one"]
TEXT = ["_text1", "_text2"]


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector (rows; sizes as parts of a shard's capacity), largest first.

    Where a vector fits no shard any more, it goes where the fullest size has most room.
    """
    residual, chosen = np.ones((shards, vectors.shape[1])), np.zeros(len(vectors), int)
    for i in np.argsort(-vectors.max(axis=1), kind="stable"):
        room = (residual - vectors[i]).min(axis=1)
        fits = room >= 0
        chosen[i] = np.argmax(np.where(fits, residual @ vectors[i], -1)) if fits.any() else np.argmax(room)
        residual[chosen[i]] -= vectors[i]
    return chosen


def shard(docs: DataFrame, shards: int = 8, bundles: int = 4096, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, ``size`` (UTF-8 bytes of the text and one), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0).

    Equal texts share a shard, unless their group exceeds half a shard in any
    size: then it is split by id into sixteenths of a shard, which spread evenly.  Null texts count as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id).alias("_id"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        word_count(F.col(text)).alias("_words"),
        F.lit(1).cast("long").alias("_one"),
        F.crc32(whole).alias("text_crc32"),
        F.xxhash64(whole).alias("_text1"),
        F.xxhash64(F.lit(1), whole).alias("_text2"),
    )
    rows = staged(rows, "shard-sizes")
    total = rows.agg(*[F.sum(c).alias(c) for c in SIZES]).first()
    capacity = [max(1, total[c] or 0) / shards for c in SIZES]
    # A group above 1/256 of a shard is placed alone: at most 3 * 256 * shards of them.
    part = F.greatest(*[F.col(c) / F.lit(full) for c, full in zip(SIZES, capacity)])
    large = rows.groupBy(*TEXT).agg(*[F.sum(c).alias(c) for c in SIZES]).filter(part > 1 / 256).collect()
    shares = [(g, max(g[c] / full for c, full in zip(SIZES, capacity))) for g in large]
    pieces = [(g, 1 if share <= 0.5 else int(np.ceil(16 * share))) for g, share in shares]
    spark = docs.sparkSession
    split = spark.createDataFrame([(g["_text1"], g["_text2"], n) for g, n in pieces], "_text1 long, _text2 long, _pieces int")
    rows = rows.join(F.broadcast(split), TEXT, "left")
    alone = F.col("_pieces").isNotNull()
    rows = rows.withColumns({
        "_key1": F.when(alone, F.col("_text1")).otherwise(F.pmod("_text1", F.lit(bundles))),
        "_key2": F.when(alone, F.col("_text2")).otherwise(F.lit(0).cast("long")),
        "_piece": F.when(alone, F.pmod(F.xxhash64("_id"), F.col("_pieces"))).otherwise(F.lit(-1)).cast("int"),
    }).drop("_pieces", *TEXT)
    key = ["_key1", "_key2", "_piece"]
    loads = rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in SIZES]).orderBy(*key).collect()
    chosen = place(np.array([[g[c] for c in SIZES] for g in loads], float).reshape(-1, 3) / capacity, shards)
    where = spark.createDataFrame([(*(g[k] for k in key), int(s)) for g, s in zip(loads, chosen)], "_key1 long, _key2 long, _piece int, shard int")
    ranges = placed(rows.join(F.broadcast(where), key).select("_id", "size", "text_crc32", "shard"), ["shard"], ["_id"])
    return numbered(ranges, ["shard"], ["_id"], "slot").withColumnRenamed("_id", id)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    found = shard(read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
