"""Examples that another set holds too.

Two examples are the same if trainers read the same ids from them.  The record of
an example's trained features makes one digest, so sets of any size are compared by a
grouped count and a join of short keys.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.operators.scoring import wide_batch
from clicktable.session import ship_package, staged
from clicktable.sources import examples
from clicktable.spec import SPARSE, VARLEN, FeatureSpec

#: Contents that make up at least one in so many examples are joined without a shuffle; there can't be more of them.
FREQUENT = 1000


def with_content(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Encoded rows with ``_same``, a digest of their trained features; label, keys and untrained features don't count."""
    ship_package(rows.sparkSession)
    names, columns = spec.trained(), rows.columns

    def apply(batches):
        for batch in batches:
            records = examples.encode(wide_batch(batch, spec, names, []))
            digests = [sha256(record).digest() for record in records.to_pylist()]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | {"_same": pa.array(digests, pa.binary())})

    return rows.mapInArrow(apply, ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + ", _same binary")


def count_seen(checked: DataFrame, known: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``checked`` examples with ``seen``, how many rows of ``known`` are the same example, and ``seen_clicks``, how many of those have a label above 0.

    Both are encoded with the same vocabularies.  Repeated rows count each time.
    Examples without any value, which may be a large part of all, are as good as others.
    """
    known = with_content(known.select("label", *[c for c in (SPARSE, VARLEN) if c in known.columns]), spec)
    counts = known.groupBy("_same").agg(F.count("*").alias("seen"), F.count_if(F.col("label") > 0).alias("seen_clicks"))
    counts = staged(counts, "known-examples")
    rows = staged(with_content(checked, spec), "checked-digests")
    own = staged(rows.groupBy("_same").agg(F.count("*").alias("_n")), "own-examples")
    total = own.agg(F.sum("_n")).first()[0] or 0
    frequent = F.broadcast(staged(own.filter(F.col("_n") * FREQUENT >= total).select("_same").join(counts, "_same", "left"), "frequent-examples"))
    others = rows.join(frequent, "_same", "left_anti").join(counts, "_same", "left")
    return rows.join(frequent, "_same").unionByName(others).drop("_same").na.fill(0, ["seen", "seen_clicks"])
