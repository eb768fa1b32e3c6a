"""Per-feature vocabularies as distributed tables.

A vocabulary maps every distinct value of a feature to a gap-free id in
ascending binary string order (``'10' < '42' < '9'``), with ``'0'`` reserved
as id 0.  Values are counted with partial aggregates, and ids come from sorted
ranges (see :func:`rank_in_order`), so that even a feature with tens of millions
of values is spread over many tasks.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.operators.numbering import numbered, placed
from clicktable.operators.parse import wide_batches
from clicktable.session import ship_package, staged
from clicktable.spec import SPARSE, VARLEN, FeatureSpec

def count_batches(names: list[tuple[str, str]]):
    """Arrow function that counts each feature's values of a batch."""

    def apply(batches):
        for batch in batches:
            for name, kind in names:
                column = batch.column(name)
                found = pc.value_counts(column if kind == SPARSE else pc.list_flatten(column))
                if len(found):
                    alike = {c: pa.repeat(pa.scalar(x), len(found)) for c, x in (("feature", name), ("kind", kind))}
                    yield pa.RecordBatch.from_pydict(alike | {"value": found.field("values").cast(pa.string()), "n": found.field("counts")})

    return apply


def value_counts(examples: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN)) -> DataFrame:
    """``feature, kind, value, n``: occurrences of every distinct value of wide or numbered examples.

    Values are counted in Arrow batches first, so one repeated on millions of
    lines leaves a task once for each batch, not once for each line.
    """
    names = [(f, spec.kinds[f]) for f in spec.features if spec.kinds[f] in kinds]
    ship_package(examples.sparkSession)
    rows, wide = wide_batches(examples, spec, [f for f, _ in names], [])
    count = count_batches(names)
    counts = rows.mapInArrow(lambda batches: count(wide(batches)), "feature string, kind string, value string, n long")
    return counts.groupBy("feature", "kind", "value").agg(F.sum("n").alias("n"))


def distinct_values(examples: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN)) -> DataFrame:
    """Every distinct ``(feature, kind, value)``."""
    return value_counts(examples, spec, kinds).drop("n")


def rank_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str], rank_col: str = "rank") -> DataFrame:
    """Gap-free 1-based rank of rows within ``group_cols`` by ``order_cols``; group columns must not be null.

    Sampled splitters deal the sorted rows out over all tasks, however alike
    their values begin, so no task holds a whole group.  ``df`` is read twice.
    """
    ranked = numbered(placed(df, group_cols, order_cols), group_cols, order_cols, "_at")
    return ranked.withColumn(rank_col, (F.col("_at") + 1).cast("bigint")).drop("_at")


def fit_vocab(values: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN)) -> DataFrame:
    """Vocabulary ``feature, kind, value, id`` from distinct ``(feature, kind, value)`` rows.

    ``'0'`` is id 0 for every declared feature of these kinds, present even
    when no row holds it; other values get 1..N in binary string order.
    """
    kept = F.col("kind").isin(list(kinds)) & (F.col("value") != "0")
    ranked = rank_in_order(values.filter(kept).select("feature", "kind", "value"), ["feature"], ["value"], "id")
    reserved = [(f, spec.kinds[f], "0", 0) for f in spec.features if spec.kinds[f] in kinds]
    zeros = values.sparkSession.createDataFrame(reserved, "feature string, kind string, value string, id bigint")
    return ranked.select(*zeros.columns).unionByName(zeros)


def examples_vocab(examples: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN)) -> DataFrame:
    """Vocabulary of every feature of these kinds, over all values of wide examples."""
    return fit_vocab(staged(distinct_values(examples, spec, kinds), "values"), spec, kinds)


def global_rank(values: DataFrame) -> DataFrame:
    """One gap-free index over all ``(feature, value)`` rows, sorted by feature then value."""
    return rank_in_order(staged(values.select("feature", "value"), "values"), [], ["feature", "value"], "rank").select("feature", "value", "rank")


def vocab_sizes(vocab: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``feature, kind, max_id, rows`` for every declared feature (rows = max_id + 1)."""
    spark = vocab.sparkSession
    maxima = vocab.groupBy("feature").agg(F.max("id").alias("max_id"))
    declared = spark.createDataFrame([(f, spec.kinds[f]) for f in spec.features], "feature string, kind string")
    return declared.join(F.broadcast(maxima), "feature", "left").select(
        "feature",
        "kind",
        F.coalesce(F.col("max_id"), F.lit(0)).cast("bigint").alias("max_id"),
        (F.coalesce(F.col("max_id"), F.lit(0)) + 1).cast("bigint").alias("rows"),
    )

