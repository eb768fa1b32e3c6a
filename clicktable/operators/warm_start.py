"""Saved click-model weights for vocabularies that were built anew.

A rebuilt vocabulary gives most values other ids.  Weights follow their values:
old and new vocabulary are joined by value, and the old ids lead to the weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.operators.click_table import COLUMNS
from clicktable.operators.click_model import WEIGHTS
from clicktable.operators.scoring import FACTORS


def carry_weights(vocab: DataFrame, earlier: DataFrame, weights: DataFrame) -> DataFrame:
    """``feature, id, old_id, weight, vector`` for every id of ``vocab``.

    ``earlier`` is the vocabulary whose ids ``weights`` has.  Values that it
    lacks have no ``old_id``; without saved weights an id weighs 0.  Saved ids
    that no value of ``vocab`` has are left out.
    """
    old = earlier.select("feature", "value", F.col("id").alias("old_id"))
    saved = weights.dropDuplicates(["feature", "id"]).select("feature", F.col("id").alias("old_id"), "weight", "vector")
    found = vocab.select("feature", "value", "id").join(old, ["feature", "value"], "left").join(saved, ["feature", "old_id"], "left")
    return found.select(
        "feature",
        "id",
        "old_id",
        F.coalesce("weight", F.lit(0.0)).cast("float").alias("weight"),
        F.coalesce("vector", F.array(*[F.lit(0.0)] * FACTORS)).cast("array<float>").alias("vector"),
    )


def as_state(weights: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """Weights by feature and id as a state table of :mod:`click_table`, in which ``offsets`` lay the features end to end."""
    offset = F.create_map(*[x for name, at in offsets.items() for x in (F.lit(name), F.lit(at))])[F.col("feature")]
    values = [F.col("weight"), *[F.col("vector")[k] for k in range(FACTORS)]] + [F.lit(0.0)] * (len(COLUMNS) - WEIGHTS)
    return weights.select((offset + F.col("id")).cast("long").alias("index"), *[v.cast("double").alias(c) for v, c in zip(values, COLUMNS)])
