"""What a saved click model loses without each of its features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktable.operators.deep import Tower, sigmoid, terms
from clicktable.operators.metrics import EPSILON
from clicktable.operators.scoring import FACTORS, with_weights
from clicktable.spec import SPARSE, FeatureSpec

#: Stands for all features together in a task's sums.
ALL = -1


def losses(score: np.ndarray, clicked: np.ndarray) -> np.ndarray:
    """Each example's cross-entropy, its probability clipped as in :func:`metrics.logloss`."""
    p = np.clip(score, EPSILON, 1 - EPSILON)
    return -np.log(np.where(clicked, p, 1 - p))


def absent_weights(spec: FeatureSpec, weights: DataFrame) -> np.ndarray:
    """What each trained feature adds where it has no value (features x (weight, factors)): id 0's weights if sparse, nothing if a list."""
    names = spec.trained()
    found = np.zeros((len(names), 1 + FACTORS))
    sparse = [name for name in names if spec.kinds[name] == SPARSE]
    rows = weights.filter((F.col("id") == 0) & F.col("feature").isin(sparse)).dropDuplicates(["feature"])
    for r in rows.select("feature", "weight", "vector").collect():  # one row per feature
        found[names.index(r["feature"])] = [r["weight"], *r["vector"]]
    return found


def loss_sums(absent: np.ndarray, tower: Tower, bias: float):
    """Function of a block that adds up, for each feature, the examples that have a value for it and how much their loss grows without it."""

    def sums(clicked: pa.Array, linear: np.ndarray, vectors: np.ndarray, filled: np.ndarray) -> pa.Table:
        clicked, grown = clicked.to_numpy(zero_copy_only=False), np.zeros(len(absent))
        own = losses(sigmoid(sum(terms(linear, vectors, tower, bias))), clicked)
        for f in np.flatnonzero(filled.any(axis=0)):
            rows = np.flatnonzero(filled[:, f])  # the others' scores stay as they are
            less, others = linear[rows], vectors[rows]
            less[:, f], others[:, f] = absent[f, 0], absent[f, 1:]
            grown[f] = (losses(sigmoid(sum(terms(less, others, tower, bias))), clicked[rows]) - own[rows]).sum()
        return pa.table({"f": np.append(np.arange(len(absent)), ALL), "n": np.append(filled.sum(axis=0), len(own)), "loss": np.append(grown, own.sum())})

    return sums


def feature_worth(encoded: DataFrame, spec: FeatureSpec, weights: DataFrame, tower: Tower, bias: float = 0.0) -> DataFrame:
    """``feature, filled, logloss, logloss_without`` for every trained feature.

    The model isn't trained again: examples are scored as if none had a value for
    the feature.  Their weights are joined once for all features.  Both losses
    are null if there are no examples.
    """
    names = spec.trained()
    rows = encoded.withColumn("_clicked", F.coalesce(F.col("label") > 0, F.lit(False)))
    sums = with_weights(rows, spec, weights, "_clicked", loss_sums(absent_weights(spec, weights), tower, bias), "f long, n long, loss double")
    sums = {r["f"]: r for r in sums.groupBy("f").agg(F.sum("n").alias("n"), F.sum("loss").alias("loss")).collect()}  # one row per feature
    examples, loss = (sums[ALL]["n"], sums[ALL]["loss"]) if sums else (0, 0.0)
    mean = lambda total: total / examples if examples else None
    out = [(name, sums[f]["n"] if sums else 0, mean(loss), mean(loss + (sums[f]["loss"] if sums else 0.0))) for f, name in enumerate(names)]
    return encoded.sparkSession.createDataFrame(out, "feature string, filled long, logloss double, logloss_without double")
