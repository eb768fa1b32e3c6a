"""Weights that follow their values to new ids; vocabularies and weights are made up for these tests."""

import pytest

from clicktable.operators import encode, vocab, warm_start
from clicktable.session import staged


def test_weights_follow_their_values(spark):
    schema = "feature string, value string, id long"
    old = spark.createDataFrame([("f1", "0", 0), ("f1", "30", 1), ("f1", "40", 2), ("f2", "30", 1)], schema)
    new = spark.createDataFrame([("f1", "0", 0), ("f1", "20", 1), ("f1", "30", 2), ("f1", "40", 3)], schema)
    saved = [("f1", 0, 0.5, [1.0, 2.0, 3.0, 4.0]), ("f1", 1, 0.25, [1.0] * 4), ("f1", 1, 0.25, [1.0] * 4), ("f1", 9, 9.0, [9.0] * 4), ("f2", 1, 2.0, [2.0] * 4)]
    weights = spark.createDataFrame(saved, "feature string, id long, weight float, vector array<float>")
    carried = warm_start.carry_weights(new, old, weights)
    assert sorted(map(tuple, carried.collect())) == [
        ("f1", 0, 0, 0.5, [1.0, 2.0, 3.0, 4.0]), ("f1", 1, None, 0.0, [0.0] * 4), ("f1", 2, 1, 0.25, [1.0] * 4), ("f1", 3, 2, 0.0, [0.0] * 4),
    ]
    state = {r["index"]: (r["s0"], r["s4"], r["s5"]) for r in warm_start.as_state(carried, {"f1": 10}).collect()}
    assert state == {10: (0.5, 4.0, 0.0), 11: (0.0, 0.0, 0.0), 12: (0.25, 1.0, 0.0), 13: (0.0, 0.0, 0.0)}
