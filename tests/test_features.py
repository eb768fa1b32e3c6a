"""Hashed positions, feature profiles and restored values; all rows are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktable.operators import encode
from clicktable.plans import click_logs
from clicktable.spec import FeatureSpec

SPEC = FeatureSpec.build([1, 2], {51: 3}, untrained_slots=[2])
EXAMPLES = "line_id long, split string, label long, f1 string, f2 string, f51 array<string>"
ROWS = [
    (1, "train", 1, "42", "5", ["7", "0", "3", "3"]),
    (2, "train", 0, "0", "0", ["0"]),
    (3, "valid", 0, "9", "0", ["8", "8", "6", "3"]),
    (3, "valid", 0, "9", "0", ["8", "8", "6", "3"]),
    (4, "valid", 1, "42", "0", ["3"]),
]


def test_restored_values_equal_the_padded_examples(spark, odd):
    examples, spec = click_logs.wide_examples(spark, odd)
    value = {name: F.col(name) for name in spec.sparse}
    for name in spec.varlen:
        missing = F.greatest(F.lit(spec.pad_length[name]) - F.size(name), F.lit(0))
        value[name] = F.array_join(F.concat(name, F.array_repeat(F.lit("0"), missing)), " ")
    want = examples.select("split", "label", *[value[name].alias(name) for name in spec.features])
    restored = click_logs.restore_raw_values(spark, odd)
    columns = [F.col("sparse")[name].alias(name) for name in spec.sparse] + [F.array_join(F.col("varlen")[name], " ").alias(name) for name in spec.varlen]
    got = restored.select("split", "label", *columns).select(want.columns)
    digest = lambda df: sorted(r[0] for r in df.select(F.xxhash64("*")).collect())
    assert digest(got) == digest(want) != []


def test_an_id_without_a_value_fails(spark):
    ids = spark.createDataFrame([(1, "train", 1, 1, 0, [2, 0])], "line_id long, split string, label long, f1 long, f2 long, f51 array<long>")
    vocab = spark.createDataFrame([("f1", "42", 1), ("f51", "7", 1)], "feature string, value string, id long")
    with pytest.raises(Exception, match="missing from vocabulary: f51=2"):
        encode.restore_examples(ids, SPEC, vocab).collect()
