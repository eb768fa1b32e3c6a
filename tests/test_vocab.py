from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktable.operators import vocab
from clicktable.operators.numbering import placed
from clicktable.plans import click_logs


def test_rank_matches_row_number(spark):
    values = [str(v) for v in [0, 1, 10, 100, 11, 19, 2, 200, 9, 90, 999, 5, 55, 555]]
    rows = [(f, v) for f in ("fa", "fb") for v in values] + [("fc", "7")]
    df = spark.createDataFrame(rows, "feature string, value string")
    got = vocab.rank_in_order(df, ["feature"], ["value"], "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("feature").orderBy("value")).cast("bigint"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_values_that_begin_alike_spread_over_all_tasks(spark):
    values = spark.range(1_000_000).select(F.lit("f1").alias("feature"), F.concat(F.lit("12345678"), F.lpad("id", 7, "0")).alias("value"))
    sizes = [r["count"] for r in placed(values, ["feature"], ["value"]).groupBy("_part").count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 2 * sum(sizes) / len(sizes)
    ranked = vocab.rank_in_order(values, ["feature"], ["value"], "r")
    assert ranked.filter(F.col("r") != F.right("value", F.lit(7)).cast("long") + 1).count() == 0 and ranked.count() == 1_000_000


def test_vocab_laws(spark, odd):
    ex, spec = click_logs.wide_examples(spark, odd)
    v = vocab.examples_vocab(ex, spec)
    stats = v.groupBy("feature").agg(
        F.count("*").alias("n"), F.max("id").alias("mx"), F.countDistinct("id").alias("d"),
        F.sum(F.when(F.col("value") == "0", 1).otherwise(0)).alias("zeros"),
        F.min(F.when(F.col("value") == "0", F.col("id"))).alias("zero_id"),
    ).collect()
    assert len(stats) == len(spec.features)
    for r in stats:
        assert r["n"] == r["d"] == r["mx"] + 1 and r["zeros"] == 1 and r["zero_id"] == 0


def test_global_rank_gap_free(spark, odd):
    ex, spec = click_logs.wide_examples(spark, odd)
    g = vocab.global_rank(vocab.distinct_values(ex, spec))
    n = g.count()
    assert g.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first() == (1, n, n)
    first = g.orderBy("rank").first()
    assert (first["feature"], first["value"]) == sorted((r["feature"], r["value"]) for r in g.collect())[0]
