from pyspark.sql import functions as F

from clicktable.operators import batching
from clicktable.plans import click_logs
from clicktable.sources import tfrecord


def brute_interleave(files, cycle, block):
    """Slot-by-slot simulation, one batch at a time."""
    queue = sorted(files)
    slots = [None] * cycle
    out, j = [], 0
    while queue or any(slots):
        if slots[j] is None and queue:
            name, n = queue.pop(0)
            slots[j] = [name, 0, n]
        if slots[j] is not None:
            taken = 0
            while taken < block and slots[j][1] < slots[j][2]:
                out.append((slots[j][0], slots[j][1]))
                slots[j][1] += 1
                taken += 1
            if taken < block:
                slots[j] = None
        j = (j + 1) % cycle
    return out


def expand(chunks):
    return [(f, first + k) for f, first, n, _ in sorted(chunks, key=lambda c: c[3]) for k in range(n)]


def test_interleave_schedule_matches_simulation():
    cases = [([("a", 3), ("b", 1), ("c", 4), ("d", 2), ("e", 5)], 2, 2), ([("a", 2), ("b", 2), ("c", 2)], 4, 1),
             ([("a", 4), ("b", 4)], 2, 2), ([("x", 1)], 4, 2048)]
    for files, cycle, block in cases:
        assert expand(batching.interleave_schedule(files, cycle, block)) == brute_interleave(files, cycle, block)


def test_round_robin_with_block_one():
    order = expand(batching.interleave_schedule([("a", 2), ("b", 2)], 2, 1))
    assert order == [("a", 0), ("b", 0), ("a", 1), ("b", 1)]


def test_shuffle_positions_independent_of_partitioning(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = batching.shuffle_positions(df, "k", 7).collect()
    b = batching.shuffle_positions(df.repartition(13), "k", 7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r["position"] for r in a) == list(range(1000))
    c = batching.shuffle_positions(df, "k", 8).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_split_size(spark):
    df = spark.range(1001).withColumnRenamed("id", "k")
    s = batching.train_valid_split(df, "k", 0.33, 42)
    assert s.filter(F.col("split") == "valid").count() == 331


def test_order_of_batches_reads_shards_once(spark, sf001):
    def reads(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count(tfrecord.FORMAT)

    assert reads(click_logs.assign_shards(spark, sf001)) == 0
    assert reads(click_logs.training_records(spark, sf001)) == 2  # one for each split
