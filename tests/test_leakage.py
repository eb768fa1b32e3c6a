"""Examples that both splits hold, against plain counting; the made-up rows repeat, and lack values."""

from collections import Counter

from clicktable.operators.leakage import count_seen, with_content
from clicktable.plans import click_logs
from clicktable.spec import FeatureSpec

SPEC = FeatureSpec.build([1, 9], {5: 3}, untrained_slots=[9])
SCHEMA = "line_id long, label long, sparse map<string,bigint>, varlen map<string,array<bigint>>"


def row(line_id, label, f1, f9, f5):
    return line_id, label, {"f1": f1, "f9": f9}, {"f5": f5}


def test_same_ids_in_the_same_order_are_the_same_example(spark):
    known = [row(1, 1, 4, 1, [1, 2, 0]), row(1, 1, 4, 1, [1, 2, 0]), row(2, 0, 4, 2, [1, 2, 0]), row(3, 3, 0, 0, [0, 0, 0]), row(4, 0, 5, 0, [7, 0, 0])]
    own = [row(10, 0, 4, 9, [1, 2, 0]), row(11, 1, 4, 1, [2, 1, 0]), row(12, 0, 0, 5, [0, 0, 0]), row(12, 0, 0, 5, [0, 0, 0]), row(13, 0, 4, 1, [1, 2, 0, 0])]
    # So many that no single content is frequent, and one that is.
    own += [row(100 + i, 0, 100 + i, 0, [0, 0, 0]) for i in range(3000)]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (own, known)]
    found = {(r["line_id"], r["seen"], r["seen_clicks"]) for r in count_seen(*frames, SPEC).filter("line_id < 100").collect()}
    assert found == {(10, 3, 2), (11, 0, 0), (12, 1, 1), (13, 0, 0)}
    assert count_seen(*frames, SPEC).count() == len(own)
    assert count_seen(frames[0], frames[1].limit(0), SPEC).filter("seen = 0").count() == len(own)
    assert count_seen(frames[0].limit(0), frames[1], SPEC).count() == 0


def test_digest_of_the_trained_features(spark):
    rows = [row(1, 1, 4, 1, [1, 2, 0]), (2, 0, {"f9": 7, "f1": 4}, {"f5": [1, 2, 0]}), row(3, 1, 4, 1, [1, 2]), row(4, 1, 5, 1, [1, 2, 0])]
    found = [r["_same"] for r in with_content(spark.createDataFrame(rows, SCHEMA), SPEC).orderBy("line_id").collect()]
    assert found[0] == found[1] and len(set(found)) == 3


def test_valid_rows_of_a_log(spark, odd):
    _, spec = click_logs.load(spark, odd)
    rows = click_logs.prepare_ctr_dataset(spark, odd).collect()
    key = lambda r: tuple(r["sparse"][f] if f in r["sparse"] else tuple(r["varlen"][f]) for f in spec.trained())
    seen = Counter(key(r) for r in rows if r["split"] == "train")
    clicks = Counter(key(r) for r in rows if r["split"] == "train" and r["label"] > 0)
    want = sorted((r["line_id"], r["label"], seen[key(r)], clicks[key(r)]) for r in rows if r["split"] == "valid")
    assert sorted(map(tuple, click_logs.find_split_leakage(spark, odd).collect())) == want
