"""Datasets that grow, against ids worked out in plain Python; all log lines are made up for these tests."""

import json
from pathlib import Path

import pytest

from clicktable.plans.deliveries import GrowingDataset
from clicktable.plans.prepare import prepare_dataset
from clicktable.sources import tfrecord
from clicktable.spec import FeatureSpec

SPEC = FeatureSpec.build([1, 2], {51: 3})
SLOT = 1 << 54
LINES = "line_id long, split string, file_name string, line_no long, line string"
OLD = [{1: [42], 51: [7, 3]}, {1: [9], 2: [5]}, {1: [100]}]
NEW = [{1: [42], 51: [3, 8, 30, 8]}, {1: [10], 2: [77]}, {1: [10], 2: [77]}, {}, {1: [9000], 2: [5]}]


def lines(spark, examples, first, split):
    text = ["h 1 | " + " ".join(str(slot * SLOT + v) for slot, values in e.items() for v in values) for e in examples]
    rows = [(first + i, split, "f", i, t) for i, t in enumerate([*text, "no pipe"])]
    return spark.createDataFrame(rows + rows[1:2], LINES)


def grown_ids(known, values):
    new = sorted({str(v) for v in values} - known.keys() - {"0"})
    return known | {v: max(known.values()) + i for i, v in enumerate(new, 1)}


def expected_vocab():
    found = {}
    for slot in (1, 2, 51):
        found[f"f{slot}"] = {"0": 0}
        for part in (OLD, NEW):
            found[f"f{slot}"] = grown_ids(found[f"f{slot}"], [v for e in part for v in e.get(slot, [])])
    return found


def contents(folder):
    return {p: p.read_bytes() for p in Path(folder).rglob("*") if p.is_file()}


@pytest.fixture
def dataset(spark, tmp_path):
    found = GrowingDataset(spark, str(tmp_path / "data"))
    found.begin(prepare_dataset(lines(spark, OLD, 0, "train"), SPEC, str(tmp_path / "data" / "first"), shards={"train": 2, "valid": 2}))
    return found


def test_ids_and_shards_stay(spark, dataset, tmp_path):
    before, old = contents(tmp_path / "data" / "first"), {(r.feature, r.value): r.id for r in dataset.vocab().collect()}
    encoded = dataset.extend(lines(spark, NEW, 10, "valid"), SPEC, "monday", shards=2)
    assert contents(tmp_path / "data" / "first") == before
    vocab, want = {(r.feature, r.value): r.id for r in dataset.vocab().collect()}, expected_vocab()
    assert old.items() <= vocab.items() and vocab == {(f, v): i for f, own in want.items() for v, i in own.items()}
    got = sorted((r.line_id, r.sparse["f1"], r.sparse["f2"], tuple(r.varlen["f51"])) for r in encoded.collect())
    one = lambda slot, e: want[f"f{slot}"][str(e.get(slot, [0])[-1])]
    rows = []
    for i, e in [*enumerate(NEW), (1, NEW[1])]:
        ids = [want["f51"][str(v)] for v in e.get(51, [0])]
        rows.append((10 + i, one(1, e), one(2, e), tuple(ids + [0] * (3 - len(ids)))))
    assert got == sorted(rows)

    manifest = json.loads((tmp_path / "data" / "manifest.json").read_text())
    assert manifest == [{f: max(want[f].values()) for f in ("f1", "f2")}, {"f51": max(want["f51"].values())}, {"f51": 3}, 4, 6]
    records = [tfrecord.read_tfrecords(spark, path, "line_id long").count() for path in dataset.shards("valid")]
    assert records == [0, 6] and len(dataset.shards("train")) == 1
    assert spark.read.parquet(dataset.log()[1]["quarantine"]).count() == 1


def test_reruns_add_nothing_twice(spark, dataset, monkeypatch):
    delivery = lines(spark, NEW, 10, "valid")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopping:
        stopping.setattr(GrowingDataset, "commit", stop)
        with pytest.raises(RuntimeError):
            dataset.extend(delivery, SPEC, "monday", shards=2)
    assert len(dataset.log()) == 1 and len(dataset.shards("valid")) == 1
    first = dataset.extend(delivery, SPEC, "monday", shards=2).count()
    log, vocab = dataset.log(), dataset.vocab().count()
    assert dataset.extend(delivery, SPEC, "monday", shards=2).count() == first
    assert dataset.log() == log and dataset.vocab().count() == vocab
    # The same lines as another delivery hold no new value.
    dataset.extend(delivery, SPEC, "tuesday", shards=2)
    assert dataset.vocab().count() == vocab and dataset.log()[-1]["manifest"][:3] == log[-1]["manifest"][:3]
    assert dataset.log()[-1]["manifest"][4] == 12
    with pytest.raises(FileExistsError):
        dataset.begin(None)
