import os

import pytest
from clicktable.plans import prepare
from clicktable.sources import files, tfrecord
from clicktable.spec import FeatureSpec


def test_names_and_patterns(tmp_path):
    for name in ("a.tfrecords", "b.tfrecords", "c.txt", ".hidden.tfrecords"):
        (tmp_path / name).write_bytes(b"")
    uri = f"file://{tmp_path}"
    assert files.find(uri, ".tfrecords") == [f"{uri}/a.tfrecords", f"{uri}/b.tfrecords"]
    assert files.find(f"{tmp_path}/*.txt", ".tfrecords") == [f"{tmp_path}/c.txt"]
    assert files.find(f"{uri}/c.txt", ".tfrecords") == [f"{uri}/c.txt"]
    assert files.names(f"{uri}/none") == [] and files.find(f"{uri}/none", ".tfrecords") == []


def test_records_by_uri_replace_earlier_ones(spark, tmp_path):
    uri = f"file://{tmp_path}/records"
    for rows in (range(5), range(10, 14)):
        tfrecord.write_tfrecords(spark.createDataFrame([(i,) for i in rows], "x long"), uri, mode="overwrite", files=3)
    back = tfrecord.read_tfrecords(spark, uri, "x long", file_column="file").collect()
    assert sorted(r["x"] for r in back) == [10, 11, 12, 13]
    assert {r["file"] for r in back} <= {f"records/part-0000{i}.tfrecords" for i in range(3)}
    assert os.listdir(tmp_path) == ["records"]
    # With fewer files, the new folder takes the old one's place, and the old one is kept.
    tfrecord.write_tfrecords(spark.createDataFrame([(1,)], "x long"), uri, mode="overwrite", files=2)
    assert sorted(os.listdir(tmp_path / "records")) == ["part-00000.tfrecords", "part-00001.tfrecords"]
    assert [r["x"] for r in tfrecord.read_tfrecords(spark, uri, "x long").collect()] == [1]
    old = [name for name in os.listdir(tmp_path) if name != "records"]
    assert len(old) == 1 and len(os.listdir(tmp_path / old[0])) == 3


def test_manifest_by_uri(spark, tmp_path):
    spec = FeatureSpec.build([1], {51: 3})
    for n in (7, 8):
        prepare.write_manifest(f"file://{tmp_path}/m/manifest.json", [("f1", "sparse", 4), ("f51", "varlen", 2)], spec, n, 1)
    row = prepare.read_manifest(spark, f"{tmp_path}/m/manifest.json").first()
    assert tuple(row) == ({"f1": 4}, {"f51": 2}, {"f51": 3}, 8, 1)
    assert os.listdir(tmp_path / "m") == ["manifest.json"]
