import os
import struct

import pyarrow as pa
import pytest

from clicktable.sources import examples, tfrecord
from clicktable.sources.crc32c import crc32c, mask
from clicktable.sources.example_proto import Example


def test_crc32c_check_value():
    assert crc32c(b"123456789") == 0xE3069283


def test_example_bytes_by_hand():
    ex = Example()
    ex.features.feature["a"].int64_list.value.append(-1)
    # Features(1) > entry(1) > key(1)="a", value(2) > Feature > int64_list(3) > packed value(1): ten 0xff.. bytes
    want = bytes.fromhex("0a150a130a0161120e1a0c0a0affffffffffffffffff01")
    assert ex.SerializeToString() == want


def test_round_trip_and_checks(spark, tmp_path):
    # made-up rows for the test, including an empty list, a negative id and non-ASCII text
    df = spark.createDataFrame(
        [(1, "train", {"f1": -3}, {"f51": []}), (2, "välid", {"f1": 0}, {"f51": [5, 0]})],
        "line_id long, split string, sparse map<string,bigint>, varlen map<string,array<bigint>>",
    )
    out = str(tmp_path / "recs")
    tfrecord.write_tfrecords(df.repartition(2), out)
    assert sorted(os.listdir(out)) == ["part-00000.tfrecords", "part-00001.tfrecords"]
    back = tfrecord.read_tfrecords(spark, out, "line_id long, split string, f1 long, f51 array<long>")
    assert sorted(map(tuple, back.collect())) == [(1, "train", -3, []), (2, "välid", 0, [5, 0])]
    with pytest.raises(FileExistsError):
        tfrecord.write_tfrecords(df, out)
    with pytest.raises(Exception, match="lacks the required feature"):
        tfrecord.read_tfrecords(spark, out, "line_id long, nothing long").collect()


def test_corrupt_files(spark, tmp_path):
    payload = Example().SerializeToString() + b"\x0a\x00"
    length = struct.pack("<Q", len(payload))
    good = length + struct.pack("<I", int(mask(__import__("numpy").array([crc32c(length)], dtype="uint32"))[0]))
    good += payload + struct.pack("<I", int(mask(__import__("numpy").array([crc32c(payload)], dtype="uint32"))[0]))
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "ok.tfrecords").write_bytes(good)
    (folder / "empty.tfrecords").write_bytes(b"")
    assert tfrecord.read_tfrecords(spark, str(folder), "x array<long>").count() == 1
    flipped = bytearray(good)
    flipped[14] ^= 1
    (folder / "flip.tfrecords").write_bytes(bytes(flipped))
    with pytest.raises(Exception, match="flip.tfrecords: record 0 fails its checksum"):
        tfrecord.read_tfrecords(spark, str(folder), "x array<long>").collect()
    os.remove(folder / "flip.tfrecords")
    (folder / "cut.tfrecords").write_bytes(good[:-3])
    with pytest.raises(Exception, match="cut.tfrecords: record 0 is truncated"):
        tfrecord.read_tfrecords(spark, str(folder), "x array<long>").collect()


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(30_000).selectExpr("id AS x", "sequence(0, id % 5) AS list").coalesce(1)
    for name, span in (("whole", 1 << 30), ("parts", 100_000)):
        tfrecord.write_tfrecords(rows, str(tmp_path / name), span=span)
    read = lambda name: tfrecord.read_tfrecords(spark, str(tmp_path / name), "x long, list array<long>", pos_column="pos")
    assert read("whole").rdd.getNumPartitions() == 1 < read("parts").rdd.getNumPartitions()
    assert os.listdir(tmp_path / "parts") == ["part-00000.tfrecords"] and not (tmp_path / "whole.index").exists()
    assert sorted(map(tuple, read("parts").collect())) == sorted(map(tuple, read("whole").collect()))
    assert read("parts").filter("x != pos").count() == 0
    # Notes on an earlier file don't mislead, nor do those of a folder that was replaced.
    tfrecord.write_tfrecords(rows.limit(10), str(tmp_path / "parts"), mode="overwrite", files=1)
    assert read("parts").count() == 10
    tfrecord.write_tfrecords(rows.repartition(2), str(tmp_path / "parts"), mode="overwrite", span=100_000)
    tfrecord.write_tfrecords(rows, str(tmp_path / "parts"), mode="overwrite", span=100_000)
    assert read("parts").filter("x != pos").count() == 0 and read("parts").count() == 30_000


def test_rows_are_framed_one_by_one():
    batch = pa.RecordBatch.from_pydict({"a": pa.array([1, None, 300]), "b": pa.array([[1, 2], [], None])})
    payloads = examples.encode(batch).to_pylist()
    framed = [r for b in tfrecord.framed_batches([batch.slice(0, 2), batch.slice(2)]) for r in b.column("record").to_pylist()]
    assert framed == [tfrecord.frame_records([p]) for p in payloads]
