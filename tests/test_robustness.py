"""Odd and large inputs, and jobs that run twice; all rows are made up for these tests."""

import struct

import pytest
from pyspark.sql import functions as F

from clicktable.operators import requests
from clicktable.operators.numbering import dealt_evenly
from clicktable.operators.parse import with_parse
from clicktable.plans import prepare
from clicktable.sources import tfrecord
from clicktable.sources.csv import read_csv_back, scan_csv, sink_csv


def test_lines_of_many_tokens(spark):
    many = "1 " * 100_000
    rows = [(1, f"head 1 | {many}"), (2, f"head 0 | {many}12x"), (3, "h 1 | +5 -6"), (4, "h 1 | 5-6"), (5, "h 1 | + 5"), (6, "h 1 | --5")]
    lines = spark.createDataFrame(rows, "line_id long, line string").withColumns({"split": F.lit("train"), "file_name": F.lit("f"), "line_no": F.lit(1)})
    found = {r.line_id: (r.reason, r.n) for r in with_parse(lines).select("line_id", "reason", F.size("tokens").alias("n")).collect()}
    assert found[1] == (None, 100_000) and found[3] == (None, 2)
    assert {found[i][0] for i in (2, 4, 5, 6)} == {"bad_token"}


def test_request_bodies_hold_one_object(spark):
    good = '{"instances":[[1,2]]}'
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good} {good}", f"{good}, {good}", f"{good}] x", f"{good}}} x", f"[{good}]"]
    rows = spark.createDataFrame([(i, "m", b) for i, b in enumerate(bodies)], "request_id long, model_name string, body string")
    found = requests.parse_predict_requests(rows.withColumn("received_at", F.current_timestamp()))
    assert sorted(r.request_id for r in found.collect()) == [0, 1]


def test_csv_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'1,"a ""b"", c", x \r\n   \n\n\r\n007\nx\ry,,3,4\n')
    found = [tuple(r) for r in scan_csv(spark, str(tmp_path / "a.csv")).collect()]
    assert found == [("1", 'a "b", c', " x "), ("   ", None, None), ("007", None, None), ("x\ry", None, "3")]


@pytest.mark.parametrize("rows", [0, 1, 3, 4, 50])
def test_csv_parts_are_as_many_as_asked_for(spark, tmp_path, rows):
    table = spark.createDataFrame([(i, f" {i},\"é") for i in range(rows)], "a long, b string").repartition(7)
    sink_csv(table, str(tmp_path / "out"), 4)
    assert len(list((tmp_path / "out").glob("part-*"))) == 4
    assert sorted(map(tuple, read_csv_back(spark, str(tmp_path / "out"), "a long, b string").collect())) == [(i, f" {i},\"é") for i in range(rows)]
    with pytest.raises(FileExistsError):
        sink_csv(table, str(tmp_path / "out"), 4)


@pytest.mark.parametrize("rows", [3, 20, 21, 1000])
def test_rows_are_dealt_evenly(spark, tmp_path, rows):
    spark.range(rows).repartition(20).write.parquet(str(tmp_path / "t"))
    dealt = dealt_evenly(spark.read.parquet(str(tmp_path / "t")), 20).withColumn("part", F.spark_partition_id())
    assert sorted(r.id for r in dealt.collect()) == list(range(rows))
    sizes = [r["count"] for r in dealt.groupBy("part").count().collect()]
    assert len(sizes) == min(rows, 20) and max(sizes) - min(sizes) <= 1


def test_corrupt_length_names_the_file(spark, tmp_path):
    (tmp_path / "long.tfrecords").write_bytes(struct.pack("<QI", 1 << 60, 0) + b"x" * 20)
    with pytest.raises(Exception, match="long.tfrecords: record 0 has a corrupt length"):
        tfrecord.read_tfrecords(spark, str(tmp_path), "x long").collect()


def test_preparing_twice_replaces_shards(spark, tmp_path):
    for split in ("train", "valid"):
        (tmp_path / split).mkdir()
        (tmp_path / split / "a.log").write_text(f"h 1 | {1 * 2**54 + 7}\nh 0 | {1 * 2**54 + 8} {2 * 2**54 + 9}\n")
    out = {"train": tmp_path / "out" / "train", "valid": tmp_path / "out" / "valid"}
    run = lambda n: prepare.prepare_from_folders(spark, [1], {2: 2}, *(str(tmp_path / s) for s in out), *map(str, out.values()), shards_train=n, shards_valid=n)
    for _ in range(2):
        run(3)
        assert all(len(list(path.iterdir())) == 3 for path in out.values())
        files = tfrecord.read_tfrecords(spark, str(out["train"]), "f1 long", file_column="file").select("file").distinct().collect()
        assert {r.file for r in files} <= {f"train/part-0000{i}.tfrecords" for i in range(3)}
    run(2)
    assert all(sorted(p.name for p in path.iterdir()) == ["part-00000.tfrecords", "part-00001.tfrecords"] for path in out.values())
    assert tfrecord.read_tfrecords(spark, str(out["train"]), "f1 long").count() == 2
