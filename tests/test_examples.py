import pyarrow as pa
import pytest
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType

from clicktable.sources import examples
from clicktable.sources.crc32c import crc32c_many
from clicktable.sources.example_proto import Example

# Made-up rows; the second one lacks values.
ROWS = pa.record_batch({
    "id": pa.array([-3, None, 1 << 40]),
    "name": pa.array(["välid", None, "x" * 300]),
    "share": pa.array([0.5, 1.5, -2.0], pa.float32()),
    "ids": pa.array([[("f1", 0), ("f2", 300)], [("f1", None)], [("f1", 7), ("f2", 128)]], pa.map_(pa.string(), pa.int64())),
    "lists": pa.array([[("f3", [5, 0, -1])], None, [("f3", [])]], pa.map_(pa.string(), pa.list_(pa.int64()))),
})


def expected():
    first, second, third = Example(), Example(), Example()
    for example, values in ((first, (-3, 0, 300)), (third, (1 << 40, 7, 128))):
        for name, value in zip(("id", "f1", "f2"), values):
            example.features.feature[name].int64_list.value.append(value)
    for example, share in ((first, 0.5), (second, 1.5), (third, -2.0)):
        example.features.feature["share"].float_list.value.append(share)
    first.features.feature["name"].bytes_list.value.append("välid".encode())
    third.features.feature["name"].bytes_list.value.append(b"x" * 300)
    first.features.feature["f3"].int64_list.value.extend([5, 0, -1])
    third.features.feature["f3"].int64_list.SetInParent()
    return [first, second, third]


def test_batches_are_written_as_the_messages_would_be():
    for start in range(3):
        assert [Example.FromString(x) for x in examples.encode(ROWS.slice(start)).to_pylist()] == expected()[start:]


def test_batches_are_read_feature_by_feature():
    wanted = {"id": LongType(), "name": StringType(), "share": FloatType(), "f2": LongType(), "f3": ArrayType(LongType())}
    records = examples.encode(ROWS).to_pylist()
    found = examples.decode(records[::2], wanted)
    assert {name: column.to_pylist() for name, column in found.items()} == {
        "id": [-3, 1 << 40], "name": ["välid", "x" * 300], "share": [0.5, -2.0], "f2": [300, 128], "f3": [[5, 0, -1], []]
    }
    with pytest.raises(examples.Irregular):
        examples.decode(records, wanted)


def test_checksums_of_short_and_long_buffers_together():
    assert [hex(x) for x in crc32c_many([b"123456789", b"", b"a", bytes(32)])] == ["0xe3069283", "0x0", "0xc1d04330", "0x8a9136aa"]
