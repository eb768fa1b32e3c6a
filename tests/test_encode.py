import pyarrow as pa
import pytest

from clicktable.functions.arrays import packed, unpacked
from clicktable.operators import encode
from clicktable.spec import FeatureSpec

SPEC = FeatureSpec.build([1, 2], {51: 3})
EXAMPLES = "line_id long, split string, label long, f1 string, f2 string, f51 array<string>"
VOCAB = [("f1", "0", 0), ("f1", "42", 1), ("f1", "9", 2), ("f2", "0", 0), ("f2", "5", 1), ("f51", "0", 0), ("f51", "3", 1), ("f51", "7", 2)]
# Ids by hand: zeros inside lists, only defaults, a replayed line, and two different lines that share an id.
ROWS = [
    (1, "train", 1, "42", "5", ["7", "0", "3", "3"]),
    (2, "train", 0, "0", "0", ["0"]),
    (3, "valid", 0, "9", "0", ["3"]),
    (3, "valid", 0, "9", "0", ["3"]),
    (4, "train", 1, "42", "0", ["7", "7"]),
    (4, "train", 0, "0", "5", ["3"]),
]
PADDED = [(1, 1, 1, 1, (2, 0, 1, 1)), (2, 0, 0, 0, (0, 0, 0)), (3, 0, 2, 0, (1, 0, 0)), (3, 0, 2, 0, (1, 0, 0)), (4, 0, 0, 1, (1, 0, 0)), (4, 1, 1, 0, (2, 2, 0))]


def tables(spark, rows=ROWS):
    return spark.createDataFrame(rows, EXAMPLES), spark.createDataFrame(VOCAB, "feature string, value string, id long")


def found(encoded):
    return sorted((r["line_id"], r["label"], r["sparse"]["f1"], r["sparse"]["f2"], tuple(r["varlen"]["f51"])) for r in encoded.collect())


#: All vocabularies as dictionaries, the smallest one, and none.
ROOM = [1000, 40, 0]


@pytest.mark.parametrize("room", ROOM)
@pytest.mark.parametrize("hot", [[], [("f1", "42"), ("f51", "3")]])
def test_ids_by_hand(spark, hot, room):
    examples, vocab = tables(spark)
    assert len(encode.dictionaries(vocab, ["f1", "f2", "f51"], room)) == {1000: 3, 40: 1, 0: 0}[room]
    assert found(encode.encode_examples(examples, SPEC, vocab, hot_values=hot, dictionary_bytes=room)) == PADDED


@pytest.mark.parametrize("room", ROOM)
def test_lengths(spark, room):
    examples, vocab = tables(spark)
    assert [r[4] for r in found(encode.encode_examples(examples, SPEC, vocab, truncate=True, dictionary_bytes=room))][0] == (2, 0, 1)
    plain = found(encode.encode_examples(examples, SPEC, vocab, pad=False, dictionary_bytes=room))
    assert [r[4] for r in plain] == [(2, 0, 1, 1), (0,), (1,), (1,), (1,), (2, 2)]


@pytest.mark.parametrize("room", ROOM)
def test_one_kind_alone(spark, room):
    examples, vocab = tables(spark)
    for kind, value in (("sparse", lambda r: (r["f1"], r["f2"])), ("varlen", lambda r: tuple(r["f51"]))):
        encoded = encode.encode_examples(examples, SPEC, vocab, (kind,), dictionary_bytes=room)
        assert encoded.columns == ["line_id", "split", "label", kind]
        want = [(r[0], r[1], (r[2:4] if kind == "sparse" else r[4])) for r in PADDED]
        assert sorted((r["line_id"], r["label"], value(r[kind])) for r in encoded.collect()) == sorted(want)


@pytest.mark.parametrize("room", ROOM)
def test_unseen_values(spark, room):
    examples, vocab = tables(spark, [(1, "valid", 1, "43", "5", ["8", "7"])])
    assert found(encode.encode_examples(examples, SPEC, vocab, unseen="zero", dictionary_bytes=room)) == [(1, 1, 0, 1, (0, 2, 0))]
    with pytest.raises(Exception, match="value missing from vocabulary: f"):
        encode.encode_examples(examples, SPEC, vocab, dictionary_bytes=room).collect()


def test_values_leave_a_block_once(spark):
    examples, vocab = tables(spark, ROWS * 50)
    known = spark.sparkContext.broadcast({})
    layout = encode.Layout(["f1", "f2"], ["f51"], [3], True, False)
    blocks = examples.coalesce(1).mapInArrow(encode._blocks(layout, ["f1", "f2", "f51"], known, "error"), "_block long, _f int, number int, value string, _lines binary")
    # One row for all 300 lines, and one for each value other than '0'.
    assert sorted((r["_f"], r["value"]) for r in blocks.collect()) == [(-1, ""), (0, "42"), (0, "9"), (1, "5"), (2, "3"), (2, "7")]
    assert found(encode.encode_examples(examples, SPEC, vocab, dictionary_bytes=0)) == sorted(PADDED * 50)


def test_fit_on_one_split(spark):
    examples, _ = tables(spark)
    # The train rows know 42, 5, 3 and 7; 9 is only in a valid row.
    assert found(encode.fit_and_encode(examples, SPEC, fit_on="train"))[2] == (3, 0, 0, 0, (1, 0, 0))


def test_no_rows(spark):
    examples, vocab = tables(spark, [])
    assert encode.encode_examples(examples, SPEC, vocab).collect() == []


ENCODED = "_row long, sparse map<string,bigint>, varlen map<string,array<bigint>>"


def test_blocks_are_packed_small():
    lines = pa.RecordBatch.from_pydict({"line_id": pa.array(range(4096)), "sparse": pa.array([[("f1", 3), ("f2", 0)]] * 4096, pa.map_(pa.string(), pa.int64()))})
    value = packed(lines)
    assert len(value) < lines.nbytes / 4
    assert unpacked(pa.chunked_array([pa.array([None, value], pa.binary())])).equals(lines)
