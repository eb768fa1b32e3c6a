import pyarrow as pa
from pyspark.sql import functions as F

from clicktable.operators import encode, parse, vocab
from clicktable.plans import click_logs
from clicktable.spec import FeatureSpec

SPEC = FeatureSpec.build([1, 2], {51: 3})
# Four lines whose parse, vocabularies and encoding were worked out by hand;
# line 4 is delivered twice, and the last four lines must be rejected.
LINES = [
    (1, "train", "t/a", 1, "1 | 18014398509482026 36028797018963973 918734323983581191 918734323983581187"),
    (2, "train", "t/a", 2, "0 | 18014398509482026 18014398509481993 17996384110972502017"),
    (3, "train", "t/a", 3, "-1 | 918734323983581187 918734323983581187 918734323983581184 918734323983581191 | ignored"),
    (4, "valid", "v/a", 1, "0 | 18014398509481994"),
    (4, "valid", "v/a", 1, "0 | 18014398509481994"),
    (5, "valid", "v/a", 2, ""),
    (6, "valid", "v/a", 3, "1 18014398509482026"),
    (7, "valid", "v/a", 4, "x | 1"),
    (8, "valid", "v/a", 5, "1 | 12x"),
]
SCHEMA = "line_id long, split string, file_name string, line_no long, line string"


def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_reasons(spark):
    got = {r["line_id"]: r["reason"] for r in parse.quarantine_bad_lines(lines(spark)).collect()}
    assert got == {5: "empty", 6: "no_pipe", 7: "bad_label", 8: "bad_token"}


def test_hand_case_examples(spark):
    ex = parse.examples(parse.parse_log_lines(lines(spark)), SPEC)
    got = sorted((r["line_id"], r["label"], r["f1"], r["f2"], tuple(r["f51"])) for r in ex.collect())
    assert got == [
        (1, 1, "42", "5", ("7", "3")),
        (2, 0, "9", "0", ("0",)),
        (3, 1, "0", "0", ("3", "3", "0", "7")),
        (4, 0, "10", "0", ("0",)),
        (4, 0, "10", "0", ("0",)),
    ]


def test_hand_case_encoding(spark):
    ex = parse.examples(parse.parse_log_lines(lines(spark)), SPEC)
    sv, vv = (vocab.examples_vocab(ex, SPEC, (kind,)).drop("kind") for kind in ("sparse", "varlen"))
    assert sorted(map(tuple, sv.collect())) == [
        ("f1", "0", 0), ("f1", "10", 1), ("f1", "42", 2), ("f1", "9", 3), ("f2", "0", 0), ("f2", "5", 1)
    ]
    assert sorted(map(tuple, vv.collect())) == [("f51", "0", 0), ("f51", "3", 1), ("f51", "7", 2)]
    enc = encode.encode_examples(ex, SPEC, sv.unionByName(vv))
    got = sorted((r["line_id"], r["sparse"]["f1"], r["sparse"]["f2"], tuple(r["varlen"]["f51"])) for r in enc.collect())
    assert got == [(1, 2, 1, (2, 1, 0)), (2, 3, 0, (0, 0, 0)), (3, 0, 0, (1, 1, 0, 2)), (4, 1, 0, (0, 0, 0)), (4, 1, 0, (0, 0, 0))]


def test_unpack_edges(spark):
    toks = ["18446744073709551615", "18446744073709551616", "-5", "-0", "+0018014398509481985", "9223372036854775808"]
    df = spark.createDataFrame([(1, "train", "0 | " + " ".join(toks))], "line_id long, split string, line string")
    rows = sorted(parse.unpack_tokens(parse.parse_log_lines(df)).collect(), key=lambda r: r["pos"])
    got = [(r["slot"], r["value"]) for r in rows]
    assert got == [(1023, (1 << 54) - 1), (None, None), (None, None), (0, 0), (1, 1), (512, 0)]


def test_arrow_pivot_matches_expressions(spark, odd):
    lines_df, spec = click_logs.load(spark, odd)
    p = parse.parse_log_lines(lines_df)
    a = parse.examples(p, spec)
    b = parse.examples_expr(p, spec).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_accepted_plus_rejected_is_everything(spark, odd):
    lines_df = click_logs.log_lines(spark, odd)
    total = lines_df.count()
    assert parse.parse_log_lines(lines_df).count() + parse.quarantine_bad_lines(lines_df).count() == total


def test_labels_from_head(spark):
    df = spark.createDataFrame(
        [(1, "t", "a -1 | 1"), (2, "t", "a 10 | 1"), (3, "t", "a 1.0 | 1"), (4, "t", " \t7\r | ")],
        "line_id long, split string, line string",
    )
    got = {r["line_id"]: (r["label"], len(r["tokens"])) for r in parse.parse_log_lines(df).collect()}
    assert got == {1: (1, 1), 2: (0, 1), 3: (0, 1), 4: (7, 0)}
    assert parse.parse_log_lines(df).filter(F.col("line_id") == 4).count() == 1


def test_lines_parse_and_pivot_in_one_pass(spark):
    # made-up tokens: with signs, beyond 64 bits, and of slots above 511
    odd = [(9, "train", "t/a", 5, "1 |\t+0018014398509481985  -5 18446744073709551616\r918734323983581187 | x"), (10, "train", "t/a", 6, "1 | 1 -")]
    df = lines(spark).unionByName(spark.createDataFrame(odd, SCHEMA))
    found = parse.line_examples(df, SPEC)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, parse.examples_expr(parse.parse_log_lines(df), SPEC).select(*found.columns).collect()))
    assert found.filter("line_id = 9").select("f1", "f51").first() == ("1", ["3"]) and not found.filter("line_id = 10").count()


def test_only_tokens_of_declared_slots_are_kept(spark):
    found = parse.filter_slots(parse.unpack_tokens(parse.parse_log_lines(lines(spark).filter("line_id = 2"))), SPEC)
    assert sorted(map(tuple, found.collect())) == [(2, 0, "f1", "sparse", "42"), (2, 1, "f1", "sparse", "9")]


def test_numbered_examples_count_and_encode_like_wide_ones(spark):
    spec = FeatureSpec.build([1, 600], {51: 3})
    # Slot 600 takes a number above 2**63; the last two tokens belong to no feature.
    high = f"{600 * 2**54 + 5} {2**64} -7"
    rows = lines(spark).union(spark.createDataFrame([(9, "train", "t/a", 4, f"1 | 918734323983581187 {high}")], SCHEMA))
    numbered, wide = parse.numbered_examples(rows), parse.line_examples(rows, spec)
    assert dict(numbered.dtypes)["tokens"] == "array<bigint>"
    counts = [sorted(map(tuple, vocab.value_counts(x, spec).collect())) for x in (numbered, wide)]
    assert counts[0] == counts[1] and ("f600", "sparse", "5", 1) in counts[0]
    words = vocab.fit_vocab(vocab.value_counts(wide, spec), spec).localCheckpoint()
    for room in (1000, 0):
        encoded = [sorted(map(str, encode.encode_examples(x, spec, words, dictionary_bytes=room).collect())) for x in (numbered, wide)]
        assert encoded[0] == encoded[1] and len(encoded[0]) == 6


def test_one_pass_gives_examples_and_rejected_lines(spark):
    rows = lines(spark)
    once = parse.numbered_lines(rows)
    found = sorted(map(str, once.filter("reason IS NULL").select("line_id", "split", "label", "tokens").collect()))
    assert found == sorted(map(str, parse.numbered_examples(rows).collect())) and found
    assert not once.filter("reason IS NULL AND line IS NOT NULL").count()
    rejected = once.filter("reason IS NOT NULL").select("line_id", "file_name", "line_no", "line", "reason")
    assert sorted(map(str, rejected.collect())) == sorted(map(str, parse.quarantine_bad_lines(rows).collect()))
    assert rejected.count() == rows.count() - len(found) > 0


def test_signed_and_long_tokens_are_numbered():
    texts = ["7", "+7", "-7", str(2**63 + 1), str(2**64 - 1), str(2**64), "0" * 30 + "5"]
    numbers, kept = parse.packed_numbers(pa.array(texts))
    assert numbers.tolist() == [7, 7, 0, 2**63 + 1, 2**64 - 1, 0, 5] and kept.tolist() == [True, True, False, True, True, False, True]
