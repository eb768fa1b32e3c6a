"""Parse packed click-log lines into labelled examples.

Grammar of a line (after stripping white space)::

    <head ending in the label digit> | <token> <token> ... [| ignored ...]

Everything here is narrow: one input row gives its output row in the same
task, with no shuffle.  Lines are parsed and pivoted in Arrow batches, so a
line is never exploded and regrouped just to pivot its tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.functions.text import INTEGERS, WS_CHARS
from clicktable.functions.tokens import VALUE_BITS, VALUE_MASK, token_slot, token_value
from clicktable.spec import SPARSE, VARLEN, FeatureSpec

# Reasons a line is rejected, in the order they are checked.
REJECT_REASONS = ("empty", "no_pipe", "bad_label", "bad_token")


def parse_batch(line: pa.Array, whole: bool = True) -> dict[str, pa.Array]:
    """``reason`` (null when accepted), ``label`` and ``tokens`` of raw lines; only the reason unless ``whole``."""
    line = pc.ascii_trim(line, characters=WS_CHARS)
    pieces = pc.split_pattern(line, "|", max_splits=2)
    sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
    starts, texts = np.cumsum(sizes) - sizes, pieces.flatten()
    head, segment = (pc.ascii_trim(texts.take(pa.array(starts + i, mask=sizes <= i)), characters=WS_CHARS) for i in (0, 1))
    segment = pc.fill_null(segment, "")
    checks = [
        pc.equal(line, ""),
        pa.array(sizes == 1),
        pc.invert(pc.match_substring_regex(head, r"[0-9]\z")),
        pc.invert(pc.match_substring_regex(segment, INTEGERS)),
    ]
    reason = pc.case_when(pc.make_struct(*[pc.fill_null(c, False) for c in checks]), *REJECT_REASONS)
    if not whole:
        return {"reason": reason}
    accepted = reason.is_null()
    words = pc.ascii_split_whitespace(pc.if_else(accepted, segment, ""))
    found = words.flatten()
    ends = np.cumsum(pc.list_value_length(words).to_numpy() - pc.equal(pc.if_else(accepted, segment, ""), "").to_numpy(zero_copy_only=False))
    tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), found.filter(pc.not_equal(found, "")), mask=pc.invert(accepted))
    label = pc.utf8_slice_codeunits(pc.if_else(accepted, head, None), -1).cast(pa.int64())
    return {"reason": reason, "label": label, "tokens": tokens}


def _parsed(lines: DataFrame, line_col: str, keep: list[str], new: dict[str, str], accepted: bool | None = None, then=None) -> DataFrame:
    """Columns ``keep`` of lines and those that parsing adds, of accepted or of rejected lines alone; ``then`` may work on the batches."""

    def apply(batches):
        for batch in batches:
            found = parse_batch(batch.column(line_col), whole=then is not None or "tokens" in new)
            table = pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | found)
            if accepted is not None:
                table = table.filter(found["reason"].is_null() if accepted else found["reason"].is_valid())
            yield table if then else table.select([*keep, *new])

    from clicktable.session import ship_package

    ship_package(lines.sparkSession)
    types = dict(lines.dtypes)
    schema = ", ".join(f"`{c}` {t}" for c, t in ({c: types[c] for c in keep} | new).items())
    used = lines.select(*dict.fromkeys([*keep, line_col]))
    return used.mapInArrow((lambda batches: then(apply(batches))) if then else apply, schema)


PARSED = {"label": "bigint", "tokens": "array<string>"}
NUMBERED = {"label": "bigint", "tokens": "array<bigint>"}


def with_parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null when accepted), ``label`` and ``tokens`` to each line.

    * the line is stripped of space, tab, CR and LF;
    * the head is the text before the first ``|``, stripped; its last
      character is the label digit (``-1`` gives 1, ``1.0`` gives 0);
    * tokens are the second ``|`` segment split on white space; later
      segments are ignored; a token must be an optional sign and digits.
    """
    return _parsed(lines, line_col, lines.columns, {"reason": "string"} | PARSED)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as ``line_id, split, label, tokens``; rejected lines are absent."""
    return _parsed(lines, "line", ["line_id", "split"], PARSED, accepted=True)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with the first failing check as ``reason``."""
    return _parsed(lines, "line", ["line_id", "file_name", "line_no", "line"], {"reason": "string"}, accepted=False)


def line_examples(lines: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN)) -> DataFrame:
    """:func:`examples` of the accepted lines, parsed and pivoted in one pass."""
    names = [f for f in spec.features if spec.kinds[f] in kinds]
    pivot = _pivot_batches(spec, names, ["line_id", "split", "label"])
    return _parsed(lines, "line", ["line_id", "split"], {"label": "bigint"} | feature_types(spec, names), accepted=True, then=pivot)


def numbered_examples(lines: DataFrame) -> DataFrame:
    """Accepted lines as ``line_id, split, label, tokens``, with tokens as numbers.

    One list of numbers takes a fraction of the time and space of a column of text for
    each feature, so this is the form to write; :func:`wide_batches` pivots it where it is
    read.  Numbers of 2**63 and more are wrapped to negative ones; tokens outside
    ``[0, 2**64)``, which belong to no feature, are left out.
    """
    apply = lambda batches: ({c: batch.column(c) for c in ("line_id", "split", "label")} | {"tokens": numbered_tokens(batch)} for batch in batches)
    return _parsed(lines, "line", ["line_id", "split"], NUMBERED, accepted=True, then=lambda batches: map(pa.RecordBatch.from_pydict, apply(batches)))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """:func:`numbered_examples` and :func:`quarantine_bad_lines` in one pass: ``reason`` is null for accepted lines, ``line`` is kept for rejected ones alone."""
    keep = ["line_id", "split", "file_name", "line_no", "line"]

    def apply(batches):
        for batch in batches:
            found = {c: batch.column(c) for c in (*keep, "reason", "label")} | {"tokens": numbered_tokens(batch)}
            found["line"] = pc.if_else(found["reason"].is_valid(), found["line"], pa.scalar(None, found["line"].type))
            yield pa.RecordBatch.from_pydict(found)

    return _parsed(lines, "line", keep, {"reason": "string"} | NUMBERED, then=apply)


def numbered_tokens(batch: pa.RecordBatch) -> pa.Array:
    """The tokens of parsed lines as numbers."""
    row = pc.list_parent_indices(batch.column("tokens")).to_numpy()
    numbers, kept = packed_numbers(pc.list_flatten(batch.column("tokens")))
    ends = np.append(0, np.cumsum(np.bincount(row[kept], minlength=batch.num_rows)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers[kept].view(np.int64)))


def wide_batches(examples: DataFrame, spec: FeatureSpec, names: list[str], keep: list[str]):
    """What to read of examples, and a function that makes Arrow batches of it with columns ``keep`` and the features ``names``.

    Examples are wide already, or hold the tokens of :func:`numbered_examples`; values
    of these stay numbers, which are looked up and counted faster than text.
    """
    if "tokens" in examples.columns:
        return examples.select(*keep, "tokens"), _pivot_batches(spec, names, keep, pa.int64())
    return examples.select(*keep, *names), iter


def unpack_tokens(parsed: DataFrame) -> DataFrame:
    """One row per token: ``line_id, pos, token, slot, value``.

    Tokens outside ``[0, 2**64)`` get null slot and value.
    """

    def apply(batches):
        for batch in batches:
            lists = batch.column("tokens")
            row, tokens = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
            numbers, kept = packed_numbers(tokens)
            sizes = np.bincount(row, minlength=batch.num_rows)
            yield pa.RecordBatch.from_pydict({
                "line_id": batch.column("line_id").take(pa.array(row)),
                "pos": pa.array((np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]).astype(np.int32)),
                "token": tokens,
                "slot": pa.array((numbers >> np.uint64(VALUE_BITS)).astype(np.int32), mask=~kept),
                "value": pa.array((numbers & np.uint64(VALUE_MASK)).astype(np.int64), mask=~kept),
            })

    from clicktable.session import ship_package

    ship_package(parsed.sparkSession)
    kind = dict(parsed.dtypes)["line_id"]
    return parsed.select("line_id", "tokens").mapInArrow(apply, f"line_id {kind}, pos int, token string, slot int, value bigint")


def _by_slot(spec: FeatureSpec, found: dict[str, str]) -> Column:
    """What a declared feature's slot stands for, by its place in a literal array; null for other slots."""
    names = {spec.slots[f]: text for f, text in found.items()}
    return F.get(F.array(*[F.lit(names.get(i)) for i in range(max(names, default=0) + 1)]), F.col("slot"))


def filter_slots(tokens: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Tokens of declared slots: ``line_id, pos, feature, kind, value`` (value as text).

    The declared slots form a literal array inside the projection, so no join
    is needed; undeclared and null slots drop out.
    """
    feature = _by_slot(spec, {f: f for f in spec.features})
    return (
        tokens.filter(F.col("slot").isNotNull())
        .withColumn("feature", feature)
        .filter(F.col("feature").isNotNull())
        .select(
            "line_id",
            "pos",
            "feature",
            _by_slot(spec, spec.kinds).alias("kind"),
            F.col("value").cast("string").alias("value"),
        )
    )


def _sorted_tokens(tokens: Column) -> Column:
    """Per-line tokens as ``struct(slot, pos, value)`` sorted by slot, then position."""
    pairs = F.transform(
        tokens,
        lambda t, i: F.struct(
            token_slot(t).alias("slot"), i.alias("pos"), token_value(t).cast("string").alias("value")
        ),
    )
    return F.sort_array(pairs)


def examples_expr(parsed: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN)) -> DataFrame:
    """Wide examples from column expressions only (same result as :func:`examples`).

    Each line's tokens are unpacked once and sorted by ``(slot, pos)``, so
    the tokens of one slot form a contiguous run.  A feature's run is found
    with native ``array_position`` scans of the sorted slot numbers and cut
    out with ``slice`` -- no per-feature lambda over all tokens.  Undeclared
    and out-of-range slots are simply never looked up.
    """
    names = [f for f in spec.features if spec.kinds[f] in kinds]
    keep = [c for c in parsed.columns if c != "tokens"]
    staged = parsed.select(*keep, _sorted_tokens(F.col("tokens")).alias("_t"))
    staged = staged.select(
        *keep,
        F.transform("_t", lambda p: p["slot"]).alias("_slots"),
        F.transform("_t", lambda p: p["value"]).alias("_vals"),
    ).withColumn("_rslots", F.reverse("_slots"))
    cols = [F.col(c) for c in keep]
    for f in names:
        s = F.lit(spec.slots[f])
        first = F.array_position("_slots", s)
        last = F.size("_slots") - F.array_position("_rslots", s) + 1
        if spec.kinds[f] == SPARSE:
            value = F.when(first > 0, F.element_at("_vals", last.cast("int"))).otherwise(F.lit("0"))
        else:
            value = F.when(first > 0, F.slice("_vals", first.cast("int"), (last - first + 1).cast("int"))).otherwise(
                F.array(F.lit("0"))
            )
        cols.append(value.alias(f))
    return staged.select(*cols)


def packed_numbers(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens as unsigned numbers, and which of them lie in ``[0, 2**64)``; the others are 0."""
    if pa.types.is_integer(text.type):
        return text.to_numpy(zero_copy_only=False).view(np.uint64), np.ones(len(text), bool)
    try:
        return text.cast(pa.uint64()).to_numpy(zero_copy_only=False), np.ones(len(text), bool)
    except pa.ArrowInvalid:  # signs, or more than 64 bits
        signed = pc.or_(pc.starts_with(text, "-"), pc.starts_with(text, "+"))
        plain = pc.and_not(pc.less_equal(pc.binary_length(text), 19), signed)
    numbers = pc.if_else(plain, text, "0").cast(pa.uint64()).to_numpy(zero_copy_only=False).copy()
    kept = np.ones(len(text), bool)
    for at in np.flatnonzero(~plain.to_numpy(zero_copy_only=False)):
        number = int(text[int(at)].as_py())
        kept[at] = 0 <= number < 1 << 64
        numbers[at] = number if kept[at] else 0
    return numbers, kept


def feature_types(spec: FeatureSpec, names: list[str]) -> dict[str, str]:
    """Types of the raw values' columns, sparse features first."""
    types = {SPARSE: "string", VARLEN: "array<string>"}
    return {f: types[kind] for kind in (SPARSE, VARLEN) for f in names if spec.kinds[f] == kind}


def _pivot_batches(spec: FeatureSpec, names: list[str], keep: list[str], kind: pa.DataType = pa.string()):
    """Arrow batch function: token lists to one column per declared feature, with values of type ``kind``."""
    names = list(feature_types(spec, names))
    place = np.full(1 << (64 - VALUE_BITS), len(names), np.int16)
    for i, f in enumerate(names):
        if 0 <= spec.slots[f] < len(place):
            place[spec.slots[f]] = i

    def run(batches):
        for batch in batches:
            tokens, n = batch.column("tokens"), batch.num_rows
            row = pc.list_parent_indices(tokens).to_numpy()
            numbers, kept = packed_numbers(pc.list_flatten(tokens))
            feature = np.where(kept, place[numbers >> np.uint64(VALUE_BITS)], len(names)).astype(np.int16)
            order = np.argsort(feature, kind="stable")  # of one feature, in token order
            ends = np.searchsorted(feature[order], np.arange(len(names) + 1))
            order = order[: ends[-1]]
            row = row[order]
            # The last value is the default.
            values = pa.array(np.append(numbers[order] & np.uint64(VALUE_MASK), np.uint64(0))).cast(kind)
            arrays = [batch.column(c) for c in keep]
            for f, low, high in zip(names, ends[:-1], ends[1:]):
                own, at = row[low:high], np.arange(low, high)
                if spec.kinds[f] == SPARSE:
                    chosen = np.full(n, len(order))
                    chosen[own] = at  # the last one of a line stays
                    arrays.append(values.take(pa.array(chosen)))
                    continue
                sizes = np.bincount(own, minlength=n)
                starts = np.append(0, np.cumsum(np.maximum(sizes, 1)))
                chosen = np.full(starts[-1], len(order))
                chosen[starts[own] + at - low - (np.cumsum(sizes) - sizes)[own]] = at
                arrays.append(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values.take(pa.array(chosen))))
            yield pa.RecordBatch.from_arrays(arrays, names=keep + names)

    return run


def examples(parsed: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN)) -> DataFrame:
    """Wide examples: the parsed columns plus one column per declared feature.

    A sparse feature holds the value of the last token of its slot, or
    ``'0'``; a varlen feature holds all its values in token order, or
    ``['0']``.

    The pivot is a narrow ``mapInArrow``: the tokens of an Arrow batch are
    sorted by feature once, and each feature's column is taken from its share.
    The pure-expression form (:func:`examples_expr`), whose per-feature array
    scans run interpreted, gives the same rows much more slowly.
    """
    from clicktable.session import ship_package

    names = [f for f in spec.features if spec.kinds[f] in kinds]
    keep = [c for c in parsed.columns if c != "tokens"]
    types = {c: parsed.schema[c].dataType.simpleString() for c in keep} | feature_types(spec, names)
    ddl = ", ".join(f"`{c}` {t}" for c, t in types.items())
    ship_package(parsed.sparkSession)
    return parsed.mapInArrow(_pivot_batches(spec, names, keep), ddl)


def pivot_sparse(parsed: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``line_id, split, label`` and one string column per sparse feature."""
    return examples(parsed, spec, kinds=(SPARSE,)).select("line_id", "split", "label", *spec.sparse)


def collect_varlen(parsed: DataFrame, spec: FeatureSpec) -> DataFrame:
    """``line_id, split, label`` and one string-list column per varlen feature."""
    return examples(parsed, spec, kinds=(VARLEN,)).select("line_id", "split", "label", *spec.varlen)


def select_feature_group(parsed: DataFrame, spec: FeatureSpec, group: str = SPARSE) -> DataFrame:
    """``line_id`` and the feature columns of one group (``sparse`` or ``varlen``).

    Only that group's columns are computed: the plan for the other kind is
    never built.
    """
    names = spec.sparse if group == SPARSE else spec.varlen
    return examples(parsed, spec, kinds=(group,)).select("line_id", *names)


def union_splits(train: DataFrame, valid: DataFrame) -> DataFrame:
    """Stack two parsed inputs, tagging each row with the input it came from."""
    return train.withColumn("split", F.lit("train")).unionByName(valid.withColumn("split", F.lit("valid")))


def count_splits(parsed: DataFrame, splits=("train", "valid")) -> DataFrame:
    """Rows per split, with 0 for a split that has none.

    The aggregate is partial (map-side combine), so only one row per split
    and task crosses the shuffle.
    """
    spark = parsed.sparkSession
    counts = parsed.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    return names.join(F.broadcast(counts), "split", "left").select(
        "split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def preview(parsed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest line_id (a per-partition top-k, no full sort)."""
    return parsed.orderBy("line_id").limit(n).select("line_id", "split", "label", "tokens")


def explode_varlen(varlen_examples: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row per element of every varlen list: ``line_id, feature, pos, value``."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("values")) for f in spec.varlen])
    per_feature = varlen_examples.select("line_id", F.explode(entries).alias("e"))
    return per_feature.select(
        "line_id",
        F.col("e.feature").alias("feature"),
        F.posexplode("e.values").alias("pos", "value"),
    ).select("line_id", "feature", F.col("pos").cast("int").alias("pos"), "value")
