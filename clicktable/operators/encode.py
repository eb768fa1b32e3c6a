"""Encode examples with their vocabularies and pad the id lists.

Most features have few values.  Their vocabularies are sent to all tasks as
dictionaries, as long as these stay within ``DICTIONARY_BYTES``, and each Arrow
batch of examples is encoded where it lies, without a shuffle.

The values of the other features are looked up in the table of their vocabularies:

* Lines go in blocks, each as one packed row.  Within a block a number stands for
  each distinct value, so a value leaves a block once, however often it occurs
  there, and a line's other ids never take part in the join or its shuffles.
* The join is a plain equi-join, so Spark broadcasts the vocabulary when its
  measured size is small (adaptive execution re-plans on the actual shuffle
  size) and otherwise shuffles both sides.
* Hot values that the caller names, such as one user id that recurs on a tenth
  of all lines, are salted: they spread over ``salt_buckets`` partitions and
  their vocabulary rows are replicated to match.
* Raw lines have no unique key: a replayed line repeats its ``line_id``.  Blocks
  keep their lines as they are, so repeated ones need no care.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.functions.arrays import packed, pad_right, unpacked
from clicktable.operators import vocab as voc
from clicktable.operators.parse import wide_batches
from clicktable.session import ship_package, staged
from clicktable.spec import SPARSE, VARLEN, FeatureSpec

DEFAULT_SALT_BUCKETS = 32
#: Size of all dictionaries that a task holds, at most: each value's text, its id and an offset.
DICTIONARY_BYTES = 16 << 20
#: Lines to a block, at most.
BLOCK = 4096
#: Feature number of the row that holds a block's lines.
HEADER = -1
#: What stands for no value.
ZERO = pa.scalar("0")


def dictionaries(vocab: DataFrame, names: list[str], most: int = DICTIONARY_BYTES) -> dict[str, tuple[pa.Array, np.ndarray]]:
    """Values and ids of the smallest vocabularies among ``names``, as many as fit into ``most`` bytes together."""
    own = vocab.filter(F.col("feature").isin(names))
    sizes = own.groupBy("feature").agg(F.sum(F.octet_length("value") + 16).alias("bytes")).collect()  # one row per feature
    sizes = {name: 0 for name in names} | {r["feature"]: r["bytes"] for r in sizes}
    kept, total = [], 0
    for name in sorted(names, key=lambda n: (sizes[n], n)):
        total += sizes[name]
        if total > most:
            break
        kept.append(name)
    table = own.filter(F.col("feature").isin(kept)).select("feature", "value", F.col("id").cast("long").alias("id")).toArrow()
    table = table.sort_by("feature").combine_chunks()
    found, low = {name: (pa.array([], pa.string()), np.zeros(0, np.int64)) for name in kept}, 0
    for name, rows in zip(*pc.value_counts(table.column("feature")).flatten()):
        part = table.slice(low, rows.as_py()).take(pa.array(np.arange(rows.as_py())))  # a copy without the other features' values
        found[name.as_py()] = (part.column("value").combine_chunks().cast(pa.string()), part.column("id").to_numpy())
        low += rows.as_py()
    return found


def look_up(values: pa.Array, name: str, dictionary: tuple[pa.Array, np.ndarray], unseen: str) -> np.ndarray:
    """Ids of raw values, as text or as numbers; ``'0'`` and null give 0."""
    known, ids = dictionary
    at = pc.fill_null(pc.index_in(values, value_set=known.cast(values.type), skip_nulls=True), -1).to_numpy(zero_copy_only=False)
    if unseen == "error":
        missing = (at < 0) & pc.fill_null(pc.not_equal(values, ZERO.cast(values.type)), False).to_numpy(zero_copy_only=False)
        if missing.any():
            raise ValueError(f"value missing from vocabulary: {name}={values[int(np.argmax(missing))]}")
    return np.where(at < 0, 0, np.append(ids, 0)[at])


@dataclass
class Layout:
    """Where a line's ids go: one for each sparse feature, a list for each varlen feature."""

    sparse: list[str]
    varlen: list[str]
    pads: list[int]
    pad: bool
    truncate: bool

    def ends(self, sizes: np.ndarray) -> np.ndarray:
        """Where each list starts among all, with the end added, for the sizes (lines x lists) of the raw lists."""
        pads = np.array(self.pads, np.int64)
        sizes = np.maximum(sizes, pads) if self.pad else sizes
        sizes = np.minimum(sizes, pads) if self.truncate else sizes
        return np.append(0, np.cumsum(sizes.ravel()))

    def put(self, items: np.ndarray, ends: np.ndarray, cell: np.ndarray, pos: np.ndarray, ids: np.ndarray) -> None:
        """Write ids to their positions within the lists ``cell``; positions that are cut off are left out."""
        kept = pos < np.diff(ends)[cell]
        items[ends[cell[kept]] + pos[kept]] = ids[kept]

    def columns(self, cells: np.ndarray, items: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        """The ids as one map for each kind."""
        rows, found = len(cells), {}
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(items))
        for kind, names, values in ((SPARSE, self.sparse, pa.array(cells.ravel())), (VARLEN, self.varlen, lists)):
            if names:
                keys = pa.array(names, pa.string()).take(pa.array(np.tile(np.arange(len(names)), rows)))
                found[kind] = pa.MapArray.from_arrays(pa.array(np.arange(rows + 1) * len(names), pa.int32()), keys, values)
        return found

    def encode(self, batch: pa.RecordBatch, known: dict, unseen: str) -> dict[str, pa.Array]:
        """Ids of all features that have a dictionary; 0 for the others."""
        cells = np.zeros((batch.num_rows, len(self.sparse)), np.int64)
        for i, name in enumerate(self.sparse):
            if name in known:
                cells[:, i] = look_up(batch.column(name), name, known[name], unseen)
        lists = [batch.column(name) for name in self.varlen]
        sizes = np.stack([pc.fill_null(x.value_lengths(), 0).to_numpy(zero_copy_only=False) for x in lists], axis=1) if lists else np.zeros((batch.num_rows, 0), int)
        ends = self.ends(sizes)
        items = np.zeros(ends[-1], np.int64)
        for i, (name, column) in enumerate(zip(self.varlen, lists)):
            if name in known:
                row = pc.list_parent_indices(column).to_numpy()
                first = np.append(0, np.cumsum(sizes[:, i]))[row]
                self.put(items, ends, row * len(lists) + i, np.arange(len(row)) - first, look_up(pc.list_flatten(column), name, known[name], unseen))
        return self.columns(cells, items, ends)


def encode_small(rows: DataFrame, layout: Layout, known: Broadcast, unseen: str, keep: list[str], wide=iter) -> DataFrame:
    """Columns ``keep`` and the maps of ids, each batch encoded where it lies; ``wide`` gives the batches a column for each feature."""

    def apply(batches):
        for batch in wide(batches):
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | layout.encode(batch, known.value, unseen))

    types = dict(rows.dtypes)
    return rows.mapInArrow(apply, ", ".join([f"{c} {types[c]}" for c in keep] + map_fields(layout)))


def map_fields(layout: Layout) -> list[str]:
    return ["sparse map<string,bigint>"] * bool(layout.sparse) + ["varlen map<string,array<bigint>>"] * bool(layout.varlen)


def _blocks(layout: Layout, large: list[str], known: Broadcast, unseen: str, wide=iter):
    """Arrow function that packs lines into blocks: ``_block, _f, number, value, _lines``.

    A block's first row holds its lines, with all ids that are known already.  A number
    below 0 stands for each distinct value of ``large`` other than ``'0'``, which has a row of its own.
    """

    def apply(batches):
        block = TaskContext.get().partitionId() << 32
        for whole in wide(batches):
            for low in range(0, whole.num_rows, BLOCK):
                batch, numbers, found = whole.slice(low, BLOCK), dict(known.value), [pa.array([""])]
                for name in large:
                    column = batch.column(name)
                    values = pc.unique(column if name in layout.sparse else pc.list_flatten(column))
                    values = values.filter(pc.not_equal(values, ZERO.cast(values.type)))
                    start = sum(map(len, found))
                    numbers[name] = (values, -np.arange(start, start + len(values)))
                    found.append(values.cast(pa.string()))
                kept = {c: batch.column(c) for c in ("line_id", "split", "label")}
                lines = packed(pa.RecordBatch.from_pydict(kept | layout.encode(batch, numbers, unseen)))
                sizes = [len(values) for values in found]
                yield pa.RecordBatch.from_pydict({
                    "_block": pa.array(np.full(sum(sizes), block)),
                    "_f": pa.array(np.repeat(np.arange(HEADER, len(large)), sizes), pa.int32()),
                    "number": pa.array(np.arange(sum(sizes)), pa.int32()),
                    "value": pa.concat_arrays(found),
                    "_lines": pa.array([lines] + [None] * (sum(sizes) - 1), pa.binary()),
                })
                block += 1

    return apply


def _lookup_ids(
    elements: DataFrame,
    vocab: DataFrame,
    names: list[str],
    unseen: str,
    hot_values: list[tuple[str, str]],
    salt_buckets: int,
) -> DataFrame:
    """Add ``id`` to each value of a block by a salted equi-join on feature and value; headers have none."""
    hot = sorted({f"{names.index(f)} {v}" for f, v in hot_values if f in names and v != "0"})
    is_hot = F.concat_ws(" ", "_f", "value").isin(hot) if hot else F.lit(False)
    is_header = F.col("_f") == HEADER
    # Headers match nothing; their salt only spreads them.
    salt = (
        F.when(is_header, F.xxhash64("_block"))
        .when(is_hot, F.pmod(F.xxhash64("_block", "_f"), F.lit(salt_buckets)))
        .otherwise(F.lit(0))
    )
    number = F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(i))])
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    known = vocab.filter(F.col("feature").isin(names) & (F.col("value") != "0")).select(number[F.col("feature")].alias("_f"), "value", "id")
    known = known.withColumn("_salt", F.explode(copies.cast("array<long>")))
    joined = elements.withColumn("_salt", salt.cast("long")).join(known, ["_f", "value", "_salt"], "left")
    missing = F.lit(0)
    if unseen == "error":
        feature = F.element_at(F.array(*map(F.lit, names)), F.col("_f") + 1)
        missing = F.raise_error(F.concat(F.lit("value missing from vocabulary: "), feature, F.lit("="), "value")).cast("long")
    ident = F.when(is_header, F.lit(None)).when(F.col("id").isNull(), missing).otherwise(F.col("id"))
    return joined.withColumn("id", ident.cast("long"))


def _with_ids(column: pa.Array, ids: np.ndarray) -> pa.Array:
    """A column, list or map of numbers with ids in place of those below 0."""
    if pa.types.is_map(column.type):
        return pa.MapArray.from_arrays(column.offsets, column.keys, _with_ids(column.items, ids))
    if pa.types.is_list(column.type):
        return pa.ListArray.from_arrays(column.offsets, _with_ids(column.values, ids))
    numbers = column.to_numpy().copy()
    own = numbers < 0
    numbers[own] = ids[-numbers[own]]
    return pa.array(numbers)


def _unpacked(rows: pa.Table) -> pa.Table:
    """The lines of a block, with the ids of its values put in."""
    lines = unpacked(rows.column("_lines"))
    ids = np.zeros(len(rows), np.int64)
    ids[rows.column("number").to_numpy()] = rows.column("id").fill_null(0).to_numpy()
    return pa.table({c: _with_ids(x, ids) if c in (SPARSE, VARLEN) else x for c, x in zip(lines.schema.names, lines.columns)})


def encode_examples(
    examples: DataFrame,
    spec: FeatureSpec,
    vocab: DataFrame,
    kinds=(SPARSE, VARLEN),
    unseen: str = "error",
    pad: bool = True,
    truncate: bool = False,
    hot_values: list[tuple[str, str]] | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    known: Broadcast | None = None,
) -> DataFrame:
    """Encoded rows ``line_id, split, label, sparse, varlen``.

    Examples are wide, or numbered (:func:`~clicktable.operators.parse.numbered_examples`).
    ``sparse`` maps each sparse feature to its id; ``varlen`` maps each
    varlen feature to its id list, right-padded with 0 to its pad length
    when ``pad`` (never truncated unless ``truncate``).  ``vocab`` holds
    ``feature, value, id`` for every feature to encode, and is read more than
    once.  ``unseen='error'`` fails the job on a value missing from it,
    ``'zero'`` encodes it as 0.  ``known``: what :func:`dictionaries` returned for
    this ``vocab``, sent to all tasks before, for callers that encode many tables.
    """
    if unseen not in ("error", "zero"):
        raise ValueError(f"unseen must be 'error' or 'zero', not {unseen!r}")
    ship_package(examples.sparkSession)
    sparse = sorted(spec.sparse) if SPARSE in kinds else []
    varlen = list(spec.varlen) if VARLEN in kinds else []
    layout = Layout(sparse, varlen, [spec.pad_length[f] for f in varlen], pad, truncate)
    names = sparse + varlen
    known = known or examples.sparkSession.sparkContext.broadcast(dictionaries(vocab, names, dictionary_bytes))
    large = [name for name in names if name not in known.value]
    rows, wide = wide_batches(examples, spec, names, ["line_id", "split", "label"])
    if not large:
        return encode_small(rows, layout, known, unseen, ["line_id", "split", "label"], wide)

    types = dict(examples.dtypes)
    fields = ", ".join([*[f"{c} {types[c]}" for c in ("line_id", "split", "label")], *map_fields(layout)])
    blocks = rows.mapInArrow(_blocks(layout, large, known, unseen, wide), "_block long, _f int, number int, value string, _lines binary")
    joined = _lookup_ids(blocks, vocab, large, unseen, hot_values or [], salt_buckets)
    return joined.select("_block", "number", "id", "_lines").groupBy("_block").applyInArrow(_unpacked, fields)


def fit_and_encode(
    examples: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN), fit_on: str | None = None, pad: bool = True
) -> DataFrame:
    """Encode examples with vocabularies fitted on them, or on the split ``fit_on``; values it lacks become 0.

    Examples, value counts and vocabularies are written once, so nothing
    upstream runs twice, and the counts tell which values are hot.
    """
    examples = staged(examples, "examples")
    rows = examples.filter(F.col("split") == fit_on) if fit_on else examples
    counts = staged(voc.value_counts(rows, spec, kinds), "value-counts")
    vocab = staged(voc.fit_vocab(counts, spec, kinds), "vocab")
    unseen = "zero" if fit_on else "error"
    return encode_examples(examples, spec, vocab, kinds, unseen, pad, hot_values=hot_values_of(counts))


def restore_examples(encoded: DataFrame, spec: FeatureSpec, vocab: DataFrame) -> DataFrame:
    """Raw values in place of ids, as text: the same lookup with each vocabulary turned round.

    ``encoded`` has one column of ids per feature.  Id 0, padding included, gives
    ``'0'``; an id that its vocabulary lacks fails the job.
    """
    types = {name: "string" if spec.kinds[name] == SPARSE else "array<string>" for name in spec.features}
    ids = staged(encoded.select("line_id", "split", "label", *[F.col(name).cast(t).alias(name) for name, t in types.items()]), "ids")
    values = vocab.select("feature", F.col("id").cast("string").alias("value"), F.col("value").cast("long").alias("id"))
    restored = encode_examples(ids, spec, values, pad=False, hot_values=hot_values_of(voc.value_counts(ids, spec)))
    return restored.withColumns({"sparse": F.col("sparse").cast("map<string,string>"), "varlen": F.col("varlen").cast("map<string,array<string>>")})


def sparse_columns(encoded: DataFrame, spec: FeatureSpec, names: list[str] | None = None) -> list[Column]:
    return [F.col("sparse")[f].alias(f) for f in (names or spec.sparse)]


def varlen_columns(encoded: DataFrame, spec: FeatureSpec, names: list[str] | None = None) -> list[Column]:
    return [F.col("varlen")[f].alias(f) for f in (names or spec.varlen)]


def to_wide(encoded: DataFrame, spec: FeatureSpec, kinds=(SPARSE, VARLEN)) -> DataFrame:
    """Wide form of encoded rows: one column per feature."""
    cols = [F.col("line_id"), F.col("split"), F.col("label")]
    if SPARSE in kinds:
        cols += sparse_columns(encoded, spec)
    if VARLEN in kinds:
        cols += varlen_columns(encoded, spec)
    return encoded.select(*cols)


def pad_varlen(encoded_wide: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Right-pad every varlen id list with 0 to its pad length; never truncates."""
    cols = []
    for c in encoded_wide.columns:
        if c in spec.pad_length:
            cols.append(pad_right(F.col(c), spec.pad_length[c]).alias(c))
        else:
            cols.append(F.col(c))
    return encoded_wide.select(*cols)


def hot_values_of(counts: DataFrame, share: float = 0.001) -> list[tuple[str, str]]:
    """The few values other than ``'0'`` that each hold at least ``share`` of all elements.

    Reads a value-count table (``feature, value, n``).  No more than
    ``1 / share`` values can reach that share, whatever the data size.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.filter((F.col("value") != "0") & (F.col("n") >= max(1.0, total * share))).collect()
    return [(r["feature"], r["value"]) for r in rows]
