"""Click-log jobs over a data folder holding ``log_lines`` and ``feature_slots``.

Each function takes ``(spark, folder)`` and returns a DataFrame; all work is
planned lazily except where a job must write files (shards, vocabularies,
the manifest), which then happens under a fresh folder of the session's
shared checkpoint root.
"""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.operators import batching, encode, hashed, leakage, parse, profile, vocab
from clicktable.operators.numbering import dealt_evenly
from clicktable.plans import prepare
from clicktable.plans.deliveries import GrowingDataset
from clicktable.session import new_work_dir, spread, staged
from clicktable.sources import files, tfrecord
from clicktable.sources.tables import read_table
from clicktable.spec import SPARSE, VARLEN, FeatureSpec

BATCH = 2048
WORKERS = 5
CYCLE = 4
BLOCK = 2048


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines, spread over the cluster if they arrive in too few partitions."""
    return spread(read_table(spark, folder, "log_lines"))


def load(spark: SparkSession, folder: str) -> tuple[DataFrame, FeatureSpec]:
    return log_lines(spark, folder), FeatureSpec.from_table(read_table(spark, folder, "feature_slots"))


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_log_lines(log_lines(spark, folder))


def wide_examples(spark: SparkSession, folder: str, kinds=(SPARSE, VARLEN)) -> tuple[DataFrame, FeatureSpec]:
    lines, spec = load(spark, folder)
    return parse.line_examples(lines, spec, kinds), spec


# ---------------------------------------------------------------- parsing


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines: line_id, split, label, tokens."""
    return parsed_lines(spark, folder)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with the first failing check."""
    return parse.quarantine_bad_lines(log_lines(spark, folder))


def unpack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token split into slot and value."""
    return parse.unpack_tokens(parsed_lines(spark, folder))


def filter_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of declared slots, named by feature."""
    lines, spec = load(spark, folder)
    return parse.filter_slots(parse.unpack_tokens(parse.parse_log_lines(lines)), spec)


def pivot_sparse(spark: SparkSession, folder: str) -> DataFrame:
    lines, spec = load(spark, folder)
    return parse.pivot_sparse(parse.parse_log_lines(lines), spec)


def collect_varlen(spark: SparkSession, folder: str) -> DataFrame:
    lines, spec = load(spark, folder)
    return parse.collect_varlen(parse.parse_log_lines(lines), spec)


def select_feature_group(spark: SparkSession, folder: str, group: str = SPARSE) -> DataFrame:
    lines, spec = load(spark, folder)
    return parse.select_feature_group(parse.parse_log_lines(lines), spec, group)


def union_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Train and valid lines parsed as separate inputs, then stacked."""
    lines = log_lines(spark, folder)
    train = parse.parse_log_lines(lines.filter(F.col("split") == "train")).drop("split")
    valid = parse.parse_log_lines(lines.filter(F.col("split") == "valid")).drop("split")
    return parse.union_splits(train, valid).select("line_id", "split", "label")


def count_splits(spark: SparkSession, folder: str) -> DataFrame:
    return parse.count_splits(parsed_lines(spark, folder))


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return parse.preview(parsed_lines(spark, folder), n)


def rebalance(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Raw lines dealt evenly over ``n`` partitions, tagged with their partition."""
    lines = read_table(spark, folder, "log_lines").select("line_id", "split", "file_name", "line_no", "line")
    return dealt_evenly(lines, n).withColumn("partition", F.spark_partition_id())


def explode_varlen(spark: SparkSession, folder: str) -> DataFrame:
    ex, spec = wide_examples(spark, folder, kinds=(VARLEN,))
    return parse.explode_varlen(ex, spec)


def epoch_steps(spark: SparkSession, folder: str, batch: int = BATCH, workers: int = WORKERS) -> DataFrame:
    return batching.epoch_steps(count_splits(spark, folder), batch, workers)


# ---------------------------------------------------------------- vocabularies


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    ex, spec = wide_examples(spark, folder)
    return vocab.distinct_values(ex, spec)


def _vocab(spark: SparkSession, folder: str, kinds) -> DataFrame:
    return vocab.examples_vocab(*wide_examples(spark, folder, kinds), kinds)


def sparse_vocab(spark: SparkSession, folder: str) -> DataFrame:
    return _vocab(spark, folder, (SPARSE,)).drop("kind")


def varlen_vocab(spark: SparkSession, folder: str) -> DataFrame:
    return _vocab(spark, folder, (VARLEN,)).drop("kind")


def global_rank(spark: SparkSession, folder: str) -> DataFrame:
    ex, spec = wide_examples(spark, folder)
    return vocab.global_rank(vocab.distinct_values(ex, spec))


def vocab_sizes(spark: SparkSession, folder: str) -> DataFrame:
    ex, spec = wide_examples(spark, folder)
    return vocab.vocab_sizes(vocab.examples_vocab(ex, spec), spec)


def profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """How filled, varied, overlong and new each feature's values are in each split."""
    return profile.profile_features(*wide_examples(spark, folder))


# ---------------------------------------------------------------- encoding


def hash_features(spark: SparkSession, folder: str, width: int = hashed.WIDTH) -> DataFrame:
    """Every value's position in an index of fixed width, without a vocabulary."""
    return hashed.hash_features(*wide_examples(spark, folder), width)


def encode_sparse(spark: SparkSession, folder: str) -> DataFrame:
    ex, spec = wide_examples(spark, folder, kinds=(SPARSE,))
    return encode.to_wide(encode.fit_and_encode(ex, spec, kinds=(SPARSE,)), spec, kinds=(SPARSE,))


def encode_varlen(spark: SparkSession, folder: str) -> DataFrame:
    ex, spec = wide_examples(spark, folder, kinds=(VARLEN,))
    return encode.to_wide(encode.fit_and_encode(ex, spec, kinds=(VARLEN,), pad=False), spec, kinds=(VARLEN,))


def pad_varlen(spark: SparkSession, folder: str) -> DataFrame:
    _, spec = load(spark, folder)
    return encode.pad_varlen(encode_varlen(spark, folder), spec)


def encode_with_train_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Both splits encoded with vocabularies fitted on train rows; unseen values become 0."""
    ex, spec = wide_examples(spark, folder)
    return encode.fit_and_encode(ex, spec, fit_on="train")


def encoded_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded and padded rows of both splits with vocabularies fitted on both."""
    ex, spec = wide_examples(spark, folder)
    return encode.fit_and_encode(ex, spec)


# ---------------------------------------------------------------- prepared shards

_PREPARED: dict[tuple[str, str, int], prepare.PreparedDataset] = {}


def input_state(spark: SparkSession, folder: str) -> int:
    """A number that changes when the files of the input tables do."""
    tables = [read_table(spark, folder, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for name in ("log_lines", "feature_slots")]
    return tables[0].unionByName(tables[1]).distinct().agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0


def prepared(spark: SparkSession, folder: str) -> prepare.PreparedDataset:
    """Run the preparation job for ``folder`` once per session and reuse its outputs while the input stays the same."""
    key = (spark.sparkContext.applicationId, folder, input_state(spark, folder))
    if key not in _PREPARED:
        lines, spec = load(spark, folder)
        out = new_work_dir(spark, "prepared")
        _PREPARED[key] = prepare.prepare_dataset(lines, spec, out)
    return _PREPARED[key]


def prepare_ctr_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded rows as written by the preparation job (read back from its table)."""
    return prepared(spark, folder).encoded(spark)


def extend_ctr_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The valid rows, added as a new delivery to the dataset of the train rows."""
    lines, spec = load(spark, folder)
    root = new_work_dir(spark, "growing-dataset")
    dataset = GrowingDataset(spark, root)
    dataset.begin(prepare.prepare_dataset(lines.filter("split = 'train'"), spec, f"{root}/first"))
    return dataset.extend(lines.filter("split = 'valid'"), spec, "valid").select("line_id", "label", "sparse", "varlen")


def find_split_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """How often training has seen each valid row, and how often as a click.

    The valid rows that it hasn't seen are written as record shards, beside a
    manifest that differs from the dataset's in their number alone.
    """
    ds = prepared(spark, folder)
    _, spec = load(spark, folder)
    rows = ds.encoded(spark)
    checked = staged(leakage.count_seen(rows.filter("split = 'valid'"), rows.filter("split = 'train'"), spec), "checked-examples")
    clean, root = checked.filter("seen = 0"), new_work_dir(spark, "unseen-examples")
    tfrecord.write_tfrecords(prepare.record_columns(clean, spec), f"{root}/valid", files=prepare.DEFAULT_SHARDS)
    *others, _ = prepare.load_manifest(ds.manifest_path)
    files.write_text(f"{root}/manifest.json", json.dumps([*others, clean.count()]))
    return checked.select("line_id", "label", "seen", "seen_clicks")


def manifest_io(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest as reloaded from the file the preparation job wrote."""
    return prepare.read_manifest(spark, prepared(spark, folder).manifest_path)


def sink_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """Both vocabularies as read back from their one-part-per-feature files."""
    return prepared(spark, folder).vocab(spark).select("feature", "kind", "value", "id")


def export_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Files, records and stray files of each split's shard folder."""
    ds = prepared(spark, folder)
    rows = []
    for split, path in sorted(ds.shard_dirs.items()):
        names = files.names(path)
        others = [n for n in names if not n.endswith(tfrecord.SUFFIX)]
        rows.append((split, len(names), len(others)))
    listing = spark.createDataFrame(rows, "split string, files bigint, other_files bigint")
    records = None
    for split, path in ds.shard_dirs.items():
        n = tfrecord.read_tfrecords(spark, path, "line_id long").select(F.lit(split).alias("split"))
        records = n if records is None else records.unionByName(n)
    counts = records.groupBy("split").agg(F.count(F.lit(1)).alias("records"))
    return listing.join(counts, "split", "left").select(
        "split", "files", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "other_files"
    )


def record_schema(spec: FeatureSpec, names: list[str] | None = None, extra: str = "") -> str:
    """DDL schema for reading encoded records: int64 scalars and int64 lists."""
    names = names or spec.features
    fields = [f"{f} bigint" if spec.kinds[f] == SPARSE else f"{f} array<bigint>" for f in names]
    return ", ".join((["label bigint"] if "label" not in extra else []) + fields + ([extra] if extra else []))


def gather_maps(df: DataFrame, spec: FeatureSpec, names: list[str]) -> tuple:
    sparse = [f for f in names if spec.kinds[f] == SPARSE]
    varlen = [f for f in names if spec.kinds[f] == VARLEN]
    sp = F.create_map(*[x for f in sparse for x in (F.lit(f), F.col(f))]).alias("sparse")
    vl = F.create_map(*[x for f in varlen for x in (F.lit(f), F.col(f))]).alias("varlen")
    return sp, vl


def sink_tfrecord(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded rows written as records (one per row) and decoded back into maps."""
    ds = prepared(spark, folder)
    _, spec = load(spark, folder)
    target = os.path.join(new_work_dir(spark, "records"), "all")
    tfrecord.write_tfrecords(prepare.record_columns(ds.encoded(spark), spec), target)
    back = tfrecord.read_tfrecords(spark, target, record_schema(spec, extra="line_id bigint, split string"))
    sp, vl = gather_maps(back, spec, spec.features)
    return back.select("line_id", "split", "label", sp, vl)


def _read_split_shards(spark: SparkSession, folder: str, names: list[str], with_position: bool = False, extra: str = "") -> DataFrame:
    ds = prepared(spark, folder)
    _, spec = load(spark, folder)
    parts = []
    for split, path in sorted(ds.shard_dirs.items()):
        df = tfrecord.read_tfrecords(
            spark,
            path,
            record_schema(spec, names, extra),
            file_column="file" if with_position else None,
            pos_column="pos" if with_position else None,
        )
        parts.append(df.withColumn("split", F.lit(split)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_tfrecord(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of both splits read with the trained features requested."""
    _, spec = load(spark, folder)
    names = spec.trained()
    df = _read_split_shards(spark, folder, names)
    sp, vl = gather_maps(df, spec, names)
    return df.select("split", "label", sp, vl)


def restore_raw_values(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset's records with raw values in place of ids, to see what a model was trained on."""
    ds = prepared(spark, folder)
    _, spec = load(spark, folder)
    schema = record_schema(spec, extra="line_id bigint")
    parts = [tfrecord.read_tfrecords(spark, path, schema).withColumn("split", F.lit(split)) for split, path in ds.shard_dirs.items()]
    return encode.restore_examples(reduce(DataFrame.unionByName, parts), spec, ds.vocab(spark)).select("split", "label", "sparse", "varlen")


def apply_feature_types(spark: SparkSession, folder: str) -> DataFrame:
    """Records read with declared type tags (int64 scalars, int64List lists)."""
    from clicktable.operators.records import apply_feature_types as typed_read

    ds = prepared(spark, folder)
    _, spec = load(spark, folder)
    col_type = {"label": "int64"}
    col_type.update({f: "int64" for f in spec.trained(SPARSE)})
    col_type.update({f: "int64List" for f in spec.varlen})
    paths = [os.path.join(p, "*" + tfrecord.SUFFIX) for _, p in sorted(ds.shard_dirs.items())]
    df = None
    for p in paths:
        part = typed_read(spark, p, col_type)
        df = part if df is None else df.unionByName(part)
    sp, vl = gather_maps(df, spec, [f for f in spec.features if f in col_type])
    return df.select("label", sp, vl)


def split_label(spark: SparkSession, folder: str, omit_label: bool = False) -> DataFrame:
    from clicktable.operators.records import split_label as split

    return split(apply_feature_types(spark, folder), "label", omit_label)


def assign_batches(spark: SparkSession, folder: str, batch: int = BATCH) -> DataFrame:
    records = _read_split_shards(spark, folder, [], with_position=True)
    return batching.assign_batches(records.select("file", "pos"), batch)


def _batches(spark: SparkSession, folder: str, batch: int = BATCH) -> DataFrame:
    """All batches of the shards, written once: the order of batches is found from them in more than one step."""
    records = _read_split_shards(spark, folder, [], with_position=True).select("split", "file", "pos")
    return staged(batching.assign_batches(records, batch).select("split", "file", "batch").distinct(), "batches")


def interleave_files(spark: SparkSession, folder: str, cycle: int = CYCLE, block: int = BLOCK) -> DataFrame:
    stream = batching.interleave_files(_batches(spark, folder), cycle, block, group_col="split")
    return stream.select("file", "batch", "seq")


def assign_shards(spark: SparkSession, folder: str, workers: int = WORKERS) -> DataFrame:
    return batching.assign_shards(interleave_files(spark, folder), workers).select(
        "file", "batch", "seq", "worker", "step"
    )


def densify_batch(spark: SparkSession, folder: str, batch: int = BATCH) -> DataFrame:
    _, spec = load(spark, folder)
    varlen = spec.trained(VARLEN)
    records = _read_split_shards(spark, folder, varlen, with_position=True)
    batched = batching.assign_batches(records, batch)
    return batching.densify_batch(batched.select("file", "pos", "batch", *varlen), varlen)


def training_records(
    spark: SparkSession, folder: str, batch: int = BATCH, cycle: int = CYCLE, block: int = BLOCK, workers: int = WORKERS, extra: str = ""
) -> DataFrame:
    """Records of both splits with the ``batch`` they are in, and the worker and step that read it."""
    _, spec = load(spark, folder)
    records = batching.assign_batches(_read_split_shards(spark, folder, spec.trained(), with_position=True, extra=extra), batch)
    order = batching.assign_shards(
        batching.interleave_files(_batches(spark, folder, batch), cycle, block, "split"),
        workers,
    )
    return records.join(order.select("file", "batch", "worker", "step"), ["file", "batch"])


def decode_training_input(spark: SparkSession, folder: str, **settings) -> DataFrame:
    """Records with the worker and step that read them, lists densified per batch."""
    _, spec = load(spark, folder)
    dense = batching.densify_batch(training_records(spark, folder, **settings), spec.trained(VARLEN))
    return dense.select("worker", "step", "file", "pos", "label", *gather_maps(dense, spec, spec.trained()))
