"""End-to-end preparation: raw click logs to encoded record shards.

Stages, each ending in a written table so that later stages (and a lost
executor) never recompute the parse:

1. parse every line once, writing its tokens as numbers, or why it was rejected,
   to ``examples/``, and from there rejected lines to ``quarantine/``;
2. count values per feature with one partial aggregate (``value_counts/``);
3. fit both vocabularies from the counts and write them one part per feature
   (``vocab/feature=<name>/``);
4. encode, small vocabularies as dictionaries and large ones with one salted
   join (hot values found in the counts), and write ``encoded/``;
5. write each split as a fixed number of record shards and the manifest.

Intermediate tables go to a fresh ``run-<id>`` folder under the output
root; shards and the manifest replace files of the same names.  The job
never deletes anything it did not create in the same run, so a rerun after
a stop leaves the earlier run folder in place and replaces every shard.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.operators import encode as enc
from clicktable.operators import parse
from clicktable.operators import vocab as voc
from clicktable.session import _to_local
from clicktable.sources import tfrecord
from clicktable.sources.files import read_text, write_text
from clicktable.spec import FeatureSpec

DEFAULT_SHARDS = 20
#: A larger vocabulary is written by several tasks, into several files of its feature's folder.
VALUES_PER_FILE = 1_000_000


@dataclass
class PreparedDataset:
    """Paths written by :func:`prepare_dataset`."""

    root: str
    shard_dirs: dict[str, str]
    manifest_path: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def encoded(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("encoded"))

    def examples(self, spark: SparkSession) -> DataFrame:
        return accepted(spark.read.parquet(self.path("examples")))

    def vocab(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("vocab"))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("quarantine"))


def record_columns(encoded: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Columns of one ``Example`` per encoded row: ids, label, sparse and varlen maps."""
    return encoded.select("line_id", "split", "label", "sparse", "varlen")


def write_manifest(path: str, sizes: list[tuple[str, str, int]], spec: FeatureSpec, n_train: int, n_valid: int) -> list:
    """Write the five-part manifest ``[sparse max ids, varlen max ids, pad lengths, n_train, n_valid]``.

    ``sizes`` holds ``(feature, kind, max_id)``, one row per feature.  The
    file is written to a temporary name and moved into place.
    """
    max_id = {f: int(m) for f, _, m in sizes}
    manifest = [
        {f: max_id.get(f, 0) for f in spec.sparse},
        {f: max_id.get(f, 0) for f in spec.varlen},
        {f: spec.pad_length[f] for f in spec.varlen},
        int(n_train),
        int(n_valid),
    ]
    write_text(path, json.dumps(manifest))
    return manifest


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The manifest as one row: three ``map<string,bigint>`` columns and two counts."""
    schema = (
        "sparse_max map<string,bigint>, varlen_max map<string,bigint>, "
        "pad_length map<string,bigint>, n_train bigint, n_valid bigint"
    )
    return spark.createDataFrame([load_manifest(path)], schema)


def load_manifest(path: str) -> tuple[dict, dict, dict, int, int]:
    sparse_max, varlen_max, pads, n_train, n_valid = json.loads(read_text(path))
    return sparse_max, varlen_max, pads, n_train, n_valid


def write_examples(lines: DataFrame, examples: str, quarantine: str) -> DataFrame:
    """Parse lines once, write them and, to a folder of their own, rejected ones, and return the accepted examples read back."""
    found = parse.numbered_lines(lines)
    found.write.parquet(examples)
    found = lines.sparkSession.read.schema(found.schema).parquet(examples)
    found.filter("reason IS NOT NULL").select("line_id", "file_name", "line_no", "line", "reason").write.parquet(quarantine)
    return accepted(found)


def accepted(lines: DataFrame) -> DataFrame:
    """Examples among lines that :func:`write_examples` wrote."""
    return lines.filter("reason IS NULL").select("line_id", "split", "label", "tokens")


def prepare_dataset(
    lines: DataFrame,
    spec: FeatureSpec,
    out_root: str,
    shard_dirs: dict[str, str] | None = None,
    shards: dict[str, int] | None = None,
    manifest_path: str | None = None,
    fit_on: str | None = None,
    unseen: str = "error",
    truncate: bool = False,
    mode: str = "overwrite",
) -> PreparedDataset:
    """Run the whole preparation over ``lines`` (line_id, split, file_name, line_no, line).

    ``fit_on='train'`` fits the vocabularies on train rows only (use with
    ``unseen='zero'``); by default they are fitted on both splits.  ``mode``
    is the save mode of the shard folders: ``'overwrite'`` replaces an earlier
    run's shards, ``'error'`` refuses them before any work.
    """
    spark = lines.sparkSession
    out_root = _to_local(out_root)
    shard_dirs = shard_dirs or {s: os.path.join(out_root, s) for s in ("train", "valid")}
    shards = shards or {s: DEFAULT_SHARDS for s in shard_dirs}
    manifest_path = manifest_path or os.path.join(out_root, "manifest.json")
    for path in shard_dirs.values():
        tfrecord.check_target(path, mode)
    save = "errorifexists"
    run_root = os.path.join(out_root, f"run-{uuid.uuid4().hex[:12]}")
    ds = PreparedDataset(run_root, shard_dirs, manifest_path)

    # 1. parse
    examples = write_examples(lines, ds.path("examples"), ds.path("quarantine"))

    # 2. value counts (the vocabulary's input and the hot-value statistics)
    fit_rows = examples if fit_on is None else examples.filter(F.col("split") == fit_on)
    voc.value_counts(fit_rows, spec).write.mode(save).parquet(ds.path("value_counts"))
    counts = spark.read.parquet(ds.path("value_counts"))

    # 3. vocabularies, one part per feature
    vocab = voc.fit_vocab(counts, spec)
    part = F.floor(F.col("id") / VALUES_PER_FILE)
    vocab.select("feature", "kind", "value", "id").repartition("feature", part).write.mode(save).partitionBy(
        "feature"
    ).parquet(ds.path("vocab"))
    vocab = ds.vocab(spark)

    # 4. encode; hot values come from the counts
    hot = enc.hot_values_of(counts)
    encoded = enc.encode_examples(examples, spec, vocab, unseen=unseen, truncate=truncate, hot_values=hot)
    encoded.write.mode(save).parquet(ds.path("encoded"))
    encoded = ds.encoded(spark)

    # 5. shards per split and the manifest
    for split, folder in shard_dirs.items():
        rows = record_columns(encoded.filter(F.col("split") == split), spec)
        tfrecord.write_tfrecords(rows, folder, mode=mode, files=shards[split])
    sizes = voc.vocab_sizes(vocab, spec).collect()  # one row per feature
    n = {r["split"]: r["n"] for r in parse.count_splits(encoded).collect()}  # one row per split
    write_manifest(manifest_path, [(r["feature"], r["kind"], r["max_id"]) for r in sizes], spec, n["train"], n["valid"])
    return ds


def read_text_lines(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Lines of every text file under ``folder`` with their split and file name."""
    from clicktable.sources.text import scan_text

    text = scan_text(spark, folder)
    return text.select(
        F.lit(split).alias("split"),
        "file_name",
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def prepare_from_folders(
    spark: SparkSession,
    sparse_slots,
    varlen_pad: dict[int, int],
    train_dir: str,
    valid_dir: str,
    out_train_dir: str,
    out_valid_dir: str,
    shards_train: int = DEFAULT_SHARDS,
    shards_valid: int = DEFAULT_SHARDS,
    work_dir: str | None = None,
    mode: str = "overwrite",
) -> PreparedDataset:
    """Command-line style entry: slot lists, pad lengths, four folders, two shard counts.

    Reads the train and valid text folders, writes both shard folders, and
    writes the manifest next to the raw data folders.  Quarantine,
    vocabularies and intermediate tables go to ``work_dir`` (by default a
    ``prepared`` folder beside the train output).
    """
    spec = FeatureSpec.build(sparse_slots, varlen_pad)
    lines = read_text_lines(spark, train_dir, "train").unionByName(read_text_lines(spark, valid_dir, "valid"))
    # Raw lines carry no key.  One is assigned over the union (unique across
    # both folders) and fixed by the job's first written stage.
    lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    raw_parent = os.path.dirname(_to_local(train_dir).rstrip("/"))
    work = work_dir or os.path.join(os.path.dirname(_to_local(out_train_dir).rstrip("/")), "prepared")
    return prepare_dataset(
        lines,
        spec,
        work,
        shard_dirs={"train": out_train_dir, "valid": out_valid_dir},
        shards={"train": shards_train, "valid": shards_valid},
        manifest_path=os.path.join(raw_parent, "manifest.json"),
        mode=mode,
    )
