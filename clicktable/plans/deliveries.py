"""Datasets that grow by deliveries, without changing what models were trained on.

A dataset's log has one small file for each delivery, which names the folders
that belong to it: record shards, encoded rows, the values that it added to the
vocabularies, and rejected lines.  The file also holds the manifest from then on.

A delivery is written to folders of its own.  It becomes part of the dataset in
one step, when its log file appears; folders that no log file names, left behind
by a run that stopped, are never read.  Earlier folders are never written to, so
ids and shards stay as they are.  One job at a time may add to a dataset.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.operators import encode, parse
from clicktable.operators import vocab as voc
from clicktable.plans.prepare import DEFAULT_SHARDS, PreparedDataset, load_manifest, record_columns, write_examples
from clicktable.session import staged
from clicktable.sources import files, tfrecord
from clicktable.spec import FeatureSpec

VOCAB = "feature string, kind string, value string, id long"


@dataclass
class GrowingDataset:
    """A dataset by the folder of its log; a path, or a URI of a file system that Spark and PyArrow both reach."""

    spark: SparkSession
    root: str

    def log(self) -> list[dict]:
        """Each delivery's entry, in order."""
        return [json.loads(files.read_text(f"{self.root}/log/{name}")) for name in files.names(f"{self.root}/log") if name.endswith(".json")]

    def commit(self, entry: dict) -> None:
        """Add a delivery to the log, and then put the manifest where trainers look for it."""
        files.write_text(f"{self.root}/log/{len(self.log()):06d}.json", json.dumps(entry))
        self.publish()

    def publish(self) -> None:
        files.write_text(f"{self.root}/manifest.json", json.dumps(self.log()[-1]["manifest"]))

    def begin(self, prepared: PreparedDataset) -> None:
        """Open the log with a dataset that the preparation job wrote."""
        if self.log():
            raise FileExistsError(f"{self.root} already holds a dataset")
        manifest = load_manifest(prepared.manifest_path)
        folders = {name: prepared.path(name) for name in ("vocab", "encoded", "quarantine")}
        self.commit({"delivery": None, "shards": prepared.shard_dirs, "manifest": manifest, **folders})

    def vocab(self) -> DataFrame:
        """``feature, kind, value, id`` of all values so far."""
        first, *later = [entry["vocab"] for entry in self.log()]
        known = self.spark.read.parquet(first).select("feature", "kind", "value", "id")
        return known.unionByName(self.spark.read.schema(VOCAB).parquet(*later)) if later else known

    def shards(self, split: str) -> list[str]:
        """Folders with the record shards of a split."""
        return [entry["shards"][split] for entry in self.log() if split in entry["shards"]]

    def delivered(self, name: str) -> dict | None:
        return next((entry for entry in self.log() if entry["delivery"] == name), None)

    def extend(self, lines: DataFrame, spec: FeatureSpec, name: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
        """Add the lines of delivery ``name``, and return its encoded rows: ``line_id, split, label, sparse, varlen``.

        Values that the vocabularies lack get the ids after each feature's
        largest, in binary string order.  A delivery that the log already has is
        not read again.
        """
        if entry := self.delivered(name):
            self.publish()  # an earlier run may have stopped before
            return self.spark.read.parquet(entry["encoded"])
        own = f"{self.root}/deliveries/{name}-{uuid.uuid4().hex[:12]}"
        examples = write_examples(lines, f"{own}/examples", f"{own}/quarantine")
        counts = staged(voc.value_counts(examples, spec), "value-counts")
        vocab = self.vocab()
        added = new_values(counts, vocab)
        added.write.parquet(f"{own}/vocab")
        vocab = vocab.unionByName(self.spark.read.schema(VOCAB).parquet(f"{own}/vocab"))
        encode.encode_examples(examples, spec, vocab, hot_values=encode.hot_values_of(counts)).write.parquet(f"{own}/encoded")
        encoded = self.spark.read.parquet(f"{own}/encoded")

        rows = {r["split"]: r["n"] for r in parse.count_splits(encoded).collect()}  # one row per split
        folders = {split: f"{own}/{split}" for split, n in rows.items() if n}
        for split, folder in folders.items():
            tfrecord.write_tfrecords(record_columns(encoded.filter(F.col("split") == split), spec), folder, files=shards)
        *sizes, pads, n_train, n_valid = self.log()[-1]["manifest"]
        largest = {r["feature"]: r["id"] for r in added_ids(self.spark.read.schema(VOCAB).parquet(f"{own}/vocab"))}
        sizes = [{feature: largest.get(feature, size) for feature, size in part.items()} for part in sizes]
        manifest = [*sizes, pads, n_train + rows["train"], n_valid + rows["valid"]]
        self.commit({"delivery": name, "shards": folders, "manifest": manifest, **{part: f"{own}/{part}" for part in ("vocab", "encoded", "quarantine")}})
        return encoded


def added_ids(added: DataFrame) -> list:
    """Each feature's largest id among added values; one row per feature."""
    return added.groupBy("feature").agg(F.max("id").alias("id")).collect()


def new_values(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """``feature, kind, value, id`` for the distinct ``values`` that ``vocab`` lacks, numbered on from its largest ids."""
    new = values.filter("value != '0'").select("feature", "kind", "value").join(vocab.select("feature", "value"), ["feature", "value"], "left_anti")
    ranked = voc.rank_in_order(staged(new, "new-values"), ["feature"], ["value"], "_rank")
    largest = vocab.groupBy("feature").agg(F.max("id").alias("_largest"))  # one row per feature
    numbered = ranked.join(F.broadcast(largest), "feature", "left")
    return numbered.select("feature", "kind", "value", (F.coalesce("_largest", F.lit(0)) + F.col("_rank")).alias("id"))
