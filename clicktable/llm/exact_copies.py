"""Exact copies by sorting texts by content.

Sampled splitters deal the texts out by range, an external sort puts equal
texts next to each other, and each text is compared in full with the one
before it.  The range key ends in the document's id, so a text that makes up a
third of all rows spreads over many tasks; runs that cross from one task into
the next are joined afterwards through one small row per task.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktable.llm.words import lower_ascii, map_batches
from clicktable.session import staged
from clicktable.sources.tables import read_table


def mark_runs(batches):
    """Number the runs of equal neighbours within a sorted partition; ``_first`` opens a run."""
    part, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("_text")
        differs = np.ones(len(texts), bool)
        if len(texts) > 1:
            differs[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        differs[0] = last is None or texts[0].as_py() != last
        last = texts[-1].as_py()
        runs = run + np.cumsum(differs)
        run = int(runs[-1])
        kept = [(n, batch.column(n)) for n in batch.schema.names if n != "_text"]
        added = [("_part", pa.array(np.full(len(texts), part, np.int32))), ("_run", pa.array(runs)), ("_first", pa.array(differs))]
        yield pa.RecordBatch.from_pydict(dict(chain(kept, added)))


def sort_by_content(docs: DataFrame, id: str = "doc_id", text: str = "text", carry: list[str] | None = None, keep: str = "smallest") -> DataFrame:
    """``docs`` (columns ``carry``; default: the id) with ``text_sha256`` and the run of equal texts each row belongs to.

    Texts are equal if identical after lower-casing A-Z; null counts as empty.
    The first row of a run is the one to keep: that of the smallest or largest
    id, null ids last.  The result is a written table.
    """
    carry = carry or [id]
    order = F.col("_id").asc_nulls_last() if keep == "smallest" else F.col("_id").desc_nulls_last()
    rows = docs.select(*carry, F.col(id).alias("_id"), lower_ascii(F.col(text)).alias("_text"))
    # Short keys keep the splitters small: the text's beginning, then a digest that only equal texts share.
    rows = rows.withColumn("_start", F.substring("_text", 1, 16)).withColumn("_sha256", F.sha2("_text", 256))
    rows = rows.repartitionByRange("_start", "_sha256", order).sortWithinPartitions("_start", "_sha256", "_text", order).drop("_start")
    schema = StructType([f for f in rows.schema if f.name != "_text"]).add("_part", "integer").add("_run", "long").add("_first", "boolean")
    runs = staged(map_batches(rows, mark_runs, schema), "content-sort")
    return join_borders(runs)


def join_borders(runs: DataFrame) -> DataFrame:
    """Give runs that cross from one partition into the next one name, ``_head`` (part and run they begin in)."""
    edges = runs.groupBy("_part").agg(F.min_by("_sha256", "_run").alias("first"), F.max_by("_sha256", "_run").alias("last"), F.max("_run").alias("run"))
    heads, before = [], None  # one row per partition
    for e in sorted(edges.collect(), key=lambda e: e["_part"]):
        goes_on = before is not None and before[0] == e["first"]
        if goes_on:
            heads.append((e["_part"], *before[1]))
        before = (e["last"], before[1] if goes_on and e["run"] == 0 else (e["_part"], e["run"]))
    table = runs.sparkSession.createDataFrame(heads, "_part int, _head_part int, _head_run long").withColumn("_run", F.lit(0).cast("long"))
    joined = runs.join(F.broadcast(table), ["_part", "_run"], "left")
    return joined.select(
        *[c for c in runs.columns if c not in ("_part", "_run", "_first")],
        F.coalesce("_head_part", "_part").alias("_head_part"),
        F.coalesce("_head_run", "_run").alias("_head_run"),
        (F.col("_first") & F.col("_head_part").isNull()).alias("_first"),
    )


def drop_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, in its own columns.

    Rows that repeat an id, rows without id, null texts (equal to empty ones)
    and empty tables are all covered by the same rule: one row of a run stays.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(id).alias("_key"), F.col(text).alias("_content"))
    return sort_by_content(rows, "_key", "_content", ["_row"], keep).filter("_first").select("_row.*")


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: the id, ``keep_id`` (id of the row that stays), ``group_size``, ``kept``, ``text_sha256``."""
    rows = sort_by_content(docs, id, text, None, keep)
    head = ["_head_part", "_head_run"]
    best = F.min("_id") if keep == "smallest" else F.max("_id")
    groups = rows.groupBy(*head).agg(best.alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1")
    found = rows.join(groups, head, "left")
    return found.select(
        F.col("_id").alias(id),
        F.when(F.col("group_size").isNull(), F.col("_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_first").alias("kept"),
        F.col("_sha256").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays (the newest, with the largest id)."""
    return exact_copies(read_table(spark, folder, "documents"), keep="largest")
