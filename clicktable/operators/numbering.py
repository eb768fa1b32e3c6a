"""Row numbers within groups of any size, without bringing a group together.

Rows are dealt out by range, so a large group spreads over many tasks; each
task numbers its own share, and the counts of the tasks before it are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktable.session import staged


def placed(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``df`` as a written table in range order, with the number of the range in ``_part``."""
    return staged(df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()), "ranges")


def numbered(ranges: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of ``placed()`` from 0 in each group; group columns must not be null."""
    keys = ["_part", *group]
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(*keys).agg(F.count("*").alias("_rows")).withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    rows = ranges.withColumn("_local", local).join(offsets.drop("_rows"), keys)
    return rows.withColumn(name, F.col("_local") + F.col("_before")).drop("_local", "_before", "_part")


def dealt_evenly(df: DataFrame, parts: int) -> DataFrame:
    """``df`` in exactly ``parts`` partitions whose sizes differ by one row at most.

    Rows are dealt in turn by their position in the whole table.  ``df`` is read
    twice, first to count the rows of its partitions.
    """
    bits = 33  # monotonically_increasing_id has the partition above these bits, the row below
    rows = df.withColumn("_at", F.monotonically_increasing_id())
    before, starts = 0, []
    for part, n in sorted(rows.groupBy(F.shiftright("_at", bits)).count().collect()):  # one row per partition
        starts.append((part, before))
        before += n
    starts = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    placed = rows.withColumn("_part", F.shiftright("_at", bits)).join(F.broadcast(starts), "_part")
    at = F.col("_start") + F.col("_at").bitwiseAND((1 << bits) - 1)
    return placed.withColumn("_to", (at % parts).cast("int")).repartitionById(parts, "_to").select(*df.columns)
