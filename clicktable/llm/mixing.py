"""Mix sources to target weights by systematic sampling.

Each document's expected number of copies is its source's target over its
source's size.  Summed up along the source, with one random offset added, a
document is taken once for every integer that its share of the sum crosses.
Along each source documents are ordered by size, so the words taken stay
within about one document of the target.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktable.llm.words import word_count
from clicktable.operators.numbering import numbered, placed
from clicktable.sources.tables import read_table

SOURCE = ["_no_source", "_source"]


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Size and target of each source; one row per source, so the unpartitioned windows stay small.

    A source's target stops at ``most`` times its size.  With sources in order
    of (cap / weight), those before some point are capped, and the level at
    that point is what each unit of weight gets among the rest.
    """
    sources = sizes.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(*SOURCE)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), *SOURCE)
    every = Window.partitionBy()
    capped = F.coalesce(F.sum("_cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * F.lit(float(share)) - capped) / open_weight
    sources = sources.withColumn("_order", F.row_number().over(by_ratio)).withColumn("_level", level)
    uncapped = F.when(F.col("_cap") > F.col("_weight") * F.col("_level"), F.struct("_order", "_level"))
    final = F.min(uncapped).over(every)["_level"]
    target = F.coalesce(F.least("_cap", F.col("_weight") * final), F.col("_cap"))
    return sources.select(*SOURCE, "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each document is taken: id, ``size`` in words, ``source_size``, ``target``, ``copies``, ``taken`` (words).

    Sources in code-point order, null last, weigh ``weights`` in turn; the mix
    holds ``share`` times all words.  Every row of ``docs`` has a row here.
    Texts without words, and sources of such texts, have size 0 and take nothing.
    """
    sizes = docs.select(
        F.col(id).alias("_id"),
        F.col(source).isNull().alias("_no_source"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
        word_count(F.col(text)).alias("size"),
    )
    order = ["size", "_id"]
    ranges = placed(sizes, SOURCE, order)
    targets = source_targets(ranges, weights, share, most)
    rows = numbered(ranges, SOURCE, order, "_at").join(targets, SOURCE)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), *SOURCE), F.lit(1 << 40)) / F.lit(float(1 << 40))
    crossed = F.floor(rate * (F.col("_at") + 1) + offset) - F.floor(rate * F.col("_at") + offset)
    copies = F.least(crossed, F.ceil(rate)).cast("long")
    return rows.select(
        F.col("_id").alias(id), "_no_source", "_source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """``docs`` in its own columns, each row as often as the mix takes it.

    Rows that repeat an id within a source are taken as often as one of them
    on average over their number; rows without id likewise.
    """
    keys = ["_no_source", "_source", "_key", "_no_key"]
    marks = lambda c: {"_no_key": F.col(c).isNull(), "_key": F.coalesce(F.col(c).cast("string"), F.lit(""))}
    plan = mix_plan(docs, id=id, text=text, source=source, **settings).withColumns(marks(id))
    plan = plan.groupBy(*keys).agg(F.round(F.avg("copies")).cast("int").alias("_copies")).filter("_copies > 0")
    own = docs.select(
        F.struct("*").alias("_row"),
        F.col(source).isNull().alias("_no_source"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
        *[mark.alias(c) for c, mark in marks(id).items()],
    )
    taken = own.join(plan, keys).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.select("_row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: half as many words again as there are, sources weighing 3, 1 and 2 in turn."""
    plan = mix_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")
