"""Nearest neighbours through a few stable projections and a kd-tree.

Vectors are projected on eight random normal directions and indexed by a
kd-tree of that space.  A query takes the tree's leaves by their projected
distance, compares the original vectors in them, and stops once a chi-square
test says that a vector so far away in projection is unlikely to be nearer than
those found: over distance squared, the squared projected distance of any
vector is chi-square distributed.  One extra component turns the largest inner
product into the smallest distance.

All rows are indexed, in blocks of bounded size; each block of queries meets
each block of rows in a task of its own.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktable.session import ship_package, staged
from clicktable.sources.tables import read_table

DIRECTIONS = 8
LEAF = 64


def chi_square(x: np.ndarray | float) -> np.ndarray | float:
    """Distribution function of chi-square with ``DIRECTIONS`` (an even number) degrees of freedom."""
    half, term, total = np.asarray(x) / 2, 1.0, 0.0
    for i in range(DIRECTIONS // 2):
        total = total + term
        term = term * half / (i + 1)
    return 1 - np.exp(-half) * total


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A kd-tree's leaves: a row of points for each (-1 where it has fewer), and the leaves' lower and upper corners."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        part = open_.pop()
        if len(part) <= LEAF:
            leaves.append(part)
            continue
        own = points[part]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(part) // 2)
        open_ += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    low, high = (np.array([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    members = np.full((len(leaves), LEAF), -1)
    for row, leaf in zip(members, leaves):
        row[: len(leaf)] = leaf
    return members, low, high


def search(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, longest: float, k: int, sure: float):
    """For each query: the positions of its ``k`` nearest rows but its own, and their inner products."""
    directions = np.random.default_rng(11).standard_normal((rows.shape[1] + 1, DIRECTIONS))
    extra = np.sqrt(np.maximum(0, longest**2 - (rows**2).sum(axis=1)))
    points = rows @ directions[:-1] + extra[:, None] * directions[-1]
    members, low, high = build(points)
    # Rows by leaf, so that a leaf is read in one piece; places without a row have id -1.
    leaves, names = rows[members], np.where(members < 0, -1, ids[members])
    for query, own in zip(queries, query_ids):
        at = query @ directions[:-1]
        away = (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=1)
        near, leaf, step = np.argsort(away), 0, 16
        best, products, least = np.zeros(0, ids.dtype), np.zeros(0), -np.inf
        while leaf < len(near):
            if len(best) == k:
                reach = max(1e-12, query @ query + longest**2 - 2 * products[-1])
                if chi_square(away[near[leaf]] / reach) >= sure:
                    break
            block = near[leaf : leaf + step]
            scores, taken = leaves[block] @ query, names[block]
            good = (members[block] >= 0) & (taken != own) & (scores >= least)
            best, products = np.concatenate([best, taken[good]]), np.concatenate([products, scores[good]])
            first = np.lexsort((best, -products))[:k]
            best, products, leaf, step = best[first], products[first], leaf + step, 2 * step
            least = products[-1] if len(best) == k else -np.inf
        yield best, products


def vectors(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(table.num_rows, -1)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(data: DataFrame, queries: DataFrame, k: int = 20, sure: float = 0.3, block: int = 16384, query_block: int = 512, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for each of ``queries``: query_id, rank, id, score.

    A query's own id is no candidate; ties go to the smaller id.  Vectors that
    are null, zero, not finite, or of another length than most take no part.
    Rows that repeat an id count as one, with the smallest of their vectors.
    ``sure``: how certain the test has to be before a search stops.
    """
    def pick(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id).alias("_id"), F.col(vector).cast("array<double>").alias("_vector"))
        return own.filter(F.col("_id").isNotNull() & usable(F.col("_vector"))).groupBy("_id").agg(F.min("_vector").alias("_vector"))

    rows = staged(pick(data), "vectors")
    length = F.sqrt(F.aggregate("_vector", F.lit(0.0), lambda total, x: total + x * x))
    size, n, longest = rows.agg(F.mode(F.size("_vector")), F.count("*"), F.max(length)).first()
    asked = pick(queries).filter(F.size("_vector") == (size or 0))
    rows = rows.filter(F.size("_vector") == (size or 0))
    blocks, query_blocks = max(1, ceil(n / block)), max(1, ceil(asked.count() / query_block))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = rows.withColumn("_rows", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int")).withColumn("_queries", every(query_blocks))
    right = asked.withColumn("_queries", F.pmod(F.xxhash64("_id"), F.lit(query_blocks)).cast("int")).withColumn("_rows", every(blocks))
    kind = dict(rows.dtypes)["_id"]

    def compare(own: pa.Table, asking: pa.Table) -> pa.Table:
        query_ids, ids, scores = [], [], []
        if own.num_rows and asking.num_rows:
            names = asking.column("_id").to_numpy()
            found = search(vectors(own, "_vector"), own.column("_id").to_numpy(), vectors(asking, "_vector"), names, longest, k, sure)
            for name, (near, products) in zip(names, found):
                query_ids.append(np.full(len(near), name))
                ids.append(near)
                scores.append(products)
        flat = lambda parts, empty: np.concatenate([np.zeros(0, empty), *parts])
        return pa.table({"query_id": flat(query_ids, np.int64), "_id": flat(ids, np.int64), "score": flat(scores, float)})

    ship_package(data.sparkSession)
    found = left.groupBy("_rows", "_queries").cogroup(right.groupBy("_rows", "_queries")).applyInArrow(compare, f"query_id {kind}, _id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("_id").alias(id), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    data = read_table(spark, folder, "embeddings")
    return nearest(data, data.filter("vec_id % 20 = 0"))
