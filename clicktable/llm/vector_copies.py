"""Near copies among embeddings by product quantisation.

Vectors are scaled to length 1 and put into the inverted list of their nearest
coarse centre.  Within a list, a vector is stored as codes: what is left of it
after subtracting the centre is cut into parts, and each part is replaced by the
nearest entry of that part's codebook.  A vector is compared with the codes of a
list by looking up distances in a table of its own; pairs that may be near
enough, given how far each code is from its vector, are confirmed by their exact
cosine.

Two vectors of different lists lie on two sides of the plane half-way between
the centres, so the one nearer to the plane is at most half their distance from
it.  Each vector visits the lists whose plane is that near.  Of a distance in a
random direction only a small part points towards the plane; ``SURE`` standard
deviations of that part count as its largest value.

Centres and codebooks are fitted on a bounded sample; all vectors are indexed.
Equal vectors count as one until the end, and long lists are compared in blocks
of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.llm.components import connected
from clicktable.llm.neighbours import usable, vectors
from clicktable.llm.words import map_batches
from clicktable.session import staged
from clicktable.sources.tables import read_table

#: Vectors that centres and codebooks are fitted on, at most.
SAMPLE = 32_768
#: Vectors to a list, about, as long as there are no more than ``SAMPLE`` / 16 lists.
LIST = 64
PARTS = 8
CODES = 256
SURE = 4
#: Vectors on each side of a comparison, about.
BLOCK = 2048


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point."""
    half = (centres**2).sum(axis=1) / 2
    parts = [np.argmin(half - part @ centres.T, axis=1) for part in np.array_split(points, len(points) // 4096 + 1)]
    return np.concatenate(parts)


def means(points: np.ndarray, count: int, steps: int = 5) -> np.ndarray:
    """``count`` centres of the points by k-means, or all points if there are no more."""
    if len(points) <= count:
        return points
    centres = points[np.random.default_rng(7).choice(len(points), count, replace=False)]
    for _ in range(steps):
        near = closest(points, centres)
        often = np.bincount(near, minlength=count)
        sums = np.stack([np.bincount(near, column, count) for column in points.T], axis=1)
        centres = np.where(often[:, None] > 0, sums / np.maximum(often, 1)[:, None], centres).astype(points.dtype)
    return centres


def thinned(centres: np.ndarray, apart: float) -> np.ndarray:
    """Centres without those that are closer than ``apart`` to an earlier one: a dense group gets one list, not many."""
    kept = np.zeros(len(centres), bool)
    for i, centre in enumerate(centres):
        kept[i] = not (((centres[kept] - centre) ** 2).sum(axis=1) < apart**2).any()
    return centres[kept]


def in_parts(left: np.ndarray) -> np.ndarray:
    """Vectors cut into ``PARTS`` parts, the last one filled up with zeros."""
    width = ceil(left.shape[1] / PARTS)
    return np.pad(left, ((0, 0), (0, PARTS * width - left.shape[1]))).reshape(len(left), PARTS, width)


@dataclass
class Index:
    centres: np.ndarray
    books: list[np.ndarray]
    #: Largest distance of linked vectors, and of a vector from the plane towards a list that it visits.
    radius: float
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, vectors: int, least: float) -> Index:
        """Centres and codebooks for so many ``vectors``, to find pairs of cosine ``least`` or more."""
        sample = unit(sample)
        radius = sqrt(2 - 2 * least)
        centres = thinned(means(sample, min(SAMPLE // 16, ceil(vectors / LIST))), 1.5 * radius)
        parts = in_parts(sample - centres[closest(sample, centres)])
        return cls(centres, [means(parts[:, p], CODES) for p in range(PARTS)], radius, radius / 2 * min(1, SURE / sqrt(sample.shape[1])))

    def visits(self, points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The list that each point belongs to, and the other lists that may hold vectors linked with it."""
        away = ((self.centres**2).sum(axis=1) - 2 * points @ self.centres.T).astype(float)
        own = np.argmin(away, axis=1)
        more = away - away[np.arange(len(points)), own][:, None]
        gap = np.sqrt(np.maximum(0, ((self.centres[own] ** 2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * self.centres[own] @ self.centres.T)))
        near = more <= 2 * self.reach * gap
        near[np.arange(len(points)), own] = False
        return own, [np.flatnonzero(row) for row in near]

    def codes(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's code in every part, and its distance from what the codes stand for."""
        parts = in_parts(points - self.centres[own])
        codes = np.stack([closest(parts[:, p], book) for p, book in enumerate(self.books)], axis=1)
        missed = sum(((parts[:, p] - book[codes[:, p]]) ** 2).sum(axis=1) for p, book in enumerate(self.books))
        return codes.astype(np.uint8), np.sqrt(missed)

    def likely(self, asking: np.ndarray, of: int, codes: np.ndarray, missed: np.ndarray) -> np.ndarray:
        """Which vectors may be linked with which codes of list ``of``: a row for each vector."""
        parts = in_parts(asking - self.centres[of])
        found = np.zeros((len(asking), len(codes)), np.float32)
        for p, book in enumerate(self.books):
            table = (parts[:, p] ** 2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * parts[:, p] @ book.T
            found += table[:, codes[:, p]]
        return found <= (self.radius + missed + 1e-3) ** 2


def unit(points: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in single precision; scaled first, so that no square overflows."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    scaled = [x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b)]
    lengths = [np.linalg.norm(x, axis=1) for x in scaled]
    return scaled[0] @ scaled[1].T / (lengths[0][:, None] * lengths[1])


def index_batches(index: Index):
    def apply(batches):
        for whole in batches:
            for low in range(0, whole.num_rows, 1024):
                batch = whole.slice(low, 1024)
                points = unit(vectors(pa.table(batch.columns, batch.schema.names), "_vector"))
                own, visits = index.visits(points)
                codes, missed = index.codes(points, own)
                at = np.cumsum([0, *map(len, visits)])
                yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {
                    "_own": pa.array(own, pa.int32()),
                    "_visits": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(visits), pa.int32())),
                    "_codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "_missed": pa.array(missed, pa.float32()),
                })

    return apply


def roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest number that each of ``count`` numbers is connected with by pairs (a, b)."""
    found = np.arange(count)
    while True:
        least, before = np.minimum(found[a], found[b]), found.copy()
        np.minimum.at(found, a, least)
        np.minimum.at(found, b, least)
        found = found[found]
        if (found == before).all():
            return found


def list_links(index: Index, least: float):
    """Compares two blocks of one list's visitors, or one with itself: each vector's links, and the smallest id they lead to."""

    def apply(group: pa.Table) -> pa.Table:
        group = group.sort_by("_id")
        own, often, block = (group.column(c).to_numpy() for c in ("_own", "_n", "_block"))
        of, one, two = (group.column(c)[0].as_py() for c in ("_list", "_one", "_two"))
        exact = vectors(group, "_vector")
        points, member = unit(exact), own == of
        codes = np.frombuffer(b"".join(group.column("_codes").to_pylist()), np.uint8).reshape(-1, PARTS)
        missed = group.column("_missed").to_numpy()
        firsts, seconds = [], []
        sides = [(block == one, member & (block == two))] + [(~member & (block == two), member & (block == one))] * (one != two)
        for asking, stored in sides:
            asking, stored = np.flatnonzero(asking), np.flatnonzero(stored)
            if not len(asking) or not len(stored):
                continue
            likely = index.likely(points[asking], of, codes[stored], missed[stored])
            if one == two:
                likely &= ~member[asking][:, None] | (asking[:, None] < stored)
            rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
            near = likely[np.ix_(rows, columns)] & (cosines(exact[asking[rows]], exact[stored[columns]]) >= least)
            a, b = np.nonzero(near)
            firsts.append(asking[rows[a]])
            seconds.append(stored[columns[b]])
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (firsts, seconds))
        # A pair that meets in both of its lists counts in the one of the smaller number.
        visits = group.column("_visits").combine_chunks()
        known = np.repeat(np.arange(len(own)), visits.value_lengths().to_numpy()) * len(index.centres) + visits.flatten().to_numpy()
        once = member[a] | (of < own[a]) | ~np.isin(b * len(index.centres) + own[a], known)
        a, b = a[once], b[once]
        links = (np.bincount(a, often[b], len(own)) + np.bincount(b, often[a], len(own))).astype(np.int64)
        root, linked = pa.array(roots(a, b, len(own))), pa.array(links > 0)
        ids = group.column("_id")
        return pa.table({"_key": group.column("_key"), "a": ids, "b": ids.take(root), "links": links}).filter(linked)

    return apply


def vector_copies(data: DataFrame, least: float = 0.95, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each row's id, ``n_links``, ``component_id`` (smallest id reachable over links) and ``kept``.

    Two vectors are linked if their cosine is ``least`` or more.  Vectors that are
    null, zero, not finite, or of another length than most have no links, and are
    kept.  Rows that repeat a vector are linked with each other; rows that repeat
    an id with another vector share a component.  Rows without id are not linked
    either: they are kept, with a null component.
    """
    own = F.col(vector).cast("array<double>")
    key = F.when(F.col("_id").isNotNull() & usable(F.col("_vector")), F.concat_ws(" ", F.xxhash64("_vector"), F.xxhash64(F.lit(1), "_vector")))
    rows = data.select(F.col(id).alias("_id"), own.alias("_vector")).withColumn("_key", key)
    classes = rows.filter("_key IS NOT NULL").groupBy("_key").agg(F.min("_id").alias("_id"), F.count("*").alias("_n"), F.first("_vector").alias("_vector"))
    classes = staged(classes, "vectors")
    length = classes.agg(F.mode(F.size("_vector"))).first()[0] or 0
    classes = classes.filter(F.size("_vector") == length)
    known = rows.select("_id", "_key")
    if not length:
        return known.select(F.col("_id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = classes.orderBy(F.xxhash64("_key")).limit(SAMPLE).select("_vector").toArrow()
    index = Index.fit(vectors(sample, "_vector"), classes.count(), least)
    kinds = dict(classes.dtypes)
    fields = ", ".join(f"{c} {kinds[c]}" for c in classes.columns)
    indexed = staged(map_batches(classes, index_batches(index), fields + ", _own int, _visits array<int>, _codes binary, _missed float"), "indexed-vectors")

    visits = indexed.withColumn("_list", F.explode(F.concat(F.array("_own"), "_visits")))
    blocks = visits.groupBy("_list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    dealt = visits.join(F.broadcast(blocks), "_list")  # SAMPLE / 16 lists at most
    dealt = dealt.withColumn("_block", F.pmod(F.xxhash64("_key"), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")
    dealt = dealt.withColumns({"_one": F.least("_block", "_other"), "_two": F.greatest("_block", "_other")}).drop("_other")
    links = dealt.groupBy("_list", "_one", "_two").applyInArrow(list_links(index, least), f"_key string, a {kinds['_id']}, b {kinds['_id']}, links long")
    links = staged(links, "vector-links")

    parts = connected(links.select("a", "b")).withColumnRenamed("node", "_id")
    counts = links.groupBy("_key").agg(F.sum("links").alias("_links"))
    found = classes.drop("_vector").join(counts, "_key", "left").join(parts, "_id", "left")
    found = found.select("_key", (F.col("_n") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"), F.coalesce("component", "_id").alias("component_id"))
    result = known.join(found, "_key", "left").withColumn("component_id", F.coalesce("component_id", "_id"))
    kept = F.coalesce(F.col("_id") == F.col("component_id"), F.lit(True))
    return result.select(F.col("_id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", kept.alias("kept"))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is 0.95 or more."""
    return vector_copies(read_table(spark, folder, "embeddings"))
