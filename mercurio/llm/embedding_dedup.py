"""Near-duplicate embeddings of one label by product quantisation.

Directions (vectors of length one) are put into inverted lists by their nearest coarse centre;
what is left after the centre is coded by the nearest of ``CODES`` points in each subspace.
A vector looks through every list that can hold a partner: two directions of cosine ``c`` lie
within ``r = sqrt(2 - 2c)``, so a list is skipped only if the vector lies more than ``r`` behind
the plane between the list's centre and its own. In a list, distances to the coded points come
from a table per vector; a member is skipped only if its table distance exceeds ``r`` by more
than its stored coding error. The rest is ranked by exact cosine in double precision. Both
rules are bounds, not estimates, so every pair at or above the threshold is found.

Centres and code points are fitted on at most ``SAMPLE_ROWS`` vectors; every vector is indexed.
Equal vectors of a label are put together first and counted. A dense cluster leaves a task as
one link per vector.

Vectors of different length never link; each length has an index of its own. Vectors without a
label, and vectors that are null, zero or hold null or non-finite components, link with nothing
and are returned alone. Rows that repeat
a ``vec_id`` are each returned; their links are those of the id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.llm.links import group_starts, pair_slices, spanning_links
from mercurio.operators.components import connected_components
from mercurio.operators.current import discard, materialize

MIN_COSINE = 0.98
SAMPLE_ROWS = 8_192
VECTORS_PER_LIST = 256
MAX_LISTS = 512
SUBSPACES = 8
CODES = 64
ROUNDS = 8
VISITOR_SHARES = 4
PAIRS_AT_ONCE = 500_000
ROUNDING = 1e-4  # slack for the single-precision bounds


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Centres by Lloyd's rounds from evenly spaced rows; empty ones keep their place."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(ROUNDS):
        own = _nearest(points, centres)
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        count = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(count > 0, total / np.maximum(count, 1), centres)
    return centres.astype(np.float32)


class VectorIndex:
    """Coarse centres and subspace code points, fitted on a sample of directions."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.width = sample.shape[1]
        self.pad = -self.width % SUBSPACES
        directions = _directions(sample)
        self.centres = _k_means(directions, lists)
        rest = self.split(directions - self.centres[_nearest(directions, self.centres)])
        self.points = [_k_means(rest[:, s], CODES) for s in range(SUBSPACES)]

    def split(self, rows: np.ndarray) -> np.ndarray:
        """Rows cut into subspaces, the last one filled up with zeros."""
        return np.pad(rows, ((0, 0), (0, self.pad))).reshape(len(rows), SUBSPACES, -1).astype(np.float32)

    def encode(self, directions: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what is left after each row's centre, and the length of the coding error."""
        rest = self.split(directions - self.centres[own])
        codes = np.stack([_nearest(rest[:, s], p) for s, p in enumerate(self.points)], axis=1)
        error = sum(((rest[:, s] - p[codes[:, s]]) ** 2).sum(1) for s, p in enumerate(self.points))
        return codes.astype(np.uint8), np.sqrt(error)

    def probes(self, directions: np.ndarray, own: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of every list that can hold a point within ``radius`` of the row."""
        square = (self.centres ** 2).sum(1) - 2 * directions @ self.centres.T
        behind = square - square[np.arange(len(own)), own][:, None]
        apart = np.linalg.norm(self.centres[own][:, None] - self.centres[None], axis=2)
        return np.nonzero(behind <= 2 * (radius + ROUNDING) * apart + ROUNDING)


def _directions(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _place_rows(shared, radius: float):
    """Each vector at home in its list, for all shares, and visiting every list to look through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                directions = _directions(_matrix(batch.column("vector"), index.width))
                own = _nearest(directions, index.centres)
                row, other = index.probes(directions, own, radius)
                share = row % VISITOR_SHARES
                homes = np.repeat(np.arange(len(batch)), VISITOR_SHARES)
                take = pa.array(np.concatenate([homes, row]))
                lists = np.concatenate([own[homes] * VISITOR_SHARES + np.tile(np.arange(VISITOR_SHARES), len(batch)),
                                        other * VISITOR_SHARES + share])
                visiting = np.arange(len(take)) >= len(homes)
                yield pa.record_batch(
                    [pa.array(lists.astype(np.int64)), pa.array(visiting)] + [batch.column(c).take(take) for c in
                                                                              ("label", "vec_id", "copies", "vector")],
                    ["list", "visiting", "label", "vec_id", "copies", "vector"])
    return run


def _compare(shared, min_cosine: float, radius: float):
    """Links between visitors and homes of each list; rows come sorted, homes first."""
    def found(index, codes, error, own, vectors, ids, copies, starts, count):
        directions = _directions(vectors)
        exact = vectors.astype(np.float64)
        exact = exact / np.abs(exact).max(axis=1, keepdims=True)
        length = np.sqrt((exact * exact).sum(axis=1))
        for home, visitor in pair_slices(starts, count, PAIRS_AT_ONCE):
            first, last = visitor[0], visitor[-1] + 1
            rest = index.split(directions[first:last] - index.centres[own[first:last]])
            square = np.zeros(len(home), np.float32)
            for s, points in enumerate(index.points):
                table = ((rest[:, s][:, None] - points[None]) ** 2).sum(axis=2)
                square += table[visitor - first, codes[home, s]]
            near = np.sqrt(square) <= radius + error[home] + ROUNDING
            home, visitor = home[near], visitor[near]
            if not len(home):
                continue
            cosine = (exact[home] * exact[visitor]).sum(axis=1) / (length[home] * length[visitor])
            linked = (cosine >= min_cosine) | (ids[home] == ids[visitor])
            yield ids[visitor[linked]], ids[home[linked]], copies[home[linked]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        carried = None
        for batch in batches:
            if not len(batch):
                continue
            place = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("label", "list")], 1)
            if carried is not None and (place[0] == carried[0]).all():
                batch = pa.concat_batches([carried[1], batch])
                place = np.concatenate([np.repeat(carried[0][None], len(carried[1]), 0), place])
            visiting = batch.column("visiting").to_numpy(zero_copy_only=False)
            vectors = _matrix(batch.column("vector"), index.width)
            ids, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "copies"))
            starts = group_starts(np.ascontiguousarray(place).view([("a", "i8"), ("b", "i8")])[:, 0])
            sizes = np.diff(np.concatenate([starts, [len(place)]]))
            homes = np.add.reduceat(~visiting, starts, dtype=np.int64)
            carried = place[-1], batch.slice(int(starts[-1]), int(homes[-1]))
            own = place[:, 1] // VISITOR_SHARES
            codes, error = index.encode(_directions(vectors), own)
            count = np.where(visiting, np.repeat(homes, sizes), 0)
            a, b, partners = [], [], np.zeros(len(ids), np.int64)
            known, at = np.unique(ids, return_inverse=True)
            partners = np.zeros(len(known), np.int64)
            for visitor, home, number in found(index, codes, error, own, vectors, ids, copies, np.repeat(starts, sizes), count):
                np.add.at(partners, np.searchsorted(known, visitor), number)
                src, dst = spanning_links(visitor, home)
                a.append(src)
                b.append(dst)
            some = partners > 0
            links = spanning_links(np.concatenate(a), np.concatenate(b)) if a else (known[:0], known[:0])
            yield pa.record_batch([pa.array(np.concatenate([known[some], links[0]])),
                                   pa.array(np.concatenate([known[some], links[1]])),
                                   pa.array(np.concatenate([partners[some], np.zeros(len(links[0]), np.int64)]))],
                                  ["src", "dst", "partners"])
    return run


def _links_of_width(classes: DataFrame, width: int, min_cosine: float) -> DataFrame:
    """``(src, dst, partners)`` of the distinct vectors of one length, found through their own index."""
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("key1"), "key2").limit(SAMPLE_ROWS).select("vector").toArrow()
    lists = int(min(MAX_LISTS, max(1, total // VECTORS_PER_LIST)))
    index = VectorIndex(_matrix(sample.column(0).combine_chunks(), width), lists)
    shared = classes.sparkSession.sparkContext.broadcast(index)
    radius = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    placed = classes.select(F.xxhash64("label").alias("label"), F.col("first_id").alias("vec_id"), "copies", "vector").mapInArrow(
        _place_rows(shared, radius),
        "list long, visiting boolean, label long, vec_id long, copies long, vector array<double>")
    return materialize(placed.repartition("label", "list").sortWithinPartitions("label", "list", "visiting").mapInArrow(
        _compare(shared, min_cosine, radius), "src long, dst long, partners long"))


def embedding_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = rows.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # Two independent 64-bit hashes stand for a vector, so vectors need not be grouping keys.
    keyed = usable.withColumns({"key1": F.xxhash64("label", "vector"), "key2": F.xxhash64("vector", F.lit(2), "label")})
    classes = materialize(keyed.groupBy("label", "key1", "key2").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")))
    widths = [r["width"] for r in classes.select(F.size("vector").alias("width")).distinct().orderBy("width").collect()]
    if not widths:
        discard(classes)
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    # Vectors of different length are never alike; each length has an index of its own.
    found = reduce(DataFrame.unionByName, [_links_of_width(classes.where(F.size("vector") == width), width, min_cosine)
                                           for width in widths])
    counts = found.where("src = dst").groupBy("src").agg((F.sum("partners") - 1).alias("n_links"))
    labels = connected_components(found.where("src <> dst").select("src", "dst"),
                                  classes.select(F.col("first_id").alias("node")))
    linked = labels.join(counts, labels["node"] == counts["src"]).select("node", "n_links", "label")
    members = keyed.select("vec_id", "label", "key1", "key2").join(
        classes.select("label", "key1", "key2", "first_id"), ["label", "key1", "key2"])
    with_links = members.join(linked.withColumnRenamed("label", "component_id"), members["first_id"] == F.col("node")).select(
        "vec_id", "n_links", "component_id")
    alone = rows.where(~(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return with_links.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
                                                    & F.col("vec_id").isNotNull())
