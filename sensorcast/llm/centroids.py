"""Cluster vectors around centroids, measuring again only those whose nearest centroid may have changed."""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import cut_lineage
from sensorcast.operators.reduction import sum_arrays, to_blob

SCALE = 256
BLOCK_ROWS = 4096
# Blocks that one task works on.
BLOCKS_PER_TASK = 32
# More than the rounding errors of distances and of their sums.
MARGIN = 1e-6


def largest_component(dimensions: int) -> float:
    """The largest component, before scaling, for which squared distances stay exact in double precision."""
    return (2 ** 51 / dimensions) ** 0.5 / SCALE


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length and only finite components, none beyond ``largest_component``."""
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= largest_component(dimensions)), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64))


def first_centroids(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """The ``n`` vectors (``vec_id, vector``) with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("vector", mark.alias("mark")).orderBy("mark", "vector").limit(n).collect()
    return whole_numbers(np.array([r["vector"] for r in rows], np.float64))


def _blocks(vectors: DataFrame) -> DataFrame:
    """``block, ids, numbers``: the scaled vectors in blocks of up to ``BLOCK_ROWS``, laid out by block."""
    fields = ["block", "ids", "numbers"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                numbers = whole_numbers(part.column("vector").flatten().to_numpy(zero_copy_only=False)).astype("<i4")
                block = (part.column("task")[0].as_py() << 32) + n
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())), pa.array([numbers.tobytes()])], fields)
                n += 1

    rows = vectors.select("vec_id", "vector", F.spark_partition_id().cast("long").alias("task"))
    return cut_lineage(rows.mapInArrow(run, "block long, ids array<long>, numbers binary"))


class GapHeaps:
    """The clusters of one block's vectors, each with a heap of how long its vectors stay.

    A vector stays as long as its centroid is nearer than all others.  Its gap is
    the distance to the second nearest centroid less that to the nearest one, and
    every move of the centroids narrows it by a known drift at most.  Heaps are
    ordered by the gap plus the drift summed up when it was measured, so whatever
    has expired lies on top, and a look at the top skips all others.
    """

    def __init__(self, n_clusters: int, rows: np.ndarray, expiry: np.ndarray, sizes: np.ndarray):
        ends = np.cumsum(sizes)
        self.heaps: list = [(expiry[b - n:b], rows[b - n:b]) for b, n in zip(ends, sizes)] or [((), ())] * n_clusters

    def pop_expired(self, drift: np.ndarray) -> tuple[list[int], list[int]]:
        """The vectors whose gap may be gone, with the clusters they leave."""
        rows, clusters = [], []
        for cluster, limit in enumerate(drift.tolist()):
            expiry, members = self.heaps[cluster]
            if len(expiry) and expiry[0] <= limit + MARGIN:
                heap = list(zip(expiry.tolist(), members.tolist()))
                while heap and heap[0][0] <= limit + MARGIN:
                    rows.append(heapq.heappop(heap)[1])
                    clusters.append(cluster)
                self._put(cluster, heap)
        return rows, clusters

    def push(self, clusters: np.ndarray, rows: np.ndarray, expiry: np.ndarray) -> None:
        for cluster in np.unique(clusters).tolist():
            keys, members = self.heaps[cluster]
            heap = list(zip(np.asarray(keys).tolist(), np.asarray(members).tolist()))
            for key, row in zip(expiry[clusters == cluster].tolist(), rows[clusters == cluster].tolist()):
                heapq.heappush(heap, (key, row))
            self._put(cluster, heap)

    def _put(self, cluster: int, heap: list) -> None:
        self.heaps[cluster] = np.array([k for k, _ in heap]), np.array([r for _, r in heap], "<i4")

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(keys) for keys, _ in self.heaps], "<i4")
        return np.concatenate([r for _, r in self.heaps]).astype("<i4"), np.concatenate([k for k, _ in self.heaps]).astype("<f8"), sizes


def two_nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(nearest, squared, second squared)`` for each vector, exact for whole numbers; the smaller number wins a tie."""
    squared = (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids ** 2).sum(axis=1)
    nearest, rows = squared.argmin(axis=1), np.arange(len(vectors))
    best = squared[rows, nearest]
    squared[rows, nearest] = np.inf
    return nearest, best, squared.min(axis=1)


STATE = "block long, rows binary, expiry binary, sizes binary, part long, numbers binary"


def _reassign(blocks: DataFrame, state: DataFrame | None, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The heaps of every block after one assignment, and a row for each task with the changes of the clusters' sums and sizes."""
    k, d = centroids.shape
    names = [part.split()[0] for part in STATE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes, task = np.zeros((k, d + 1), np.int64), None
        for batch in batches:
            for row in batch.to_pylist():
                task = row["part"]
                vectors = np.frombuffer(row["numbers"], "<i4").reshape(-1, d)
                old = [np.frombuffer(row[c] or b"", t) for c, t in (("rows", "<i4"), ("expiry", "<f8"), ("sizes", "<i4"))]
                heaps = GapHeaps(k, *old)
                if row["sizes"] is None:
                    expired, left = np.arange(len(vectors)), None
                else:
                    popped, left = heaps.pop_expired(drift)
                    expired = np.array(popped, np.int64)
                if len(expired):
                    chosen = vectors[expired]
                    nearest, best, second = two_nearest(chosen.astype(np.float64), centroids)
                    heaps.push(nearest, expired, np.sqrt(second) - np.sqrt(best) + drift[nearest])
                    counted = np.column_stack([chosen, np.ones(len(chosen), np.int64)]).astype(np.int64)
                    moved = slice(None) if left is None else nearest != np.array(left)
                    np.add.at(changes, nearest[moved], counted[moved])
                    if left is not None:
                        np.subtract.at(changes, np.array(left)[moved], counted[moved])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), *(pa.array([a.tobytes()]) for a in heaps.arrays()), pa.array([None], pa.int64()), pa.array([None], pa.binary())], names)
        if task is not None:
            empty = [pa.array([None], pa.int64()), *(pa.array([None], pa.binary()) for _ in range(3))]
            yield pa.RecordBatch.from_arrays([*empty, pa.array([task]), pa.array([to_blob(changes)])], names)

    if state is None:
        joined = blocks.select("block", "numbers", *(F.lit(None).cast("binary").alias(c) for c in ("rows", "expiry", "sizes")))
    else:
        joined = blocks.join(state, "block").select("block", blocks["numbers"], "rows", "expiry", "sizes")
    return cut_lineage(joined.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(run, STATE))


def _drift(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How much the move from ``old`` to ``new`` centroids can narrow the gap of each cluster's vectors."""
    moved = np.sqrt(((new - old) ** 2).sum(axis=1))
    others = [np.delete(moved, i).max(initial=0) for i in range(len(moved))]
    return moved + np.array(others)


def cluster_vectors(vectors: DataFrame, n_clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector (``vec_id, embedding``).

    Components are multiplied by 256 and rounded down, and all further work is
    in exact whole numbers: squared distances, centroids (the floor of the mean)
    and ties, which go to the cluster with the smaller number.  Each round
    assigns all vectors and then moves the centroids; a last assignment follows.
    A centroid without vectors stays where it is.

    Null vectors and those of another length are left out, and so are vectors
    with components that are null, not finite or beyond ``largest_component``.
    Repeated rows count as often as they occur.  With fewer vectors than
    ``n_clusters`` each one starts a cluster, and an empty table gives none.

    Vectors are stored once, in blocks.  A round reads them next to a small table
    of heaps, measures only those whose gap has expired, and sends the changes
    of sums, added up on the executors, to the Spark driver: one array with a row
    for each cluster.
    """
    wide = F.col("embedding").cast("array<double>")
    vectors = vectors.select(F.col("vec_id").cast("long"), wide.alias("vector")).where(usable(F.col("vector"), dimensions))
    centroids = first_centroids(vectors, n_clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    blocks = _blocks(vectors)
    tasks = 1 + blocks.count() // BLOCKS_PER_TASK
    # Cached rows keep their layout, so that a round moves only the heaps, not the vectors.
    blocks = blocks.repartition(tasks, "block").persist()
    state, drift, sums = None, np.zeros(len(centroids)), np.zeros((len(centroids), dimensions + 1), np.int64)
    for _ in range(rounds):
        result = _reassign(blocks, state, centroids, drift)
        state = result.where("block is not null").drop("part", "numbers")
        sums += sum_arrays(result.where("block is null").select("part", "numbers"), result.rdd.getNumPartitions())
        moved = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids).astype(np.float64)
        drift, centroids = drift + _drift(centroids, moved), moved
    state = _reassign(blocks, state, centroids, drift).where("block is not null").drop("part", "numbers")
    placed = _distances(blocks, state, centroids)
    blocks.unpersist()
    return _with_totals(placed, centroids)


def _distances(blocks: DataFrame, state: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["numbers"], "<i4").reshape(-1, centroids.shape[1]).astype(np.float64)
                cluster = np.empty(len(vectors), np.int32)
                cluster[np.frombuffer(row["rows"], "<i4")] = np.repeat(np.arange(len(centroids)), np.frombuffer(row["sizes"], "<i4"))
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    joined = blocks.join(state, "block").select("ids", "numbers", "rows", "sizes")
    return cut_lineage(joined.mapInArrow(run, "vec_id long, cluster int, distance long"))


def _with_totals(placed: DataFrame, centroids: np.ndarray) -> DataFrame:
    totals = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    sha = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    rows = [{"number": i, "cluster_inertia": n, "inertia": sum(totals.values()), "centroid_sha256": sha[i]} for i, n in totals.items()]
    # One row for each cluster.
    table = placed.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<number: int, cluster_inertia: long, inertia: long, centroid_sha256: string>>")))
    return placed.join(F.broadcast(table), F.col("cluster") == F.col("number")).drop("number")
