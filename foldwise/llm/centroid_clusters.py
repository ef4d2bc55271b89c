"""Clusters of vectors around centroids, with most distances ruled out by zone maps.

The vectors are laid out once along a Hilbert curve and cut into blocks, so a block holds vectors that
lie close together, and each block is stored with the least and greatest value of every component. The
distance from a centroid to that box bounds its distance to all vectors in it: a centroid whose least
distance exceeds another's greatest can't be nearest to any of them. The vectors of a block are
compared exactly with the centroids that remain.

The curve runs through the directions in which the starting centroids differ most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.vectors import matrix, whole_numbers
from foldwise.session import materialize, ship_package

BLOCK = 256
AXES = 7
AXIS_BITS = 9  # AXES * AXIS_BITS fit a signed 64-bit number


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """Where each row of ``points`` (from 0 to ``2**bits`` - 1) lies along the Hilbert curve.

    Follows Skilling (2004): undo the turns of each level, then read the bits as a Gray code.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips
    place = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            place = place << 1 | (x[axis] >> level & 1)
    return place


def _curve(centroids: np.ndarray):
    """A column function: the place of a vector on the curve through the main axes of ``centroids``."""
    middle = centroids.mean(axis=0)
    axes = np.linalg.svd(centroids - middle, full_matrices=False)[2][:AXES].T
    reach = 2 * np.abs((centroids - middle) @ axes).max() + 1

    @F.arrow_udf("long")
    def place(vectors: pa.Array) -> pa.Array:
        along = (matrix(vectors, len(middle)) - middle) @ axes
        cells = np.clip((along / reach + 1) * (1 << AXIS_BITS - 1), 0, (1 << AXIS_BITS) - 1)
        return pa.array(hilbert_place(cells, AXIS_BITS))

    return place


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, rows.astype(np.int32).ravel())


def _blocks(width: int):
    """Consecutive rows (id, vector) as blocks with their boxes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, starts = matrix(batch.column(1), width), np.arange(0, batch.num_rows, BLOCK)
            if not len(starts):
                continue
            ends = np.append(starts, len(x)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, batch.column(0)), pa.ListArray.from_arrays(ends * width, x.astype(np.int32).ravel()),
                 _lists(np.minimum.reduceat(x, starts)), _lists(np.maximum.reduceat(x, starts))],
                names=["ids", "vectors", "low", "high"])

    return run


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to some vector in the box."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest * nearest).sum(axis=1) <= (farthest * farthest).sum(axis=1).min())


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids (ties: the smaller number) and squared distances of each block."""
    for block in range(batch.num_rows):
        ids, vectors, low, high = (batch.column(k)[block].values for k in range(4))
        x = vectors.to_numpy().astype(np.int64).reshape(len(ids), -1)
        some = candidates(low.to_numpy(), high.to_numpy(), centroids)
        apart = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids[some]], axis=1)
        best = apart.argmin(axis=1)
        yield ids, x, some[best], apart[np.arange(len(x)), best]


def _sums(centroids: np.ndarray):
    """Rows (cluster, place, total): sums of the components, and at the end the number of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for _ids, x, nearest, _distance in _assigned(batch, centroids):
                for c in np.unique(nearest):
                    own = x[nearest == c]
                    total[c, :-1] += own.sum(axis=0)
                    total[c, -1] += len(own)
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])],
                                         names=["cluster", "place", "total"])

    return run


def _nearest(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _x, nearest, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                                 names=["id", "cluster", "distance"])

    return run


@dataclass
class Clusters:
    """``assigned`` has a row (id, cluster, squared distance) per vector; ``centroids`` a row per cluster."""

    assigned: DataFrame
    centroids: np.ndarray


def cluster_vectors(table: DataFrame, order: Column, clusters: int = 16, rounds: int = 3, scale: int = 64,
                    components: int = 64, id: str = "vec_id", vector: str = "embedding") -> Clusters:
    """Clusters the vectors of ``table`` that have ``components`` finite components.

    Components are rounded down to multiples of 1 / ``scale`` and counted in those units. The first
    ``clusters`` vectors by ``order`` are the starting centroids, fewer if there are fewer vectors. Every
    round moves each centroid to the mean of its vectors, rounded down; one without vectors stays.
    Null, short, long and non-finite vectors are left out. Repeated rows count as often as they occur,
    and a null id is an id like others. The id is a long column.
    """
    ship_package(table.sparkSession)
    kept = table.select(F.col(id).cast("long").alias("id"), whole_numbers(vector, scale).alias("vector")).filter(
        F.size("vector") == components)
    first = kept.withColumnRenamed("id", id).orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, components)
    if not len(first):
        return Clusters(kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    # The id is part of the order, so that many equal vectors are spread over tasks.
    laid_out = kept.withColumn("place", _curve(centroids)("vector")).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    blocks = materialize(laid_out.select("id", "vector").mapInArrow(
        _blocks(components), "ids array<long>, vectors array<int>, low array<int>, high array<int>"), "vector-blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster long, place long, total long")
        total = np.zeros((len(centroids), components + 1), np.int64)
        for r in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():  # one number per component
            total[r.cluster, r.place] = r.total
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :-1] // total[filled, -1:]
    return Clusters(materialize(blocks.mapInArrow(_nearest(centroids), "id long, cluster int, distance long"), "clusters"), centroids)
