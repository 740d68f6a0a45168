"""Exact centroid clustering of vectors, with zone maps along a space-filling curve.

Vectors are put in the order of a Hilbert curve, which keeps near ones together, and cut into
blocks that know the smallest and largest value of every component. The distances from a
centroid to the nearest and the farthest corner of such a box bound its distances to all vectors
inside. A centroid whose nearest corner is farther away than another one's farthest corner can't
be the nearest to any of them, so each block is only compared with the centroids that are left.

All arithmetic is on whole numbers, so results don't depend on how the vectors are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.components import materialize

#: Components of a vector, units per 1.0, clusters and rounds.
DIMENSIONS, SCALE, CLUSTERS, ROUNDS = 64, 1024, 8, 10
#: Vectors from this size on have squared distances that no long can hold.
LARGEST = 1 << 17
#: Components along which the curve runs, those that vary most, and bits for each.
CURVE_AXES, CURVE_BITS = 8, 7
#: Vectors in a block.
BLOCK_VECTORS = 512


def hilbert_index(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whole numbers below ``2 ** bits``.

    From the highest bit down, each axis either mirrors or swaps the lower bits of the first one;
    the Gray code of what remains is the index.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            inverted = (axis >> bit) & 1 == 1
            swapped = np.where(inverted, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(inverted, lower, swapped)
            axis ^= swapped
    for number in range(1, len(axes)):
        axes[number] ^= axes[number - 1]
    flip = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= flip
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> bit) & 1
    return index


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(False).reshape(-1, dimensions)


def _curve_batches(axes: list[int], low: np.ndarray, high: np.ndarray, dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), dimensions)[:, axes]
            cells = (points - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)
            yield batch.append_column("place", pa.array(hilbert_index(cells)))
    return run


def _block_batches(dimensions: int):
    """Cut sorted vectors into blocks with their box and sum."""
    def block(ids: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
        columns = [vectors.min(0), vectors.max(0), vectors.sum(0)]
        return pa.record_batch([pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([vectors.tobytes()], pa.binary()),
                                *[pa.array([c.tolist()], pa.list_(pa.int64())) for c in columns]],
                               names=["ids", "vectors", "low", "high", "total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), dimensions)
            for start in range(0, len(vectors), BLOCK_VECTORS):
                yield block(batch.column("vec_id").slice(start, BLOCK_VECTORS), vectors[start:start + BLOCK_VECTORS])
    return run


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector inside the box."""
    below, above = low - centroids, centroids - high
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Every block with the cluster and squared distance of its vectors."""
    for batch in batches:
        for block in batch.to_pylist():
            vectors = np.frombuffer(block["vectors"], np.int64).reshape(-1, centroids.shape[1])
            left = possible_centroids(np.array(block["low"]), np.array(block["high"]), centroids)
            distances = np.stack([((vectors - centroids[c]) ** 2).sum(1) for c in left])
            yield block, vectors, left[distances.argmin(0)], distances.min(0)


def _total_batches(centroids: np.ndarray):
    """Count, summed distance and summed vectors of every cluster within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, inertia = np.zeros((2, len(centroids)), np.int64)
        total = np.zeros_like(centroids)
        for block, vectors, cluster, distance in _assigned(batches, centroids):
            np.add.at(inertia, cluster, distance)
            count += np.bincount(cluster, minlength=len(centroids))
            if (cluster == cluster[0]).all():
                total[cluster[0]] += block["total"]
            else:
                np.add.at(total, cluster, vectors)
        used = np.flatnonzero(count)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(inertia[used]),
                               pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                              names=["cluster", "n", "inertia", "total"])
    return run


def _member_batches(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, cluster, distance in _assigned(batches, centroids):
            yield pa.record_batch([pa.array(block["ids"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])
    return run


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, its components times ``scale`` as whole numbers, rounded down.

    Vectors of another length, and those with a component that is null, not finite or not below
    ``LARGEST`` in size, are left out.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is above every number
    return embeddings.where((F.size(values) == dimensions) & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    )


def _blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """The vectors in blocks along the curve, stored in the shared checkpoint folder."""
    at = [F.col("vector")[i].cast("double") for i in range(dimensions)]
    spread = vectors.agg(F.array(*[F.var_pop(x) for x in at]).alias("spread"), F.array(*map(F.min, at)).alias("low"),
                         F.array(*map(F.max, at)).alias("high")).first()
    axes = sorted(range(dimensions), key=lambda i: (-(spread.spread[i] or 0), i))[:CURVE_AXES]
    low, high = (np.array([bound[i] or 0 for i in axes]).astype(np.int64) for bound in (spread.low, spread.high))
    placed = vectors.mapInArrow(_curve_batches(axes, low, high, dimensions), "vec_id long, vector array<long>, place long")
    # The id keeps very many vectors of one place from landing in one task.
    return materialize(placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").mapInArrow(
        _block_batches(dimensions), "ids array<long>, vectors binary, low array<long>, high array<long>, total array<long>"))


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Cluster of every vector, by rounds of assigning vectors and moving centroids to their mean.

    ``embeddings`` needs ``vec_id`` (long) and ``embedding`` (numbers); other columns are ignored,
    and :func:`whole_vectors` says which rows take part. The first centroids are the vectors whose
    ids have the smallest SHA-256 values, of ``"3:"`` and the id; vectors without an id come last.
    Repeated rows count each time. Fewer vectors than ``clusters`` give as many clusters as there
    are vectors. A vector goes to the nearest centroid, on a tie to the smaller number; an empty
    cluster keeps its centroid.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``,
    the distances summed over the cluster and over all vectors, and ``centroid``.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, dimensions, scale)
    digest = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    seeds = vectors.orderBy(F.asc_nulls_last(digest), "vector").limit(clusters).collect()
    if not seeds:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid array<long>")
    centroids = np.array([seed.vector for seed in seeds], np.int64)
    blocks = _blocks(vectors, dimensions)

    def totals() -> list:
        """One row per cluster, whatever the number of vectors."""
        sums = [F.sum(F.col("total")[i]) for i in range(dimensions)]
        return blocks.mapInArrow(_total_batches(centroids), "cluster int, n long, inertia long, total array<long>") \
            .groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), F.array(*sums).alias("total")) \
            .collect()

    for _ in range(rounds):
        moved = centroids.copy()
        for row in totals():
            moved[row.cluster] = [part // row.n for part in row.total]
        if (moved == centroids).all():  # later rounds would change nothing
            break
        centroids = moved
    last = totals()
    whole = sum(row.inertia for row in last)
    summary = spark.createDataFrame([(row.cluster, row.inertia, whole, centroids[row.cluster].tolist()) for row in last],
                                    "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    members = blocks.mapInArrow(_member_batches(centroids), "vec_id long, cluster int, distance long")
    return members.join(F.broadcast(summary), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
