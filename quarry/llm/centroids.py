"""Clusters of vectors around centroids, in exact whole numbers.

Components become integers, and each vector is kept as bit planes: one 64-bit word holds the same
binary digit of all 64 components. A product of two vectors is then the weighted sum of the ones
that each pair of planes has in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import stored

WIDTH = 64
#: Components up to this size keep squared distances within 64 bits.
LARGEST = 1 << 27
AT_ONCE = 4096


def to_planes(whole: np.ndarray, bits: int) -> np.ndarray:
    """The two's complement digits of ``(n, 64)`` integers as ``(n, bits)`` words, lowest digit first."""
    digits = (whole[:, None, :] >> np.arange(bits)[:, None]) & 1
    return np.packbits(digits.astype(np.uint8), axis=2).view(np.uint64)[:, :, 0]


def plane_weights(bits: int) -> np.ndarray:
    """What a one in each plane is worth; the highest is the sign's."""
    weights = 1 << np.arange(bits)
    weights[-1] *= -1
    return weights


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All dot products between vectors given as planes."""
    weights = plane_weights(a.shape[1])
    total = np.zeros((len(a), len(b)), np.int64)
    for i, high in enumerate(weights):
        for j, low in enumerate(weights):
            total += np.bitwise_count(a[:, None, i] & b[None, :, j]) * (high * low)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid, the first of equals, and the squared distance to it."""
    weights = plane_weights(planes.shape[1])
    own = np.zeros(len(planes), np.int64)
    for i, high in enumerate(weights):
        own += np.bitwise_count(planes[:, i, None] & planes) @ weights * high
    far = own[:, None] - 2 * products(planes, centroids) + np.diag(products(centroids, centroids))
    best = far.argmin(axis=1)
    return best, far[np.arange(len(far)), best]


def member_sums(planes: np.ndarray, cluster: np.ndarray, clusters: int) -> np.ndarray:
    """Per cluster, the sums of its vectors' components, and their number as the last column."""
    order = np.argsort(cluster, kind="stable")
    found, starts = np.unique(cluster[order], return_index=True)
    digits = np.unpackbits(planes[order].view(np.uint8), axis=1).reshape(len(planes), -1, WIDTH)
    ones = np.add.reduceat(digits, starts, axis=0, dtype=np.int64)
    sums = np.zeros((clusters, WIDTH + 1), np.int64)
    sums[found, :-1] = np.einsum("cpw,p->cw", ones, plane_weights(planes.shape[1]))
    sums[found, -1] = np.diff(np.append(starts, len(planes)))
    return sums


def _planes_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The planes of a batch's last column, some thousand vectors at a time."""
    words = np.frombuffer(b"".join(batch.column(batch.num_columns - 1).to_pylist()), np.uint64)
    words = words.reshape(batch.num_rows, -1)
    for first in range(0, len(words), AT_ONCE):
        yield first, words[first : first + AT_ONCE]


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """``(key, cluster, distance)`` per vector, and ``(cluster, size, inertia, centroid)`` per cluster.

    Components are multiplied by ``scale`` and rounded down. Centroids start as the vectors whose
    ``seed:key`` has the smallest SHA-256, and move ``rounds`` times to the mean of their members,
    rounded down; ties go to the smaller number, and a centroid without members stays.
    ``distance`` is squared, ``inertia`` its sum.

    Vectors that are null, not of 64 components, or hold null, non-finite or huge ones (``LARGEST`` and
    above, once scaled) take no part. Rows may repeat, and those without a key start no centroid unless
    others are lacking. Fewer vectors than clusters make fewer clusters; no vectors, two empty tables.
    """
    numbers = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    # Not-a-number compares as larger than all numbers.
    small = F.forall("vector", lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False)))
    kept = numbers.filter((F.size("vector") == WIDTH) & small)
    largest = kept.agg(F.max(F.array_max(F.transform("vector", lambda x: F.ceil(F.abs(x) * scale))))).first()[0]
    kind = kept.schema["key"].dataType.simpleString()
    bits = int(largest or 0).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(1).flatten().to_numpy().reshape(-1, WIDTH)
            parts = [to_planes(np.floor(numbers[i : i + AT_ONCE] * scale).astype(np.int64), bits) for i in range(0, len(numbers), AT_ONCE)]
            rows = [row.tobytes() for part in parts for row in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["key", "planes"])

    packed = stored(kept.mapInArrow(pack, f"key {kind}, planes binary"), "vector-planes")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = packed.orderBy(rank.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = np.frombuffer(b"".join(row["planes"] for row in first), np.uint64).reshape(-1, bits)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), WIDTH + 1), np.int64)
        for batch in batches:
            for _, planes in _planes_of(batch):
                total += member_sums(planes, nearest(planes, centroids)[0], len(centroids))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "total"])

    for _ in range(rounds if len(centroids) else 0):
        cells = packed.select("planes").mapInArrow(sums, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
        total = np.zeros((len(centroids), WIDTH + 1), np.int64)
        for cell, value in cells.collect():  # a number per cluster and component
            total.ravel()[cell] = value
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = to_planes(total[filled, :-1] // total[filled, -1:], bits)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, planes in _planes_of(batch):
                best, far = nearest(planes, centroids)
                keys = batch.column(0).slice(start, len(planes))
                yield pa.RecordBatch.from_arrays([keys, pa.array(best, pa.int32()), pa.array(far)], ["key", "cluster", "distance"])

    assigned = stored(packed.mapInArrow(assign, f"key {kind}, cluster int, distance long"), "vector-clusters")
    digits = np.unpackbits(centroids.view(np.uint8), axis=1).reshape(len(centroids), bits, WIDTH).astype(np.int64)
    whole = np.einsum("cpw,p->cw", digits, plane_weights(bits))
    known = vectors.sparkSession.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(whole)], "cluster int, centroid array<long>"
    )
    found = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    summary = known.join(found, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("inertia", F.lit(0)).alias("inertia"), "centroid"
    )
    return assigned.withColumnRenamed("key", key), summary
