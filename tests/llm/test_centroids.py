"""Clusters from bit planes against whole numbers in numpy."""

import hashlib

import numpy as np

from quarry.llm.centroids import cluster_vectors, products, to_planes


def test_products_of_planes_are_exact():
    numbers = np.random.default_rng(1).integers(-(1 << 20), 1 << 20, (30, 64))
    planes = to_planes(numbers, 21)
    assert (products(planes, planes[:7]) == numbers @ numbers[:7].T).all()


def test_equals_whole_numbers(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(6, 64))[draw.integers(0, 6, 200)] + draw.normal(size=(200, 64)) / 4).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3, vectors[3].tolist()), (None, vectors[9].tolist())]
    # Without a place: null, short, with a null, not a number, infinite, huge.
    odd = [None, [1.0], [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64]
    frame = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    assigned, clusters = cluster_vectors(frame, clusters=5, rounds=3)
    got = sorted((r["vec_id"] is None, r["vec_id"], r["cluster"], r["distance"]) for r in assigned.collect())

    whole = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest()))
    centers = whole[order[:5]]

    def nearest():
        far = ((whole[:, None] - centers) ** 2).sum(axis=2)
        return far.argmin(axis=1), far.min(axis=1)

    for _ in range(3):
        found, _ = nearest()
        centers = np.array([whole[found == c].sum(axis=0) // (found == c).sum() if (found == c).any() else centers[c] for c in range(5)])
    found, far = nearest()
    assert got == sorted((i is None, i, int(c), int(d)) for (i, _), c, d in zip(rows, found, far, strict=True))
    assert {r["cluster"]: r["centroid"] for r in clusters.collect()} == {c: row.tolist() for c, row in enumerate(centers)}


def test_no_vectors(spark):
    assigned, clusters = cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert assigned.count() == 0 and clusters.count() == 0
