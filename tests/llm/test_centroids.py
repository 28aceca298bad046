"""Clustering against plain integer k-means, and the bounds of the projection."""

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from scorebook.llm.centroids import Simplex, cluster_vectors, nearest, squared_distances


def plain_k_means(rows, clusters, rounds, size, scale=64):
    kept = [(i, [floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    fits = [x if x < 1 << 63 else None for x in (*inertia, sum(inertia))]
    return sorted((i, c, d, fits[c], fits[-1], centroids[c]) for (i, _), (d, c) in zip(kept, found))


def test_given_embeddings(spark, tiny):
    frame = spark.read.parquet(f"{tiny}/embeddings.parquet")
    want = plain_k_means([(r.vec_id, r.embedding) for r in frame.collect()], 16, 3, 64)
    assert sorted(map(tuple, cluster_vectors(frame).collect())) == want


@pytest.mark.parametrize("case", ["grid", "one point", "huge", "few"])
def test_odd_vectors(spark, case):
    """Made-up vectors with ties, repeated rows, too few rows, very large components and rows that don't count."""
    random = np.random.default_rng(3)
    vectors = {"grid": random.integers(-2, 3, (300, 3)) / 64, "one point": np.ones((40, 3)),
               "huge": random.integers(-6, 7, (60, 3)) * 2.0 ** 21, "few": random.random((4, 3))}[case].tolist()
    rows = [(k // 2, v) for k, v in enumerate(vectors)]
    bad = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [nan, 0.0, 0.0]), (905, [0.0, -inf, 0.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + bad], "vec_id long, embedding array<double>, cluster string")
    assert sorted(map(tuple, cluster_vectors(frame, clusters=8, size=3).collect())) == plain_k_means(rows, 8, 3, 3)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []


def test_bounds_hold_and_spare_distances():
    random = np.random.default_rng(8)
    centres = random.integers(-60, 60, (16, 64))
    points = np.repeat(centres, 50, axis=0) + random.integers(-9, 10, (800, 64))
    simplex = Simplex.of(centres, 8)
    a, b = simplex.apexes(points), simplex.apexes(centres)
    exact = np.stack([squared_distances(points, c[None]) for c in centres], axis=1)
    flat = ((a[:, None, :-1] - b[None, :, :-1]) ** 2).sum(axis=2)
    low, high = flat + (a[:, None, -1] - b[None, :, -1]) ** 2, flat + (a[:, None, -1] + b[None, :, -1]) ** 2
    assert (low <= exact + 1e-3).all() and (exact <= high + 1e-3).all()
    assert (low <= high.min(axis=1)[:, None]).mean() < 0.8
    numbers, distances = nearest(points, a, centres, b)
    assert (numbers == exact.argmin(axis=1)).all() and (distances == exact.min(axis=1)).all()
