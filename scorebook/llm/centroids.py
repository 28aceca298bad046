"""K-means over whole numbers; an n-simplex projection spares most exact distances."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.session import scratch_root

#: Vectors whose exact distances are worked out together.
_ROWS = 4096

_LONGEST = (1 << 63) - 1


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of whole numbers, as Python integers where 64 bits might not hold them."""
    if max(np.abs(a.astype(np.float64)).max(initial=0), np.abs(b.astype(np.float64)).max(initial=0)) * 2 * a.shape[-1] ** 0.5 >= 1 << 31:
        a, b = a.astype(object), b.astype(object)
    return ((a - b) ** 2).sum(axis=-1)


@dataclass
class Simplex:
    """Pivots as corners of a simplex, from their distances alone.

    A point's distances to the pivots place it as the apex of a larger
    simplex: coordinates in the pivots' space and a height above it. Two
    points are at least as far apart as their apexes, and at most as far as
    with one apex below the base.
    """

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, most: int) -> Simplex:
        """Choose up to ``most`` pivots, each next one highest above the simplex so far, until the points lie nearly in it."""
        simplex = cls(points[:1], np.zeros((0, 0)))
        while len(simplex.pivots) < most:
            apexes = simplex.apexes(points)
            top = int(apexes[:, -1].argmax())
            if apexes[top, -1] < 0.1 * np.sqrt((apexes ** 2).sum(axis=1).max()) + 1e-9:
                break
            corners = np.pad(simplex.corners, ((0, 1), (0, 1)))
            corners[-1] = apexes[top]
            simplex = cls(np.vstack([simplex.pivots, points[top]]), corners)
        return simplex

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates in the base and height of each point."""
        squares = np.stack([squared_distances(points, pivot[None]) for pivot in self.pivots], axis=1).astype(np.float64)
        sides = (squares[:, :1] - squares[:, 1:] + (self.corners ** 2).sum(axis=1)) / 2
        base = np.linalg.solve(self.corners, sides.T).T if len(self.corners) else sides
        return np.column_stack([base, np.sqrt(np.maximum(squares[:, 0] - (base ** 2).sum(axis=1), 0))])


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and exact squared distance to each point's nearest centroid; of equally near ones the first.

    Only centroids whose lower bound is not above the least upper bound are
    compared exactly.
    """
    flat = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    low = flat + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    # The bounds are rounded, which matters only among distances that are nearly equal.
    slack = 1e-6 * ((apexes ** 2).sum(axis=1) + (centres ** 2).sum(axis=1).max()) + 1e-6
    rows, numbers = np.nonzero(low <= (high.min(axis=1) + slack)[:, None])
    exact = squared_distances(points[rows], centroids[numbers])
    order = np.lexsort((numbers, exact, rows))
    first = order[np.searchsorted(rows[order], np.arange(len(points)))]
    return numbers[first], exact[first]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1, pivots: int = 8) -> DataFrame:
    """Cluster vectors in whole numbers, so that every run gives the same result.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are left out.
    Vectors of another ``size`` or with a null or non-finite component are
    left out too; equal rows count as often as they occur. A component x
    becomes floor(scale * x). The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``; fewer vectors than ``clusters``
    make fewer centroids, none an empty result. After each round a centroid is
    the floor of its vectors' mean, and an empty one stays. Adds ``cluster``,
    ``distance`` (squared; the largest long stands for any beyond it),
    ``cluster_inertia``, ``inertia`` (null if too large) and ``centroid``.

    The distances to the pivots are worked out once, and the apexes are saved
    with the vectors. A round sends each task's sums, not vectors.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where((F.size("embedding") == size) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "point").limit(clusters)
    result = "vec_id long, cluster int, distance long"
    centroids = np.array([row.point for row in first.collect()], dtype=np.int64).reshape(-1, size)
    if not len(centroids):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    simplex = Simplex.of(centroids, pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("point"), np.int64)) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes), pa.list_(pa.float64()))], ["vec_id", "point", "apex"])

    saved = f"{scratch_root(spark)}/clusters-{spark.sql('select uuid()').first()[0]}"
    whole.mapInArrow(project, "vec_id long, point array<long>, apex array<double>").write.parquet(saved)
    placed = spark.read.parquet(saved)

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        centres = simplex.apexes(centroids)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                points = _matrix(part.column("point"), np.int64)
                yield part.column("vec_id"), points, *nearest(points, _matrix(part.column("apex"), np.float64), centroids, centres)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros(centroids.shape, dtype=object), np.zeros(len(centroids), dtype=np.int64)
            for _, points, numbers, _ in assigned(batches, centroids):
                for cluster in np.unique(numbers).tolist():
                    own = points[numbers == cluster]
                    small = np.abs(own.astype(np.float64)).max() < 1 << 50
                    totals[cluster] += own.sum(axis=0) if small else own.astype(object).sum(axis=0)
                    counts[cluster] += len(own)
            yield pa.RecordBatch.from_pydict({
                "cluster": pa.array(np.repeat(np.arange(len(centroids)), size), pa.int32()),
                "place": pa.array(np.tile(np.arange(size), len(centroids)), pa.int32()),
                "total": pa.array([str(total) for total in totals.ravel()]), "members": pa.array(np.repeat(counts, size))})

        added = (placed.mapInArrow(sums, "cluster int, place int, total string, members long").groupBy("cluster", "place")
                 .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")))
        centroids = centroids.copy()
        for row in added.where("members > 0").collect():
            centroids[row.cluster, row.place] = int(row.total) // row.members

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, distances in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(np.minimum(distances, _LONGEST).astype(np.int64))],
                                             ["vec_id", "cluster", "distance"])

    found = placed.mapInArrow(assign, result).checkpoint()
    spread = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in spread.values() or sum(spread.values()) > _LONGEST else sum(spread.values())
    about = spark.createDataFrame([(k, spread.get(k), total, c.tolist()) for k, c in enumerate(centroids)],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, its distance, the clusters' inertia and a digest of each centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
