"""Clusters of vectors around centroids, exact in integers, with most distances never computed.

Vectors are scaled to integers. Each also keeps its leading coordinates after a rotation to the principal components,
and the length of what they leave of it. The squared distance of the leading coordinates plus the squared difference
of the two remaining lengths never exceeds the squared distance of two vectors. So a centroid whose bound is above
the distance to another one is ruled out, and those that survive are compared in integers.

Tasks read the saved vectors once a round and return at most a sum and a count per cluster. Only these sums, whose
number and width don't depend on the data, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import read_table, saved

# Sums of squared differences of up to 1,000 such components fit in 64 bits.
LARGEST = 1 << 25
STORED = "id {kind}, vector binary, leading binary, rest double"


def whole_vectors(table: DataFrame, size: int) -> DataFrame:
    """(id, vector) of the rows whose vector has ``size`` components, none of them null, infinite or not a number."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col("vector").cast("array<double>")
    return table.select("id", vector.alias("vector")).where((F.size("vector") == size) & ~F.exists("vector", bad))


def leading_directions(vectors: DataFrame, size: int, leading: int) -> np.ndarray:
    """The first principal components of all vectors as columns; with fewer than two vectors, the first axes."""
    if len(vectors.take(2)) < 2:
        return np.eye(size)[:, :leading]
    rows = vectors.select(array_to_vector("vector").alias("vector"))
    return PCA(k=leading, inputCol="vector", outputCol="leading").fit(rows).pc.toArray()


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def _stored(vectors: DataFrame, scale: int, directions: np.ndarray) -> DataFrame:
    """Vectors as integers, floor(scale * x), with their leading rotated coordinates and the length of the rest."""

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            scaled = np.floor(scale * batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(directions)))
            if np.abs(scaled).max(initial=0) > LARGEST:
                raise ValueError(f"a component is beyond {LARGEST / scale}, so distances might not fit in 64 bits")
            leading, rest = rotated(scaled, directions)
            columns = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (scaled.astype(np.int32), leading)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns, pa.array(rest)], names=["id", "vector", "leading", "rest"])

    return saved(vectors.mapInArrow(run, STORED.format(kind=vectors.schema["id"].dataType.simpleString())), "vectors")


def rotated(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading coordinates of vectors, and the length of what these leave of them."""
    leading = vectors @ directions
    return leading, np.linalg.norm(vectors - leading @ directions.T, axis=1)


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller of equally near ones, and the squared distance."""
    centre, centre_rest = rotated(centroids.astype(float), directions)
    bounds = np.stack([((leading - c) ** 2).sum(1) + (rest - r) ** 2 for c, r in zip(centre, centre_rest)], axis=1)
    # Bounds are rounded, by far less than this part of the squared lengths.
    slack = 1e-9 * ((leading**2).sum(1) + rest**2 + (centre**2).sum(1).max() + (centre_rest**2).max() + 1)

    def distance(rows: np.ndarray | slice, to: np.ndarray) -> np.ndarray:
        apart = vectors[rows].astype(np.int64) - to
        return np.einsum("ij,ij->i", apart, apart)

    cluster = bounds.argmin(1)
    least = distance(slice(None), centroids[cluster])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= least + slack) & (cluster != number))
        found = distance(rows, centroid)
        better = (found < least[rows]) | ((found == least[rows]) & (number < cluster[rows]))
        least[rows[better]], cluster[rows[better]] = found[better], number
    return cluster, least


def _assigner(centroids: np.ndarray, directions: np.ndarray) -> Callable:
    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors, leading = _matrix(batch["vector"], np.int32, len(directions)), _matrix(batch["leading"], float, directions.shape[1])
        return vectors, *nearest(vectors, leading, batch["rest"].to_numpy(), centroids, directions)

    return assign


def moved(stored: DataFrame, centroids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of the vectors nearest to it; one without any stays."""
    assign, shape = _assigner(centroids, directions), centroids.shape

    def add_up(batches: Iterable[pa.RecordBatch]):
        sums, counts = np.zeros(shape, dtype=np.int64), np.zeros(shape[0], dtype=np.int64)
        for batch in batches:
            vectors, cluster, _ = assign(batch)
            order = np.argsort(cluster, kind="stable")
            found, starts, n = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(found):
                sums[found] += np.add.reduceat(vectors[order].astype(np.int64), starts, axis=0)
                counts[found] += n
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = stored.drop("id").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
    totals = parts.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    centroids = centroids.copy()
    for r in totals:
        centroids[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
    return centroids


def clusters(table: DataFrame, size: int, k: int, rounds: int = 10, scale: int = 1024, seed: int = 0, leading: int = 8) -> DataFrame:
    """(id, vector array) become (id, cluster, distance, cluster_inertia, inertia, centroid_sha256), a row per whole vector.

    Vectors that are null, of another size than ``size``, or with a component that is null or not finite are left out.
    The first centroids are the ``k`` vectors, or all if there are fewer, whose ``seed:id`` has the smallest SHA-256;
    rows without an id come last. Then vectors are assigned to the nearest centroid and centroids moved, ``rounds``
    times or until none moves. Repeated rows count as often as they occur. Distances are squared, in units of
    ``1 / scale``; inertia is their sum. Raises if a scaled component is beyond ``LARGEST``.
    """
    vectors = whole_vectors(table, size)
    directions = leading_directions(vectors, size, min(leading, size))
    stored = _stored(vectors, scale, directions)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = stored.orderBy(F.asc_nulls_last(drawn), "vector").select("vector").limit(k).collect()
    result = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    kind = table.schema["id"].dataType.simpleString()
    if not first:
        return table.sparkSession.createDataFrame([], f"id {kind}, {result}")
    centroids = np.frombuffer(b"".join(bytes(r[0]) for r in first), dtype=np.int32).reshape(-1, size).astype(np.int64)
    for _ in range(rounds):
        before, centroids = centroids, moved(stored, centroids, directions)
        if np.array_equal(before, centroids):
            break
    assign = _assigner(centroids, directions)

    def label(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            _, cluster, distance = assign(batch)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned = saved(stored.mapInArrow(label, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = [(number, part, sum(inertia.values()), digest(centroids[number])) for number, part in inertia.items()]
    about = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components."""
    table = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return clusters(table, size=64, k=8, seed=3).withColumnRenamed("id", "vec_id")
