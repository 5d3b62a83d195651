"""Centroid clustering of embeddings in exact integer arithmetic.

Components become integers, so sums don't depend on the order of rows and every run gives the same
clusters.  An integer component takes few values.  Each round a task therefore tabulates, for
every dimension, the squared difference between each value that occurs and each centroid; the distance of a
vector is then a sum of table rows, one for each dimension.  Only sums for each cluster leave the tasks, and
Spark adds them up before one row for each cluster reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.session import read_table, stored

SCALE = 1024  # a component of 1.0 becomes this integer
LARGEST = 1 << 27  # components beyond count as this, so that distances fit 64 bits
ROWS_PER_STEP = 4096


def occurring(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of an integer column, and for each row the place of its value among them."""
    low, span = int(column.min()), int(np.ptp(column)) + 1
    if span > 4 * len(column) + 1024:
        return np.unique(column, return_inverse=True)
    present = np.zeros(span, bool)
    present[column - low] = True
    return np.flatnonzero(present) + low, (np.cumsum(present) - 1)[column - low]


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each vector (a row) to each centroid, from lookup tables."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        values, place = occurring(column)
        total += np.take((values[:, None] - centres) ** 2, place, axis=0)
    return total


def _matrices(batches: Iterator[pa.RecordBatch], column: str, dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_PER_STEP):
            batch = whole.slice(at, ROWS_PER_STEP)
            yield batch, batch.column(column).flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Of each cluster that has vectors: their number and their sum."""
    dimensions = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, matrix in _matrices(batches, "components", dimensions):
            nearest = distances(matrix, centroids).argmin(axis=1)
            count += np.bincount(nearest, minlength=len(centroids))
            for c in np.unique(nearest).tolist():
                sums[c] += matrix[nearest == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count), pa.array(sums.tolist())],
                                         names=["cluster", "count", "sums"])

    wide = T.DecimalType(38, 0)
    rows = (vectors.select("components").mapInArrow(run, "cluster long, count long, sums array<long>")
            .where("count > 0").groupBy("cluster")
            .agg(F.sum("count").alias("count"), *[F.sum(F.col("sums")[i].cast(wide)).alias(f"s{i}") for i in range(dimensions)])
            .collect())  # one row for each cluster
    return {r["cluster"]: (r["count"], [int(r[f"s{i}"]) for i in range(dimensions)]) for r in rows}


def integer_vectors(embeddings: DataFrame, dimensions: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, components) of the vectors with ``dimensions`` components, none of them NULL, infinite or NaN."""
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int")
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(
        F.col(key), F.transform(vector, whole).alias("components"))


def cluster_vectors(embeddings: DataFrame, clusters: int, dimensions: int, rounds: int = 10, seed: int = 3,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Group vectors around ``clusters`` centroids by ``rounds`` rounds of Lloyd's algorithm.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:key``, in that order.  Of equally near
    centroids the one with the smaller number wins; a centroid without vectors stays where it is.

    Returns a row for each usable vector (see ``integer_vectors``): the key, cluster, distance (squared, in units of
    1 / 1024), cluster_inertia and inertia (distances summed over the cluster and over all), and centroid
    (its final components).  Vectors without a key take part, but start a centroid only if too few others
    can.  Repeated rows count each; with fewer vectors than clusters there are fewer clusters.  Components
    beyond 131,072 count as that.  Without a usable vector the result is empty.
    """
    vectors = stored(integer_vectors(embeddings, dimensions, key, vector), "vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = vectors.orderBy(name.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([r["components"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        moved = centroids.copy()
        for c, (count, sums) in _sums(vectors, centroids).items():
            moved[c] = [s // count for s in sums]
        if (moved == centroids).all():
            break  # all further rounds would change nothing either
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, "components", dimensions):
            found = distances(matrix, centroids)
            nearest = found.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)),
                                              pa.array(found[np.arange(len(found)), nearest])],
                                             names=[key, "cluster", "distance"])

    schema = T.StructType([vectors.schema[0], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    placed = stored(vectors.mapInArrow(assign, schema), "clusters")
    inertia = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = placed.sparkSession.createDataFrame(  # one row for each cluster
        [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(facts), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the 64-dimensional document embeddings, to balance or inspect topics.

    Returns vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 (of the centroid's
    components in decimal, joined by commas).
    """
    found = cluster_vectors(read_table(spark, root, "embeddings"), clusters=8, dimensions=64)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
