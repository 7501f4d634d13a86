"""Centroid clustering of vectors by bisector tournaments.

The points as near to one centroid as to another form a plane.  Its integer
normal and threshold are worked out once for each pair of centroids, so one
linear sign test tells which of the two is nearer.  A vector's nearest centroid
is what is left after a tournament of k - 1 such tests; only the distance to the
winner is ever computed.  Vectors are scaled to integers first, so all results
are exact and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.tables import with_python, written


@dataclass(frozen=True)
class Clustering:
    """``assigned`` has the id, ``cluster`` and squared ``distance`` of every vector; ``centroids`` one row per cluster."""

    assigned: DataFrame
    centroids: np.ndarray


class Bisectors:
    """Sign tests between all pairs of integer centroids."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid; of equally near ones the smallest."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival  # zero leaves the smaller number standing
        return winner


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(id, vector): each usable vector with its components as ``floor(scale * x)``."""
    limit = isqrt(2**60 // dimensions)  # sums of products then fit 64 bits
    # floor of a huge double saturates, so the bound is checked on the double
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < limit))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") == dimensions) & fits)
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _next_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; a centroid without vectors stays."""
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests, members, sums = Bisectors(centroids), np.zeros(count, np.int64), np.zeros((count, dimensions), np.int64)
        for batch in batches:
            vectors = _matrix(batch, dimensions)
            cluster = tests.nearest(vectors)
            members += np.bincount(cluster, minlength=count)
            np.add.at(sums, cluster, vectors)
        cells = np.arange(count * dimensions)
        yield pa.RecordBatch.from_pydict({"cell": cells, "members": np.repeat(members, dimensions), "total": sums.ravel()})

    parts = rows.mapInArrow(run, "cell long, members long, total long").groupBy("cell")
    out = centroids.copy()
    for cell, members, total in parts.agg(F.sum("members"), F.sum(F.col("total").cast("decimal(20,0)"))).collect():
        if members:
            out.flat[cell] = int(total) // members
    return out


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> Clustering:
    """Cluster vectors around ``clusters`` centroids in ``rounds`` of Lloyd's algorithm.

    The first centroids are the vectors whose ids have the smallest SHA-256
    hashes under ``seed``; all vectors take part in every round.

    Left out are null vectors, those of another length than ``dimensions``, with
    null or non-finite components, or with components so large that squared
    distances leave 64 bits (beyond about two million at 64 dimensions).  Null
    and repeated ids are kept, one row each.  With fewer vectors than
    ``clusters`` every vector starts one; without any the result is empty.
    """
    key = vectors.schema[id_col].dataType.simpleString()
    rows = with_python(written(scaled_vectors(vectors, id_col, vector_col, dimensions, scale)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(digest, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        centroids = _next_centroids(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = Bisectors(centroids)
        for batch in batches:
            found = _matrix(batch, dimensions)
            cluster = tests.nearest(found)
            distance = ((found - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned = rows.mapInArrow(assign, f"id {key}, cluster int, distance long")
    return Clustering(written(assigned.withColumnRenamed("id", id_col)), centroids)
