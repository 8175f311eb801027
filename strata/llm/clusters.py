"""Clustering vectors around centroids, with most distances ruled out by fixed pivots (LAESA).

Vectors are turned into integers, so distances, sums and centroids are exact.  The
distances of every vector to a few pivots are stored once.  By the triangle
inequality, a centroid is at least as far from a vector as their distances to any
pivot differ; only centroids that this bound can't rule out are compared with the
vector itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.sources.tables import read_table

CENTROIDS = 16
ROUNDS = 3
PIVOTS = 6
SIZE = 64
SCALE = 64
LARGEST = 2**27  # beyond this a squared distance would not fit in 64 bits


@dataclass(frozen=True)
class Clusters:
    """``rows`` (id, ``cluster``, ``distance``: squared) and the centroids by cluster number."""

    rows: DataFrame
    centroids: np.ndarray


def whole_numbers(vector: Column, size: int = SIZE, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null for a vector that can't be used.

    Such a vector is null, has another number of components, or one that is null, not
    finite or too large for exact distances.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = (F.size(vector) == size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x)))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different points, each the farthest from those before it."""
    chosen, gap = points[:1], np.full(len(points), np.inf)
    while 0 < len(chosen) < count:
        gap = np.minimum(gap, lengths(points - chosen[-1]))
        if not gap.max() > 0:
            break
        chosen = np.vstack([chosen, points[gap.argmax()]])
    return chosen


def lengths(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", differences, differences).astype(float))


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the smaller number among equals, and its squared distance."""
    of_centroids = lengths(centroids[:, None] - pivots[None])
    bound = np.zeros((len(points), len(centroids)))
    for pivot in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - of_centroids[None, :, pivot]), out=bound)
    slack = 1e-12 * max(to_pivots.max(initial=1), of_centroids.max(initial=1))  # for rounded square roots
    bound = np.maximum(bound - slack, 0) ** 2 * (1 - 1e-12)

    def squared(rows: np.ndarray, numbers: np.ndarray | int) -> np.ndarray:
        apart = points[rows] - centroids[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    best = bound.argmin(axis=1)
    distance = squared(np.arange(len(points)), best)
    for number in range(len(centroids)):
        rows = np.flatnonzero((bound[:, number] <= distance) & (best != number))
        found = squared(rows, number)
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[better]], distance[rows[better]] = number, found[better]
    return best, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


Assign = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _assignment(centroids: np.ndarray, pivots: np.ndarray) -> Assign:
    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = _matrix(batch.column("point"), centroids.shape[1])
        return points, *nearest(points, _matrix(batch.column("to_pivots"), len(pivots)), centroids, pivots)

    return assign


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors, summed up in every task first."""
    assign = _assignment(centroids, pivots)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            points, best, _ = assign(batch)
            counts += np.bincount(best, minlength=len(centroids))
            for number in np.unique(best):
                totals[number] += points[best == number].sum(axis=0)
        yield pa.RecordBatch.from_pydict(
            {"cluster": np.arange(len(centroids)), "n": counts, "total": list(totals)},
            pa.schema({"cluster": pa.int64(), "n": pa.int64(), "total": pa.list_(pa.int64())}),
        )

    parts = table.select("point", "to_pivots").mapInArrow(sums, "cluster bigint, n bigint, total array<bigint>")
    exact = parts.select("cluster", "n", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at")
    moved = centroids.copy()
    for row in exact.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")).collect():
        if row["n"]:
            moved[row["cluster"], row["at"]] = int(row["sum"]) // row["n"]
    return moved


def clustered(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1
) -> Clusters:
    """Assign every usable vector to the nearest of ``count`` centroids after ``rounds`` of moving them.

    The centroids start as the vectors whose ids have the smallest hashes; with fewer
    vectors there are fewer centroids.  Repeated ids and equal vectors each count, and
    a centroid without vectors stays where it is.  Vectors that :func:`whole_numbers`
    can't use are left out, as are other columns.  Without vectors the result is empty.
    """
    usable = df.select(F.col(id_column), whole_numbers(F.col(vector_column)).alias("point")).filter("point IS NOT NULL")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    first = usable.orderBy(drawn, "point").limit(count).collect()
    centroids = np.array([row["point"] for row in first], np.int64).reshape(-1, SIZE)
    pivots = spread_out(centroids, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = lengths(_matrix(batch.column("point"), SIZE)[:, None] - pivots[None])
            column = pa.array(list(apart), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "to_pivots"])

    id_type = usable.schema[id_column].dataType.simpleString()
    key = f"`{id_column}` {id_type}"
    table = stored(usable.mapInArrow(measure, f"{key}, point array<bigint>, to_pivots array<double>"), "clusters")
    if first:
        for _ in range(rounds):
            centroids = _moved(table, centroids, pivots)
    assign = _assignment(centroids, pivots)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = assign(batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32()), pa.array(distance, pa.int64())], [id_column, "cluster", "distance"])

    return Clusters(stored(table.mapInArrow(final, f"{key}, cluster int, distance bigint"), "clusters"), centroids)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and squared distance of every vector, with the inertia and a digest of its cluster."""
    found = clustered(read_table(spark, root, "embeddings"))
    sums = {r["cluster"]: r["inertia"] for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]
    about = [(number, inertia, sum(sums.values()), digests[number]) for number, inertia in sums.items()]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    return found.rows.join(F.broadcast(spark.createDataFrame(about, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
