"""Balancing classes with synthetic rows between neighbours of the same class.

Vectors are maps from terms to weights.  Neighbours are searched for a bounded
number of seed rows of each class, drawn at random: their weights, listed by term,
travel to every task, and each row of the class is compared with all of them while
it passes.  So the work grows with the rows and not with their pairs, and classes of
up to ``SEEDS`` rows have every row as a seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.hashing import seeded_uniform
from strata.operators.sampling import per_class_sample
from strata.session import materialize

SEEDS = 500
WEIGHTS_AT_ONCE = 4096


class SeedIndex:
    """Seed rows of one class: by term, the weight that every seed has."""

    def __init__(self, ids: list[int], vectors: list[dict[str, float]], k: int):
        self.ids, self.k = np.array(ids), k
        self.terms = {term: i for i, term in enumerate(sorted({t for v in vectors for t in v}))}
        self.weights = np.zeros((len(self.terms) + 1, len(ids)))  # the last row is for terms that no seed has
        for seed, vector in enumerate(vectors):
            for term, weight in vector.items():
                self.weights[self.terms[term], seed] = weight
        self.norms = (self.weights**2).sum(axis=0)
        self.distance = np.full((len(ids), k), np.inf)
        self.other = np.zeros((len(ids), k), np.int64)

    def compare(self, ids: list[int], vectors: list[list[tuple[str, float]]]) -> None:
        """Keep the ``k`` nearest of the rows seen so far for every seed."""
        other = np.array(ids)
        dots = np.zeros((len(ids), len(self.ids)))
        norms = np.zeros(len(ids))
        for at, vector in enumerate(vectors):
            weights = np.array([w for _, w in vector])
            norms[at] = weights @ weights
            for start in range(0, len(vector), WEIGHTS_AT_ONCE):
                part = slice(start, start + WEIGHTS_AT_ONCE)
                dots[at] += weights[part] @ self.weights[[self.terms.get(t, -1) for t, _ in vector[part]]]
        apart = np.maximum(self.norms[:, None] + norms - 2 * dots.T, 0)
        apart[self.ids[:, None] == other] = np.inf
        distance = np.hstack([self.distance, apart])
        nearest = np.argpartition(distance, self.k - 1, axis=1)[:, : self.k]
        self.other = np.take_along_axis(np.hstack([self.other, np.broadcast_to(other, apart.shape)]), nearest, axis=1)
        self.distance = np.take_along_axis(distance, nearest, axis=1)


def nearest_of_class(rows: DataFrame, seeds: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other rows of the same class for each seed: ``id``, ``other``, squared ``distance`` and ``place``.

    Both tables have ``id``, ``class`` and ``vector``.  There are fewer neighbours if the class is smaller.
    """
    known: dict[str, tuple[list[int], list[dict[str, float]]]] = {}
    for row in seeds.select("id", "class", "vector").toLocalIterator():
        ids, vectors = known.setdefault(row["class"], ([], []))
        ids.append(row["id"])
        vectors.append(row["vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes: dict[str, SeedIndex] = {}
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                groups: dict[str, tuple[list, list]] = {}
                for key, name, vector in zip(*(part.column(c).to_pylist() for c in ("id", "class", "vector"))):
                    ids, vectors = groups.setdefault(name, ([], []))
                    ids.append(key)
                    vectors.append(vector)
                for name, group in groups.items():
                    if name not in indexes:
                        indexes[name] = SeedIndex(*known[name], k)
                    indexes[name].compare(*group)
        for index in indexes.values():
            found = np.isfinite(index.distance)
            columns = np.broadcast_to(index.ids[:, None], found.shape)[found], index.other[found], index.distance[found]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["id", "other", "distance"])

    near = rows.filter(F.col("class").isin(*known)).select("id", "class", "vector").mapInArrow(search, "id bigint, other bigint, distance double")
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return near.withColumn("place", place).filter(F.col("place") <= k)


def balanced(rows: DataFrame, k: int = 3, seeds: int = SEEDS, seed: int = 1) -> DataFrame:
    """Add synthetic rows until every class of two or more rows is as large as the largest.

    ``rows`` has a unique ``id``, a ``class`` and a ``vector`` (term to weight).  A
    synthetic row lies at a random place between a seed and one of its ``k`` nearest
    neighbours of the same class; it has ``synthetic`` set and the id of its seed.
    """
    real = rows.select("id", "class", "vector", F.lit(False).alias("synthetic"))
    sizes = {r["class"]: r["n"] for r in rows.groupBy("class").agg(F.count(F.lit(1)).alias("n")).collect()}
    missing = {c: max(sizes.values()) - n for c, n in sizes.items() if 1 < n < max(sizes.values())}
    if not missing:
        return real
    drawn = materialize(per_class_sample(rows.filter(F.col("class").isin(*missing)), "id", "class", seeds, seed))
    near = materialize(nearest_of_class(rows, drawn, k))
    others = near.join(rows.select(F.col("id").alias("other"), F.col("vector").alias("near")), "other")
    pairs = drawn.join(others.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("place", "near"))).alias("near")), "id")

    wanted = F.create_map(*[F.lit(x) for pair in missing.items() for x in pair])[F.col("class")]
    count = F.create_map(*[F.lit(x) for c in missing for x in (c, min(seeds, sizes[c]))])[F.col("class")]
    place = F.row_number().over(Window.partitionBy("class").orderBy("id")) - 1
    copies = F.floor(wanted / count) + (place < wanted % count).cast("long")
    made = pairs.withColumn("copies", copies).filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    other = F.try_element_at("near", F.floor(seeded_uniform(f"{seed}-near", "id", "copy") * F.size("near")).cast("int") + 1)
    share = seeded_uniform(f"{seed}-share", "id", "copy")

    def between(_, a, b):
        return F.coalesce(a, F.lit(0.0)) + share * (F.coalesce(b, F.lit(0.0)) - F.coalesce(a, F.lit(0.0)))

    return real.unionByName(made.select("id", "class", F.map_zip_with("vector", other, between).alias("vector"), F.lit(True).alias("synthetic")))
