"""Bagged decision trees with seeded bootstrap weights, and out-of-bag accuracy.

A bootstrap sample of fraction f draws each row about Poisson(f) times; the
count is read from a seeded hash of (member, key) through the Poisson
distribution function, so every member's sample is reproducible and
independent of partitioning.  Each member is an MLlib tree trained with the
counts as instance weights; members vote on the class.  Out-of-bag accuracy
only counts the votes of members whose count for the row is 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.hashing import seeded_uniform


def poisson_count(u: Column, mean: float, max_count: int = 12) -> Column:
    """The Poisson(mean) count whose distribution function first exceeds u."""
    expr, cdf, p = F.lit(max_count), 0.0, math.exp(-mean)
    bounds = []
    for k in range(max_count):
        cdf += p
        bounds.append((k, cdf))
        p *= mean / (k + 1)
    for k, c in reversed(bounds):
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr


def fit_bagging(df: DataFrame, key: str, members: int = 10, fraction: float = 0.8, depth: int = 5, seed: int = 0):
    models = []
    for m in range(members):
        weighted = df.withColumn("_w", poisson_count(seeded_uniform(f"{seed}-{m}", key), fraction).cast("double"))
        tree = DecisionTreeClassifier(maxDepth=depth, weightCol="_w", seed=seed + m).fit(weighted.filter(F.col("_w") > 0))
        models.append(tree)
    return models


def vote(models: Sequence, df: DataFrame, key: str, classes: Sequence[float], seed: int = 0, fraction: float = 0.8,
         out_of_bag: bool = False) -> DataFrame:
    """(key, label, prediction) by majority vote (smallest class on ties); optionally out-of-bag only."""
    scored = df.select(key, "label", "features")
    for m, model in enumerate(models):
        scored = model.transform(scored).withColumnRenamed("prediction", f"_p{m}").drop("rawPrediction", "probability")
    votes = []
    for c in classes:
        total = F.lit(0)
        for m in range(len(models)):
            counted = F.col(f"_p{m}") == F.lit(c)
            if out_of_bag:
                counted = counted & (poisson_count(seeded_uniform(f"{seed}-{m}", key), fraction) == 0)
            total = total + counted.cast("int")
        votes.append(total)
    best, best_votes = F.lit(classes[0]), votes[0]
    for c, v in zip(classes[1:], votes[1:]):
        best = F.when(v > best_votes, F.lit(c)).otherwise(best)
        best_votes = F.greatest(best_votes, v)
    out = scored.select(key, "label", best.alias("prediction"), best_votes.alias("_votes"))
    return out.filter(F.col("_votes") > 0) if out_of_bag else out.drop("_votes")
