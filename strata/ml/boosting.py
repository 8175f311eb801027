"""Boosted decision stumps (discrete multi-class AdaBoost, SAMME) as Spark aggregations.

Each round needs one aggregation: the weighted class totals of every
(feature, threshold bin).  The driver receives that small table (features x bins
x classes), picks the stump with the lowest weighted error, and the row weights
are updated by a column expression.  Weights are checkpointed every few rounds
so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Stump:
    feature: str
    threshold: float      # rows with value <= threshold go left; NULL goes right
    left: object
    right: object
    alpha: float

    def predict(self) -> Column:
        x = F.col(self.feature)
        return F.when(x <= F.lit(self.threshold), F.lit(self.left)).otherwise(F.lit(self.right))


@dataclass
class BoostedStumps:
    classes: list
    stumps: list[Stump] = field(default_factory=list)

    def decision(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Predict the class with the largest summed stump weight (the first class on ties)."""
        votes = []
        for c in self.classes:
            total = F.lit(0.0)
            for s in self.stumps:
                total = total + F.when(s.predict() == F.lit(c), F.lit(s.alpha)).otherwise(F.lit(0.0))
            votes.append(total)
        best = F.lit(self.classes[0])
        best_score = votes[0]
        for c, v in zip(self.classes[1:], votes[1:]):
            best = F.when(v > best_score, F.lit(c)).otherwise(best)
            best_score = F.greatest(best_score, v)
        return df.withColumn(name, best)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedStumps:
        parts = json.loads(spark.read.text(path, wholetext=True).first()[0])
        return cls(parts["classes"], [Stump(**stump) for stump in parts["stumps"]])


def candidate_thresholds(df: DataFrame, features: Sequence[str], bins: int = 32) -> dict[str, list[float]]:
    """Split points per feature: approximate quantiles, deduplicated (one pass over the data)."""
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 10_000).alias(f) for f in features]).first()
    return {f: sorted({float(v) for v in (row[f] or [])}) for f in features}


def fit_adaboost(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    rounds: int = 100,
    bins: int = 32,
    checkpoint_every: int = 10,
) -> BoostedStumps:
    """SAMME boosting of depth-1 trees; alpha = ln((1 - err) / err) + ln(K - 1)."""
    classes = sorted(r[0] for r in df.select(label).distinct().collect())
    k = len(classes)
    thresholds = candidate_thresholds(df, features, bins)
    # bin b of feature f holds values in (t[b-1], t[b]]; the last bin holds values above every split point
    bin_cols = {}
    for f in features:
        t = thresholds[f]
        arr = F.array(*[F.lit(v) for v in t]) if t else F.array().cast("array<double>")
        x = F.col(f).cast("double")
        bin_cols[f] = F.when(x.isNull(), F.lit(-1)).otherwise(F.size(F.filter(arr, lambda v: v < x)))
    data = df.select(label, *features, *[bin_cols[f].alias(f"_bin_{i}") for i, f in enumerate(features)])
    data = data.withColumn("_w", F.lit(1.0)).checkpoint(eager=True)
    model = BoostedStumps(classes)
    pending: list[Stump] = []
    for m in range(rounds):
        w = F.col("_w")
        for s in pending:
            w = w * F.when(s.predict() != F.col(label), F.lit(math.exp(s.alpha))).otherwise(F.lit(1.0))
        weighted = data.withColumn("_cw", w)
        long = weighted.select(
            label, "_cw",
            F.explode(F.array(*[F.struct(F.lit(i).alias("f"), F.col(f"_bin_{i}").alias("b")) for i in range(len(features))])).alias("s"),
        )
        table = long.groupBy("s.f", "s.b", label).agg(F.sum("_cw").alias("w")).collect()
        stump, err = _best_stump(table, features, thresholds, classes, label)
        if stump is None:
            break
        if err <= 0:
            stump.alpha = 1.0
            model.stumps.append(stump)
            break
        if err >= 1 - 1 / k:
            break
        stump.alpha = math.log((1 - err) / err) + math.log(k - 1)
        model.stumps.append(stump)
        pending.append(stump)
        if len(pending) >= checkpoint_every:
            data = data.withColumn("_w", w_all(pending, label)).checkpoint(eager=True)
            pending = []
    return model


def w_all(stumps: Sequence[Stump], label: str) -> Column:
    w = F.col("_w")
    for s in stumps:
        w = w * F.when(s.predict() != F.col(label), F.lit(math.exp(s.alpha))).otherwise(F.lit(1.0))
    return w


def _best_stump(table, features, thresholds, classes, label):
    """Lowest weighted error over every feature and split point; ties keep the first found."""
    by_feature: dict[int, dict[int, dict]] = {}
    total_by_class: dict = {c: 0.0 for c in classes}
    for r in table:
        f, b, c, w = r["f"], r["b"], r[label], r["w"]
        by_feature.setdefault(f, {}).setdefault(b, {}).setdefault(c, 0.0)
        by_feature[f][b][c] += w
        if f == 0:
            total_by_class[c] += w
    total = sum(total_by_class.values())
    if total <= 0:
        return None, 1.0
    best, best_err = None, None
    for i, feat in enumerate(features):
        t = thresholds[feat]
        bins = by_feature.get(i, {})
        left = {c: 0.0 for c in classes}
        for b in range(len(t)):
            for c, w in bins.get(b, {}).items():
                left[c] += w
            right = {c: total_by_class[c] - left[c] for c in classes}
            lc = max(classes, key=lambda c: (left[c], -classes.index(c)))
            rc = max(classes, key=lambda c: (right[c], -classes.index(c)))
            err = (sum(left.values()) - left[lc] + sum(right.values()) - right[rc]) / total
            if best_err is None or err < best_err - 1e-15:
                best, best_err = Stump(feat, t[b], lc, rc, 0.0), err
    return best, (best_err if best_err is not None else 1.0)
