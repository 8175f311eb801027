"""Naive Bayes models fitted from grouped counts and sums.

Multinomial: per-class term counts with additive smoothing over the training
vocabulary.  The model is a table with one row per vocabulary term and one
log-probability column per class (classes are a short list); scoring joins a
document's term counts to it once and sums.  Gaussian: per-class means and
variances of each feature from one aggregation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize


@dataclass
class MultinomialModel:
    classes: list[str]
    log_prior: list[float]
    unseen_log_prob: list[float]   # ln p(t | c) of a vocabulary term never seen with class c
    log_prob: DataFrame            # term, lp_0 .. lp_k (NULL where the term was unseen in the class)

    def save(self, path: str) -> None:
        self.log_prob.write.mode("overwrite").parquet(f"{path}/log_prob")
        meta = {"classes": self.classes, "log_prior": self.log_prior, "unseen_log_prob": self.unseen_log_prob}
        spark = self.log_prob.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "MultinomialModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return MultinomialModel(meta["classes"], meta["log_prior"], meta["unseen_log_prob"], spark.read.parquet(f"{path}/log_prob"))


def fit_multinomial(counts: DataFrame, labels: DataFrame, doc: str, label: str, alpha: float = 1.0) -> MultinomialModel:
    """Fit from long-form counts (doc, term, count) and labels (doc, label).

    p(t | c) = (count of t in c + alpha) / (all term counts in c + alpha * V), with V
    the number of distinct training terms; priors are the class shares of documents.
    """
    docs_per_class = {str(r[0]): r[1] for r in labels.groupBy(label).count().collect()}
    classes = sorted(docs_per_class)
    n_docs = sum(docs_per_class.values())
    labelled = counts.join(labels.select(doc, F.col(label).cast("string").alias("_c")), doc)
    per_term = materialize(labelled.groupBy("term").pivot("_c", classes).agg(F.sum("count")))
    totals = {str(r[0]): r[1] for r in labelled.groupBy("_c").agg(F.sum("count")).collect()}
    vocab_size = per_term.count()
    lps, unseen = [], []
    for i, c in enumerate(classes):
        denom = totals.get(c, 0) + alpha * vocab_size
        lps.append(F.log((F.col(f"`{c}`") + alpha) / denom).alias(f"lp_{i}"))
        unseen.append(math.log(alpha / denom))
    log_prob = per_term.select("term", *lps)
    log_prior = [math.log(docs_per_class[c] / n_docs) for c in classes]
    return MultinomialModel(classes, log_prior, unseen, log_prob)


def score_multinomial(model: MultinomialModel, counts: DataFrame, docs: DataFrame, doc: str) -> DataFrame:
    """Per document: ``score_<i>`` = ln prior_i + sum over vocabulary terms of count * ln p(t | class i)."""
    k = len(model.classes)
    joined = counts.join(model.log_prob, "term")
    sums = joined.groupBy(doc).agg(
        *[F.sum(F.col("count") * F.coalesce(F.col(f"lp_{i}"), F.lit(model.unseen_log_prob[i]))).alias(f"_s{i}") for i in range(k)]
    )
    out = docs.select(doc).join(sums, doc, "left")
    return out.select(
        doc, *[(F.lit(model.log_prior[i]) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0))).alias(f"score_{i}") for i in range(k)]
    )


def gaussian_summary(df: DataFrame, features: Sequence[str], label: str, var_smoothing: float = 1e-9) -> DataFrame:
    """(class, feature, prior, mean, var) with var the class population variance plus
    ``var_smoothing`` times the largest population variance of any feature."""
    long = df.select(
        label,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("s"),
    ).select(label, "s.feature", "s.x")
    eps = F.lit(var_smoothing) * long.groupBy("feature").agg(F.var_pop("x").alias("v")).agg(F.max("v")).scalar()
    n = df.agg(F.count(F.lit(1))).scalar()
    stats = long.groupBy(label, "feature").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("x").alias("mean"), F.var_pop("x").alias("_v")
    )
    return stats.select(label, "feature", (F.col("_n") / n).alias("prior"), "mean", (F.col("_v") + eps).alias("var"))
