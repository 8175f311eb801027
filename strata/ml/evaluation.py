"""Evaluation metrics computed by aggregation: confusion counts, accuracy,
precision and recall, and an exact ROC AUC with tied scores counted as one half."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.positions import running_sum


def binary_metrics(df: DataFrame, label: Column, prediction: Column) -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision and recall of class 1 (0 when a denominator is 0)."""
    y, p = label.cast("int"), prediction.cast("int")
    counts = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "tp", "fp", "tn", "fn",
        F.coalesce(F.try_divide((tp + tn).cast("double"), tp + fp + tn + fn), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fp), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fn), F.lit(0.0)).alias("recall"),
    )


def roc_auc(df: DataFrame, positive: Column, score: Column) -> DataFrame:
    """positives, negatives and AUC = P(score of a positive > score of a negative) + ties / 2.

    Rows are first reduced to one row per distinct score with its positive and
    negative counts; the negatives below each score come from a running sum over
    the distinct scores, so no step sorts all rows in one task.
    """
    rows = df.select(positive.cast("boolean").alias("_pos"), score.cast("double").alias("_s"))
    per_score = rows.groupBy("_s").agg(
        F.count_if(F.col("_pos")).alias("_p"), F.count_if(~F.col("_pos")).alias("_n")
    )
    cum = running_sum(per_score.withColumn("_g", F.lit(0)), "_n", ["_g"], ["_s"], "_n_upto")
    term = F.col("_p") * (F.col("_n_upto") - F.col("_n") + 0.5 * F.col("_n"))
    agg = cum.agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"), F.sum(term).alias("_num"))
    return agg.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_num") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def feature_importance(model, names: list[str], keep_zero: bool = False) -> "list[tuple[str, float, int]]":
    """(feature, importance, rank) from a tree model's importances, largest first; zeros dropped by default."""
    values = model.featureImportances.toArray().tolist()
    pairs = [(n, float(v)) for n, v in zip(names, values) if keep_zero or v > 0]
    pairs.sort(key=lambda p: (-p[1], p[0]))
    return [(n, v, i + 1) for i, (n, v) in enumerate(pairs)]
