"""Labelled vectors: classifying them into many classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.ml.gradient_trees import Settings, fit
from strata.ml.selection import accuracy_score, exact_holdout
from strata.session import materialize, run_dir
from strata.sources.tables import read_table

BOOSTING = Settings(rounds=100, rate=0.05, depth=3, split_features=5, seed=99)


def labelled(vectors: DataFrame) -> DataFrame:
    return vectors.dropna(subset=["label", "embedding"])


def boosted_predictions(vectors: DataFrame, target: str, settings: Settings = BOOSTING, seed: int = 99) -> DataFrame:
    """Fit boosted trees on four fifths of the vectors and predict the labels of the others.

    The model and its test accuracy are written under ``target``.  If no labelled
    vector is left for training, predictions are NULL.
    """
    spark = vectors.sparkSession
    train, test = exact_holdout(labelled(vectors), "vec_id", 0.2, seed)
    model = fit(train, "vec_id", "label", "embedding", settings)
    predicted = model.predicted(F.col("embedding")) if model.labels else F.lit(None)
    scored = materialize(test.select("vec_id", F.col("label").alias("actual"), predicted.cast("int").alias("predicted")))
    model.save(spark, f"{target}/model")
    accuracy = accuracy_score(scored, "actual", "predicted")
    spark.createDataFrame([(accuracy,)], "accuracy double").write.mode("overwrite").json(f"{target}/accuracy")
    return scored


def embeddings_boosting_model(spark: SparkSession, root: str) -> DataFrame:
    return boosted_predictions(read_table(spark, root, "embeddings"), run_dir(spark, "embeddings_boosting_model"))
