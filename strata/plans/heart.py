"""Heart study: comparison of forests and bagged trees that predict heart disease."""

from __future__ import annotations

import json

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import seeded_uniform
from strata.ml import support_regression
from strata.ml.bagging import fit_bagging, vote
from strata.ml.selection import exact_holdout, r2_score
from strata.operators.cleaning import trim_upper_sigma
from strata.session import materialize, run_dir
from strata.sources.tables import read_table

TRIMMED = ["Cholesterol", "Oldpeak", "RestingBP"]
# Numbers of text values that have an order or only two values; other values become NULL.
CODES = {
    "ExerciseAngina": ("N", "Y"),
    "ST_Slope": ("Up", "Flat", "Down"),
    "RestingECG": ("Normal", "ST", "LVH"),
}
# Text values with a 0/1 column of their own.
FLAGS = {"Sex": ["M"], "ChestPainType": ["ATA", "NAP", "TA"]}
FEATURES = [
    "Age", "RestingBP", "Cholesterol", "FastingBS", "MaxHR", "Oldpeak", *CODES,
    *[f"{c}_{v}" for c, values in FLAGS.items() for v in values],
]

PREPARED = [
    "patient_id", "Age", "Sex_M", "ChestPainType_ATA", "ChestPainType_NAP", "ChestPainType_TA", "RestingBP", "Cholesterol",
    "FastingBS", "RestingECG", "MaxHR", "ExerciseAngina", "Oldpeak", "ST_Slope", "HeartDisease",
]
MEASUREMENTS = ["Age", "RestingBP", "Cholesterol", "Oldpeak"]


def encoded(patients: DataFrame) -> DataFrame:
    """Replace the text columns by numbers."""
    out = {}
    for c, values in CODES.items():
        out[c] = F.coalesce(*[F.when(F.col(c) == v, F.lit(i)) for i, v in enumerate(values)])
    for c, values in FLAGS.items():
        out |= {f"{c}_{v}": F.col(c).eqNullSafe(F.lit(v)).cast("int") for v in values}
    return patients.withColumns(out).drop(*FLAGS)


def risk_study(spark: SparkSession, patients: DataFrame, seed: int = 9, test_fraction: float = 0.3) -> DataFrame:
    """Trim upper outliers, encode texts, scale, then compare PCA-reduced and full forests and bagged trees.

    Rows: (model, test accuracy, settings); bagging also reports its out-of-bag accuracy.
    Patients with an unknown value are left out, since trees and components need every feature.
    """
    known = encoded(trim_upper_sigma(patients, TRIMMED, 3.0)).dropna(subset=[*FEATURES, "HeartDisease"])
    data = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(known).withColumn(
        "label", F.col("HeartDisease").cast("double")).withColumn("_u", seeded_uniform(seed, "patient_id"))
    train = materialize(data.filter(F.col("_u") >= test_fraction))
    test = materialize(data.filter(F.col("_u") < test_fraction))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    train, test = materialize(scaler.transform(train)), materialize(scaler.transform(test))
    pca = PCA(k=len(FEATURES), inputCol="features", outputCol="pcs").fit(train)
    ratios = list(pca.explainedVariance)
    keep = next(i + 1 for i in range(len(ratios)) if sum(ratios[: i + 1]) >= 0.95 - 1e-12)
    reduced = PCA(k=keep, inputCol="features", outputCol="pcs").fit(train)

    def accuracy(scored):
        return scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]

    rows = []
    forest = RandomForestClassifier(numTrees=100, maxDepth=8, seed=seed)
    full = forest.fit(train)
    rows.append(("forest_full", accuracy(full.transform(test)), json.dumps({"features": len(FEATURES)})))
    small = forest.setFeaturesCol("pcs").fit(reduced.transform(train))
    rows.append(("forest_pca", accuracy(small.transform(reduced.transform(test))), json.dumps({"components": keep})))
    members = fit_bagging(train, "patient_id", members=10, fraction=0.8, depth=5, seed=seed)
    bag_test = accuracy(vote(members, test, "patient_id", [0.0, 1.0], seed))
    oob = accuracy(vote(members, train, "patient_id", [0.0, 1.0], seed, out_of_bag=True))
    rows.append(("bagged_trees", bag_test, json.dumps({"members": 10, "max_samples": 0.8, "oob_accuracy": oob})))
    return spark.createDataFrame(rows, "model string, accuracy double, settings string")


def predicted_rates(patients: DataFrame, target: str, seed: int = 9) -> DataFrame:
    """Predict the maximum heart rate of a third of the patients from four measurements of the others.

    R² over the predicted patients is written to ``target``, with the fit's total and its lower bound.
    """
    train, test = exact_holdout(patients, "patient_id", 0.33, seed)
    fit = support_regression.fit(train, MEASUREMENTS, "MaxHR", cost=10_000, margin=0.001)
    prediction = fit.prediction() if fit else F.lit(None).cast("double")
    scored = materialize(test.select("patient_id", "MaxHR", prediction.alias("prediction")))
    report = [(r2_score(scored, "MaxHR"), fit and fit.total, fit and fit.bound)]
    patients.sparkSession.createDataFrame(report, "r2 double, total double, bound double").write.mode("overwrite").json(target)
    return scored


def prepared(patients: DataFrame) -> DataFrame:
    """Patients without upper outliers, with numbers for texts."""
    return encoded(trim_upper_sigma(patients, TRIMMED, 3.0)).select(*PREPARED)


def heart_prepare(spark: SparkSession, root: str) -> DataFrame:
    return prepared(read_table(spark, root, "heart_patients"))


def heart_rate_regression(spark: SparkSession, root: str) -> DataFrame:
    return predicted_rates(read_table(spark, root, "heart_patients"), run_dir(spark, "heart_rate_regression"))


def heart_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return risk_study(spark, read_table(spark, root, "heart_patients"))
