"""Credit-card accounts: a classifier of next month's payment default."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import seeded_uniform
from strata.ml.kernels import RandomFourierFeatures
from strata.operators.sampling import per_class_sample
from strata.session import materialize
from strata.sources.tables import read_table

LABEL = "default_payment_next_month"
# An education or marriage of 0 is a missing one; the undocumented educations 5 and 6 are categories like others.
CODED = ["SEX", "EDUCATION", "MARRIAGE", "PAY_0", *[f"PAY_{i}" for i in range(2, 7)]]
NUMERIC = ["LIMIT_BAL", "AGE", *[f"{c}_AMT{i}" for c in ("BILL", "PAY") for i in range(1, 7)]]


def default_classifier(spark: SparkSession, accounts: DataFrame, per_class: int = 1000, seed: int = 3) -> DataFrame:
    """Drop accounts with invalid codes, take ``per_class`` rows of each outcome, one-hot, scale and fit an
    RBF-approximating SVM; return per-row test verdicts (ID, actual, predicted)."""
    valid = accounts.filter(F.col(LABEL).isin(0, 1))
    for c in ("EDUCATION", "MARRIAGE"):
        valid = valid.filter(F.col(c) != 0)
    sample = per_class_sample(valid, "ID", LABEL, per_class, seed).withColumn(
        "label", F.col(LABEL).cast("double"))
    # A draw of its own: the sample holds the accounts with the smallest numbers of the first one.
    sample = materialize(sample.withColumn("_u", seeded_uniform(f"{seed}-split", "ID")))
    train, test = sample.filter(F.col("_u") >= 0.25), sample.filter(F.col("_u") < 0.25)
    n = train.count()
    stages = [StringIndexer(inputCols=CODED, outputCols=[f"{c}_i" for c in CODED], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in CODED], outputCols=[f"{c}_v" for c in CODED], handleInvalid="keep"),
              VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in CODED], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True)]
    width = len(Pipeline(stages=stages).fit(train).transform(train.limit(1)).first()["scaled"])
    stages += [RandomFourierFeatures(inputCol="scaled", outputCol="lifted", gamma=1.0 / width, components=256, seed=seed,
                                     numFeatures=width),
               LinearSVC(featuresCol="lifted", regParam=1.0 / max(n, 1), standardization=False, maxIter=100)]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select("ID", F.col("label").cast("int").alias("actual"),
                                        F.col("prediction").cast("int").alias("predicted"))


def credit_default_model(spark: SparkSession, root: str) -> DataFrame:
    return default_classifier(spark, read_table(spark, root, "credit_accounts"))
