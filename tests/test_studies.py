import json

from pyspark.sql import functions as F

from strata.ml.bagging import poisson_count
from strata.plans import credit, heart
from strata.sources.tables import read_table


def test_poisson_counts_have_the_right_mean(spark):
    u = spark.range(20000).select(((F.col("id") + 0.5) / 20000).alias("u"))
    mean = u.select(poisson_count(F.col("u"), 0.8).alias("k")).agg(F.avg("k")).first()[0]
    assert abs(mean - 0.8) < 0.01


def test_risk_study_and_default_classifier(spark, sf01):
    rows = {r["model"]: r for r in heart.heart_risk_model(spark, sf01).collect()}
    assert set(rows) == {"forest_full", "forest_pca", "bagged_trees"}
    assert all(0.5 < r["accuracy"] <= 1 for r in rows.values())
    assert json.loads(rows["forest_full"]["settings"]) == {"features": 13}
    verdicts = credit.credit_default_model(spark, sf01).collect()
    assert verdicts and {r["predicted"] for r in verdicts} <= {0, 1}
    accounts = {r["ID"]: r for r in read_table(spark, sf01, "credit_accounts").collect()}
    assert all(accounts[r["ID"]]["default_payment_next_month"] == r["actual"] for r in verdicts)
    assert all(accounts[r["ID"]]["EDUCATION"] and accounts[r["ID"]]["MARRIAGE"] for r in verdicts)


def test_default_classifier_trains_on_a_small_part_of_many_accounts(spark):
    """Invented accounts, many more of each outcome than are taken."""
    number = F.col("id").cast("int")
    accounts = spark.range(1200).select(
        F.col("id").alias("ID"), (number % 2).alias(credit.LABEL), *[(1 + number % 3).alias(c) for c in credit.CODED],
        *[(number * (i + 3) % 101).alias(c) for i, c in enumerate(credit.NUMERIC)],
    )
    assert 0 < credit.default_classifier(spark, accounts, per_class=40).count() < 80


def test_heart_texts_become_numbers(spark):
    """Made-up patients."""
    rows = [("M", "ASY", "LVH", "Y", "Up"), ("F", "NAP", "Normal", "N", "Down"), (None, "TA", "?", None, "Flat")]
    patients = spark.createDataFrame(rows, "Sex string, ChestPainType string, RestingECG string, ExerciseAngina string, ST_Slope string")
    names = ["Sex_M", "ChestPainType_ATA", "ChestPainType_NAP", "ChestPainType_TA", "RestingECG", "ExerciseAngina", "ST_Slope"]
    assert [tuple(r) for r in heart.encoded(patients).select(names).collect()] == [
        (1, 0, 0, 0, 2, 1, 0), (0, 0, 1, 0, 0, 0, 2), (0, 0, 0, 1, None, None, 1)
    ]
