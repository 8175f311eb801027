import pytest
from pyspark.sql import functions as F
from strata.plans import campaign


def test_kfold_and_downsample_laws(spark, sf01):
    raw = campaign.read_table(spark, sf01, "campaign_calls")
    folds = campaign.campaign_stratified_kfold(spark, sf01).join(raw.select("contact_id", "y"), "contact_id")
    per = folds.groupBy("y", "fold").count().groupBy("y").agg(F.max("count") - F.min("count")).collect()
    assert all(r[1] <= 1 for r in per)
    sample = campaign.campaign_downsample(spark, sf01, n=100)
    counts = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    sizes = {r["y"]: r["count"] for r in raw.groupBy("y").count().collect()}
    assert counts == {y: min(100, s) for y, s in sizes.items()}
    assert sample.select("contact_id").distinct().count() == sample.count()


def test_target_encoding_of_balanced_values_is_half(spark):
    rows = [(i, v, i % 2) for i, v in enumerate(["a", "a", "b", "b", "c", "c"])]
    df = spark.createDataFrame(rows, "contact_id long, job_type string, result int")
    got = campaign.target_encoding(df, columns=["job_type"]).collect()
    assert all(abs(r["encoded"] - 0.5) < 1e-12 for r in got)
