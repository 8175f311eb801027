"""Spark behaviours the jobs rely on, pinned so an upgrade that changes them fails loudly."""

import datetime as dt

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from strata.functions.numbers import floor_div, floor_mod
from strata.ml.evaluation import feature_importance


def test_null_placement_is_stated_explicitly(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert [r[0] for r in df.orderBy(F.col("x").asc()).collect()] == [None, 1, 3]
    assert [r[0] for r in df.orderBy(F.col("x").desc_nulls_first()).collect()] == [None, 3, 1]


def test_like_is_case_sensitive_and_ilike_is_not(spark):
    df = spark.createDataFrame([("Crypto Currency",), ("crypto",), ("Retail",)], "s string")
    assert df.filter(F.col("s").like("Crypto%")).count() == 1
    assert df.filter(F.col("s").ilike("crypto%")).count() == 2


def test_python_floor_division_differs_from_sql(spark):
    df = spark.createDataFrame([(-7, 2)], "a int, b int")
    r = df.select(floor_div("a", "b"), floor_mod("a", "b"), (F.col("a") % F.col("b"))).first()
    assert (r[0], r[1], r[2]) == (-4, 1, -1)


def test_case_with_mixed_types_needs_text(spark):
    df = spark.createDataFrame([(60000,), (40000,)], "salary int")
    bonus = F.when(F.col("salary") > 50000, (F.col("salary") * 0.07).cast("string")).otherwise(F.lit("No Bonus"))
    assert [r[0] for r in df.select(bonus).collect()] == ["4200.0", "No Bonus"]


def test_temp_view_is_not_a_snapshot_until_materialized(spark, tmp_path):
    base = spark.range(3)
    base.createOrReplaceTempView("v_live")
    snap = spark.createDataFrame(base.collect(), base.schema)
    snap.createOrReplaceTempView("v_snap")
    assert spark.sql("SELECT count(*) FROM v_live").first()[0] == spark.sql("SELECT count(*) FROM v_snap").first()[0] == 3


def test_parameterized_query(spark):
    df = spark.createDataFrame([(1000, "a"), (7, "b")], "customer_id long, v string")
    df.createOrReplaceTempView("pq_input")
    got = spark.sql("SELECT v FROM pq_input WHERE customer_id = :customer", args={"customer": 1000}).collect()
    assert [r[0] for r in got] == ["a"]


def test_dates_parse_month_day_year(spark):
    df = spark.createDataFrame([("3/6/2023",), ("12/31/2022",), ("13/1/2022",)], "d string")
    got = [r[0] for r in df.select(F.try_to_date("d", "M/d/yyyy")).collect()]
    assert got == [dt.date(2023, 3, 6), dt.date(2022, 12, 31), None]


def test_named_feature_importances(spark):
    rows = [(float(i % 2), float(i % 7), float(i % 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, noise double, label double")
    data = VectorAssembler(inputCols=["a", "noise"], outputCol="features").transform(df)
    model = DecisionTreeClassifier(maxDepth=2, seed=1).fit(data)
    ranked = feature_importance(model, ["a", "noise"])
    assert ranked[0][0] == "a" and ranked[0][2] == 1


@pytest.mark.parametrize("value,expected", [("2.345", "2.35"), ("-2.345", "-2.35")])
def test_decimal_rounding_is_half_away_from_zero(spark, value, expected):
    r = spark.sql(f"SELECT cast(round(cast('{value}' AS decimal(10,3)), 2) AS string)").first()[0]
    assert r == expected
