import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import relational, tables
from strata.plans import orders
from strata.sources import files
from tests.conftest import assert_matches_sql


def test_not_in_is_null_aware(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    sub = spark.createDataFrame([(2,)], "y int")
    with_null = spark.createDataFrame([(2,), (None,)], "y int")
    empty = spark.createDataFrame([], "y int")
    assert sorted(r[0] for r in relational.not_in(df, "x", sub, "y").collect()) == [1]
    assert relational.not_in(df, "x", with_null, "y").count() == 0
    assert relational.not_in(df, "x", empty, "y").count() == 3
    df.createOrReplaceTempView("ni_a")
    with_null.createOrReplaceTempView("ni_b")
    assert spark.sql("SELECT * FROM ni_a WHERE x NOT IN (SELECT y FROM ni_b)").count() == 0


def test_equals_all(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert [r[0] for r in relational.equals_all(df, "x", spark.createDataFrame([(2,), (2,)], "y int"), "y").collect()] == [2]
    assert relational.equals_all(df, "x", spark.createDataFrame([], "y int"), "y").count() == 2
    assert relational.equals_all(df, "x", spark.createDataFrame([(2,), (None,)], "y int"), "y").count() == 0


def test_labelled_union_and_symmetric_difference(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(2,), (3,)], "k int")
    got = sorted(map(tuple, relational.union_labelled({"a": a, "b": b}).collect()))
    assert got == [(1, "a"), (2, "a"), (2, "b"), (3, "b")]
    assert sorted(r[0] for r in relational.difference(a, b, symmetric=True).collect()) == [1, 3]


def test_text_and_calendar_helpers(spark):
    df = spark.createDataFrame([("\t Hello World \n", dt.date(2024, 2, 10))], "s string, d date")
    r = df.select(relational.python_strip(F.col("s")), relational.locate_ignore_case("WORLD", F.col("s")),
                  relational.month_length(F.col("d")), relational.is_leap_year(F.col("d"))).first()
    assert tuple(r) == ("Hello World", 9, 29, True)


def test_table_changes(spark):
    t = spark.createDataFrame([(1, "a", None), (2, None, None)], "id int, name string, industry string")
    ins = tables.insert_rows(t, spark.createDataFrame([(3,)], "id int"))
    assert ins.count() == 3 and ins.filter("id = 3").first()["name"] is None
    assert tables.add_column(t, "extra", "double").schema["extra"].dataType.typeName() == "double"
    assert tables.truncate(t).count() == 0 and tables.truncate(t).columns == t.columns
    donors = spark.createDataFrame([(2, "z"), (2, "b")], "id int, industry string")
    got = {r["id"]: r["industry"] for r in tables.update_from(t, donors, "id", "industry").collect()}
    assert got == {1: None, 2: "b"}
    with pytest.raises(Exception):
        tables.change_type(spark.createDataFrame([("toolong",)], "s string"), "s", "string", max_length=3).collect()


def test_csv_text_binary_and_metadata_round_trips(spark, tmp_path):
    # Invented rows for the test, with a quoted comma and a missing value.
    csv = tmp_path / "c.csv"
    csv.write_text('name,city,score\n"Doe, Jane",Pune,3\nSam,,4\n')
    df = files.read_csv(spark, str(csv), schema="name string, city string, score int")
    assert sorted(map(tuple, df.collect())) == [("Doe, Jane", "Pune", 3), ("Sam", None, 4)]
    files.write_text(df, "name", str(tmp_path / "t"))
    assert sorted(r[0] for r in files.read_text(spark, str(tmp_path / "t")).collect()) == ["Doe, Jane", "Sam"]
    (tmp_path / "img" / "cat").mkdir(parents=True)
    (tmp_path / "img" / "cat" / "a.bin").write_bytes(b"\x00\x01")
    b = files.read_binary(spark, str(tmp_path / "img"), "*.bin").first()
    assert b["label"] == "cat" and bytes(b["content"]) == b"\x00\x01"
    files.write_json_metadata(spark, str(tmp_path / "m"), {"subject_a": 0})
    assert files.read_json_metadata(spark, str(tmp_path / "m")) == {"subject_a": "0"}


@pytest.mark.parametrize("name", ["orders_per_customer", "orders_high_value"])
def test_order_reports_match_sql(spark, sf01, name):
    assert_matches_sql(getattr(orders, name)(spark, sf01), sf01, getattr(orders, name.upper() + "_SQL"))
