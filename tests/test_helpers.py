import numpy as np
from strata.operators.cleaning import number_from_words, replace_sentinels
from strata.operators.profiling import schema_profile


def test_schema_profile(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    got = {r["column_name"]: (r["type"], r["non_null"], r["rows"]) for r in schema_profile(df).collect()}
    assert got == {"a": ("int", 2, 2), "b": ("string", 1, 2)}


def test_sentinels_and_number_words(spark):
    # Invented values for the test.
    df = spark.createDataFrame([("?", " ", "eleven"), ("a", "b", "twenty-one"), ("c", "d", "7"), ("e", "f", "lots")],
                               "x string, y string, w string")
    cleaned = replace_sentinels(df, {"x": ["?"], "y": [" "]}).select("x", "y", number_from_words("w").alias("n")).collect()
    assert [tuple(r) for r in cleaned] == [(None, None, 11), ("a", "b", 21), ("c", "d", 7), ("e", "f", None)]
