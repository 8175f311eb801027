"""Jobs whose result reference SQL states, on clean and odd tables, and their rules on small rows."""

import datetime as dt

import pytest

from strata.operators.cleaning import trim_upper_sigma
from strata.plans import campaign, heart, layoffs, retail
from tests.conftest import assert_matches_sql


def test_unlabelled_calls_are_encoded_from_all_folds(spark, tmp_path):
    rows = [(i, "a" if i % 2 else "b", [0, 1, 1, None][i % 4]) for i in range(12)] + [(99, None, None), (100, "new", 1)]
    empty = {c: "x" for c in campaign.PREPARED if c not in ("contact_id", "job_type", "result")}
    df = spark.createDataFrame(rows, "contact_id bigint, job_type string, result int")
    df = df.withColumns({c: campaign.F.lit(v) for c, v in empty.items()})
    found = {r.contact_id: r for r in campaign.fold_encoding(df, f"{tmp_path}/stats").collect()}
    assert found[99].fold is None and abs(found[99].job_type - 7 / 10) < 1e-12
    others = [r for i, r in found.items() if r.result is not None and r.fold != found[100].fold]
    assert abs(found[100].job_type - sum(r.result for r in others) / len(others)) < 1e-12
    nothing = campaign.fold_encoding(df.filter("contact_id = 99"), f"{tmp_path}/none").first()
    assert nothing.job_type is None and nothing.fold is None


def test_donors_compare_companies_loosely(spark, tmp_path):
    rows = [(" Café ", None), ("cafe", "Food"), ("CAFE", "Drink"), ("cafe", ""), ("Alone", None), ("coin", "CRYPTO x"), ("Coin", "")]
    df = spark.createDataFrame([(c, "x", i, 1, "1", "1/1/2020", "s", "c", 2) for c, i in rows], ", ".join(f"{c} {'int' if c in ('total_laid_off', 'funds_raised_millions') else 'string'}" for c in layoffs.COLUMNS))
    found = layoffs.filled_industries(df, f"{tmp_path}/donors").collect()
    assert sorted((r.company, r.industry) for r in found) == [(" Café ", "Drink"), ("Coin", "Crypto"), ("cafe", "Drink")]


def test_totals_survive_stops_and_late_rows(spark, sf01, tmp_path):
    table = spark.read.parquet(f"{sf01}/retail_txn.parquet")
    target, source = f"{tmp_path}/totals", f"{tmp_path}/arrived"
    for part in range(3):
        table.filter(f"transactions_id % 3 = {part}").coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds nothing new
            stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", "1").parquet(source)
            now = retail.daily_sales(spark, stream, target)
        arrived = retail.cleaned(spark.read.parquet(source))
        assert (now.agg({"orders": "sum"}).first()[0], now.count()) == (arrived.count(), arrived.select("sale_date", "category").distinct().count())
    assert_matches_sql(now, sf01, retail.RETAIL_STREAM_DAILY_SALES_SQL)


def test_only_certain_outliers_are_trimmed(spark, sf01):
    df = spark.createDataFrame([(i, 1.0 if i < 30 else 100.0) for i in range(31)] + [(40, None)], "i int, x double")
    assert {r.i for r in trim_upper_sigma(df, ["x"]).collect()} == {*range(30), 40}
    assert trim_upper_sigma(df.filter("i = 3"), ["x"]).count() == 1
    found = heart.heart_prepare(spark, sf01)
    assert found.columns == heart.PREPARED and {t for _, t in found.dtypes} == {"bigint", "int", "double"}
