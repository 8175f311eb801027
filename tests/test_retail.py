import pytest
from pyspark.sql import functions as F

from strata.plans import retail
from tests.conftest import assert_matches_sql

NAMES = [
    "retail_clean", "retail_overview", "retail_on_date", "retail_category_month", "retail_category_totals",
    "retail_mean_age", "retail_large_sales", "retail_gender_counts", "retail_best_month",
    "retail_top_customers", "retail_unique_customers", "retail_shifts", "retail_customer_history",
    "retail_customer_running_spend", "retail_category_customer_rank", "retail_returning_customers",
    "retail_profile_nulls", "retail_profile_numeric", "retail_category_value_counts",
    "retail_sale_zscore_outliers", "retail_surrogate_key", "retail_yearly_leaders", "retail_sale_histogram", "retail_sale_box_stats",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    sql = getattr(retail, name.upper() + "_SQL")
    assert_matches_sql(getattr(retail, name)(spark, root), root, sql)


def test_clean_and_quarantine_partition_the_input(spark, odd):
    raw = retail.read_table(spark, odd, "retail_txn")
    good, bad = retail.split_by_required(raw, retail.REQUIRED)
    assert good.count() + bad.count() == raw.count()
    assert good.join(bad, "transactions_id").count() == 0


def test_surrogate_key_is_gapless_and_partition_independent(spark, odd):
    raw = retail.read_table(spark, odd, "retail_txn")
    a = retail.surrogate_key(raw)
    b = retail.surrogate_key(raw.repartition(13))
    n = raw.count()
    stats = a.agg(F.min("row_key"), F.max("row_key"), F.count_distinct("row_key")).first()
    assert tuple(stats) == (1, n, n)
    assert a.exceptAll(b).count() == 0


def test_shift_boundaries(spark):
    df = spark.createDataFrame([("11:59:59",), ("12:00:00",), ("17:59:00",), ("18:00:00",), ("xx",)], "sale_time string")
    got = [r[0] for r in df.select(retail.shift_of(F.col("sale_time"))).collect()]
    assert got == ["Morning", "Afternoon", "Afternoon", "Evening", "Evening"]
