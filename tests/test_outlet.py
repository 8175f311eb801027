import pytest

from strata.plans import outlet
from tests.conftest import assert_matches_sql

QUERIES = [
    ("outlet_kpis", outlet.OUTLET_KPIS_SQL),
    ("outlet_by_fat_content", outlet.OUTLET_BY_FAT_CONTENT_SQL),
    ("outlet_by_item_type", outlet.OUTLET_BY_ITEM_TYPE_SQL),
    ("outlet_location_fat", outlet.OUTLET_LOCATION_FAT_SQL),
    ("outlet_fat_pivot", outlet.OUTLET_FAT_PIVOT_SQL),
    ("outlet_by_year", outlet.OUTLET_BY_YEAR_SQL),
    ("outlet_share_by_size", outlet.OUTLET_SHARE_BY_SIZE_SQL),
    ("outlet_share_by_location", outlet.OUTLET_SHARE_BY_LOCATION_SQL),
    ("outlet_scorecard", outlet.OUTLET_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,sql", QUERIES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(outlet, name)(spark, root), root, sql)


def test_clean_written_table(spark, odd):
    df = outlet.outlet_clean(spark, odd)
    assert_matches_sql(df, odd, outlet.OUTLET_CLEAN_SQL)
    # Cleaning twice changes nothing.
    again = outlet.clean(df)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_clean_is_exact_and_case_sensitive(spark):
    rows = [("LF",), ("low fat",), ("reg",), ("LOW FAT",), (" LF",), (None,), ("Regular",)]
    df = spark.createDataFrame(rows, "Item_fat_content string")
    got = [r[0] for r in outlet.clean(df).collect()]
    assert got == ["Low Fat", "Low Fat", "Regular", "LOW FAT", " LF", None, "Regular"]


def test_scorecard_scans_once_and_aggregates_before_the_window(spark, sf01):
    plan = outlet.outlet_scorecard(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    # The total is taken over grouped rows: the window sits above the final aggregate.
    assert plan.index("Window") < plan.index("HashAggregate")
