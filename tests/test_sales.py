import pytest

from strata.plans import sales
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_wide_table_and_audit(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    for _ in range(2):  # the second run replaces the table of the first
        wide = sales.sales_wide_table(spark, root)
    assert_matches_sql(wide, root, sales.SALES_WIDE_TABLE_SQL)
    report = sales.audited(spark, root, f"{tmp_path}/orphans")
    assert_matches_sql(report, root, sales.FOREIGN_KEY_AUDIT_SQL)
    assert spark.read.parquet(f"{tmp_path}/orphans").count() == report.agg({"orphan_rows": "sum"}).first()[0]
