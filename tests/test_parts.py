import pytest

from strata.plans import parts
from strata.sources.tables import read_table
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("large", [1, 3, parts.LARGE_ORDER])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bought_together_whatever_counts_as_large(spark, request, which, large):
    root = request.getfixturevalue(which)
    found = parts.bought_together(read_table(spark, root, "lineitem"), large=large)
    assert_matches_sql(found, root, parts.PARTS_BOUGHT_TOGETHER_SQL)


def test_one_order_with_most_parts(spark):
    """Two small orders lift parts 900 and 901 above the others of an order that holds all."""
    rows = [(1, i) for i in range(1000)] + [(2, 900), (2, 5), (3, 900), (3, 901), (3, 901), (4, None)]
    found = parts.bought_together(spark.createDataFrame(rows, "l_orderkey bigint, l_partkey bigint"))
    best = {(r.part_key, r.place): (r.other_key, r.orders) for r in found.collect()}
    assert len(best) == 5000
    assert [best[900, i] for i in range(1, 6)] == [(5, 2), (901, 2), (0, 1), (1, 1), (2, 1)]
    assert [best[0, i] for i in range(1, 6)] == [(i, 1) for i in range(1, 6)]


def test_the_last_step_has_as_many_partitions_as_the_lines_need(spark, monkeypatch):
    """So that the pairs one task sorts don't grow with the table."""
    monkeypatch.setattr(parts, "LINES_PER_TASK", 100)
    lines = spark.range(4000).selectExpr("id div 4 AS l_orderkey", "id % 997 AS l_partkey")
    assert parts.bought_together(lines).rdd.getNumPartitions() == 40
