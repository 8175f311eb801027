import pytest

from strata.plans import  orders
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_customers_per_nation(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(orders.customers_per_nation(spark, root), root, orders.CUSTOMERS_PER_NATION_SQL)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_orders_not_in_a_list_with_nulls(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(orders.orders_null_aware_not_in(spark, root), root, orders.ORDERS_NULL_AWARE_NOT_IN_SQL)
