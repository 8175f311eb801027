from decimal import Decimal as D

import pytest

from strata.plans import inventory
from tests.conftest import assert_matches_sql

NAMES = [
    "inventory_clean",
    "inventory_overview",
    "inventory_repeated_names",
    "inventory_top_discounts",
    "inventory_costly_out_of_stock",
    "inventory_revenue_by_category",
    "inventory_low_discount_premium",
    "inventory_category_discount",
    "inventory_unit_price",
    "inventory_weight_bands",
    "inventory_weight_by_category",
    "inventory_constraint_violations",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    sql = getattr(inventory, name.upper() + "_SQL")
    assert_matches_sql(getattr(inventory, name)(spark, root), root, sql)


def test_clean_keeps_null_prices_and_drops_zero(spark):
    rows = [
        (1, "a", "x", D(0), D(5), 1, D(0), 10, False, 1),
        (2, "a", "y", None, D(5), 1, None, 10, False, 1),
        (3, "a", "z", D(12345), D(5), 1, D(999), 10, True, 1),
    ]
    df = spark.createDataFrame(rows, inventory_schema())
    got = {r["sku_id"]: r for r in inventory.clean(df).collect()}
    assert set(got) == {2, 3}
    assert got[2]["mrp"] is None
    assert str(got[3]["mrp"]) == "123.45" and str(got[3]["discountSellingPrice"]) == "9.99"


def test_violations_report_every_copy_of_a_repeated_key(spark):
    rows = [
        (1, "c" * 121, "n", D(1), D(1), 1, D(1), 1, False, 1),
        (1, "c", None, D(1), D(1), 1, D(1), 1, False, 1),
        (None, "c", "n" * 151, D(1), D(1), 1, D(1), 1, False, 1),
        (2, "c", "ok", D(1), D(1), 1, D(1), 1, False, 1),
    ]
    df = spark.createDataFrame(rows, inventory_schema())
    got = sorted((r["sku_id"] or 0, r["rule"], r["length"] or 0) for r in inventory.violations(df).collect())
    assert got == [
        (0, "name_too_long", 151),
        (0, "null_key", 0),
        (1, "category_too_long", 121),
        (1, "duplicate_key", 0),
        (1, "duplicate_key", 0),
        (1, "null_name", 0),
    ]


def inventory_schema():
    return (
        "sku_id long, category string, name string, mrp decimal(8,2), discountPercent decimal(5,2), "
        "availableQuantity int, discountSellingPrice decimal(8,2), weightInGms int, outOfStock boolean, quantity int"
    )
