"""Order-table reports: orders per customer and high-value orders and customers.

They join the customer, nation, orders, lineitem and part tables with plain
equi-joins; Catalyst picks broadcast or sort-merge joins from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import not_in
from strata.sources.tables import read_table


def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Order count by customer name (customers without orders count 0), with the customer's nation."""
    customer = read_table(spark, root, "customer").select("c_custkey", "c_name", "c_nationkey")
    nation = read_table(spark, root, "nation").select("n_nationkey", "n_name")
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    counts = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("orders"))
    joined = customer.join(counts, customer["c_custkey"] == counts["o_custkey"], "left").join(
        nation, customer["c_nationkey"] == nation["n_nationkey"], "left"
    )
    return joined.select("c_custkey", "c_name", "n_name", F.coalesce("orders", F.lit(0)).alias("orders"))


def orders_high_value(spark: SparkSession, root: str, order_threshold: float = 399.0,
                      customer_threshold: float = 1000.0) -> DataFrame:
    """Orders whose summed part list price exceeds a threshold, and customers above a larger one.

    Quantities are ignored: each line contributes its part's list price once.
    """
    lineitem = read_table(spark, root, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, root, "part").select("p_partkey", "p_retailprice")
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    per_order = lineitem.join(part, lineitem["l_partkey"] == part["p_partkey"]).groupBy("l_orderkey").agg(
        F.sum("p_retailprice").alias("list_total")
    )
    with_customer = per_order.join(orders, per_order["l_orderkey"] == orders["o_orderkey"])
    high_orders = with_customer.filter(F.col("list_total") > order_threshold).select(
        F.lit("order").alias("kind"), F.col("l_orderkey").alias("id"), "list_total"
    )
    per_customer = with_customer.groupBy("o_custkey").agg(F.sum("list_total").alias("list_total"))
    high_customers = per_customer.filter(F.col("list_total") > customer_threshold).select(
        F.lit("customer").alias("kind"), F.col("o_custkey").alias("id"), "list_total"
    )
    return high_orders.unionByName(high_customers)


ORDERS_PER_CUSTOMER_SQL = """
SELECT c.c_custkey, c.c_name, n.n_name, COUNT(o.o_orderkey) AS orders
FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
GROUP BY c.c_custkey, c.c_name, n.n_name
"""

ORDERS_HIGH_VALUE_SQL = """
WITH po AS (SELECT l.l_orderkey, SUM(p.p_retailprice) AS list_total
            FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY l.l_orderkey),
     wc AS (SELECT po.*, o.o_custkey FROM po JOIN orders o ON po.l_orderkey = o.o_orderkey)
SELECT 'order' AS kind, l_orderkey AS id, list_total FROM wc WHERE list_total > 399
UNION ALL
SELECT 'customer', o_custkey, SUM(list_total) FROM wc GROUP BY o_custkey HAVING SUM(list_total) > 1000
"""


def customers_per_nation(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each nation and how many of them have ordered.

    Nations without customers count 0.  Customers of no known nation share one row
    with a null nation.
    """
    ordered = read_table(spark, root, "orders").select("o_custkey").distinct()
    nation = read_table(spark, root, "nation").select(F.col("n_nationkey").cast("int"), "n_name")
    customer = read_table(spark, root, "customer").select("c_custkey", F.col("c_nationkey").cast("int"))
    counts = (
        customer.join(ordered, F.col("c_custkey") == F.col("o_custkey"), "left")
        .groupBy("c_nationkey")
        .agg(F.count("*").alias("customers"), F.count("o_custkey").alias("with_orders"))
    )
    joined = counts.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "full")
    return joined.groupBy("n_nationkey", "n_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "with_orders")]
    )


CUSTOMERS_PER_NATION_SQL = """
WITH c AS (
    SELECT n.n_nationkey, n.n_name, c_custkey IN (SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL) AS ordered
    FROM customer LEFT JOIN nation n ON c_nationkey = n.n_nationkey
)
SELECT n_nationkey::INT AS n_nationkey, n_name, count(*) AS customers, count(*) FILTER (ordered) AS with_orders
FROM c GROUP BY ALL
UNION ALL
SELECT n_nationkey::INT, n_name, 0, 0 FROM nation
WHERE n_nationkey NOT IN (SELECT c_nationkey FROM customer WHERE c_nationkey IS NOT NULL)
"""


def orders_null_aware_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer is not in the list of indebted customers, by SQL's ``NOT IN`` rules.

    A customer with an unknown balance puts a null on the list, and then no order qualifies.
    """
    indebted = (
        read_table(spark, root, "customer")
        .filter("c_acctbal < 0 OR c_acctbal IS NULL")
        .select(F.when(F.col("c_acctbal").isNotNull(), F.col("c_custkey")).alias("c_custkey"))
    )
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    return not_in(orders, "o_custkey", indebted, "c_custkey")


ORDERS_NULL_AWARE_NOT_IN_SQL = """
SELECT o_orderkey, o_custkey FROM orders
WHERE o_custkey NOT IN (
    SELECT CASE WHEN c_acctbal IS NOT NULL THEN c_custkey END FROM customer WHERE c_acctbal < 0 OR c_acctbal IS NULL
)
"""
