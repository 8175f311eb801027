"""The sales tables together: one wide table for reports, and a check of all their foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.tables import replaced_table
from strata.session import run_dir
from strata.sources.tables import read_table

WIDE = """
l_orderkey bigint, l_linenumber int, o_orderdate timestamp_ntz, o_orderstatus string, o_custkey bigint, c_name string,
c_mktsegment string, customer_nation string, customer_region string, l_partkey bigint, p_name string, p_brand string,
p_type string, l_suppkey bigint, s_name string, supplier_nation string, supplier_region string, l_quantity double,
l_extendedprice double, l_discount double, l_tax double, l_shipdate timestamp_ntz
"""
# Child columns and the parent columns that they refer to.
RELATIONSHIPS = {
    "customer.c_nationkey": "nation.n_nationkey",
    "supplier.s_nationkey": "nation.n_nationkey",
    "nation.n_regionkey": "region.r_regionkey",
    "orders.o_custkey": "customer.c_custkey",
    "lineitem.l_orderkey": "orders.o_orderkey",
    "lineitem.l_partkey": "part.p_partkey",
    "lineitem.l_suppkey": "supplier.s_suppkey",
}


def wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with all that its keys lead to; what a key doesn't lead to is NULL."""
    lines, orders, customer, part, supplier, nation, region = (
        read_table(spark, root, t) for t in ("lineitem", "orders", "customer", "part", "supplier", "nation", "region")
    )
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left")

    def located(df: DataFrame, key: str, kind: str) -> DataFrame:
        own = places.select(F.col("n_nationkey").alias("_nation"), F.col("n_name").alias(f"{kind}_nation"), F.col("r_name").alias(f"{kind}_region"))
        return df.join(own, F.col(key) == F.col("_nation"), "left").drop("_nation")

    sold = orders.join(located(customer, "c_nationkey", "customer"), F.col("o_custkey") == F.col("c_custkey"), "left")
    joined = (
        lines.join(sold, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(part, F.col("l_partkey") == F.col("p_partkey"), "left")
        .join(located(supplier, "s_nationkey", "supplier"), F.col("l_suppkey") == F.col("s_suppkey"), "left")
    )
    return joined.select(*[name.split()[0] for name in WIDE.split(",")])


def sales_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the table ``sales_wide`` anew and fill it."""
    table = replaced_table(spark, "sales_wide", WIDE, f"{run_dir(spark, 'sales_wide_table')}/table")
    wide_rows(spark, root).write.insertInto(table)
    return spark.table(table)


def audited(spark: SparkSession, root: str, orphans: str) -> DataFrame:
    """Missing, unknown and unused keys of every relationship; rows that point nowhere are written to ``orphans``.

    Child rows are counted by key before they meet their parents, so a key that many
    rows share moves once.
    """
    reports, nowhere = [], []
    for child, parent in RELATIONSHIPS.items():
        (table, key), (other, parent_key) = child.split("."), parent.split(".")
        used = read_table(spark, root, table).groupBy(F.col(key).cast("long").alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = read_table(spark, root, other).groupBy(F.col(parent_key).cast("long").alias("parent")).agg(F.count(F.lit(1)).alias("parents"))
        both = used.join(known, F.col("key") == F.col("parent"), "full")
        orphan = F.col("key").isNotNull() & F.col("parents").isNull()
        sums = {
            "child_rows": F.col("n"),
            "null_keys": F.when(F.col("key").isNull() & F.col("n").isNotNull(), F.col("n")),
            "orphan_rows": F.when(orphan, F.col("n")),
            "orphan_keys": F.when(orphan, 1),
            "unused_parents": F.when(F.col("n").isNull(), F.col("parents")),
        }
        totals = [F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in sums.items()]
        reports.append(both.agg(*totals).select(F.lit(child).alias("relationship"), *sums))
        nowhere.append(both.filter(orphan).select(F.lit(child).alias("relationship"), "key", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).drop("col"))
    report, rows = reports[0], nowhere[0]
    for more, others in zip(reports[1:], nowhere[1:]):
        report, rows = report.unionByName(more), rows.unionByName(others)
    rows.write.mode("overwrite").parquet(orphans)
    return report


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return audited(spark, root, f"{run_dir(spark, 'foreign_key_audit')}/orphans")


SALES_WIDE_TABLE_SQL = """
SELECT l_orderkey, l_linenumber, o_orderdate, o_orderstatus, o_custkey, c_name, c_mktsegment, cn.n_name AS customer_nation,
       cr.r_name AS customer_region, l_partkey, p_name, p_brand, p_type, l_suppkey, s_name, sn.n_name AS supplier_nation,
       sr.r_name AS supplier_region, l_quantity, l_extendedprice, l_discount, l_tax, l_shipdate
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation cn ON cn.n_nationkey = c_nationkey LEFT JOIN region cr ON cr.r_regionkey = cn.n_regionkey
LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN nation sn ON sn.n_nationkey = s_nationkey LEFT JOIN region sr ON sr.r_regionkey = sn.n_regionkey
"""

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{child}' AS relationship, (SELECT COUNT(*) FROM {child.split(".")[0]}) AS child_rows,
       (SELECT COUNT(*) FROM {child.split(".")[0]} WHERE {child} IS NULL) AS null_keys,
       (SELECT COUNT({child}) FROM {child.split(".")[0]} ANTI JOIN {parent.split(".")[0]} ON {child} = {parent}) AS orphan_rows,
       (SELECT COUNT(DISTINCT {child}) FROM {child.split(".")[0]} ANTI JOIN {parent.split(".")[0]} ON {child} = {parent}) AS orphan_keys,
       (SELECT COUNT(*) FROM {parent.split(".")[0]} ANTI JOIN {child.split(".")[0]} ON {child} = {parent}) AS unused_parents"""
    for child, parent in RELATIONSHIPS.items()
)
