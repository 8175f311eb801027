"""Parts: a page of the price list, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import materialize
from strata.sources.tables import read_table

LARGE_ORDER = 200  # different parts from which an order no longer lists its pairs
LINES_PER_TASK = 250_000  # keeps the pairs that one task counts or sorts near a million


def price_page(parts: DataFrame, skip: int = 10, keep: int = 20) -> DataFrame:
    """Parts at places ``skip + 1`` to ``skip + keep``, dearest first, unpriced ones before them.

    Each task passes on only its first ``skip + keep`` parts, so no task sorts the whole table.
    """
    order = [F.col("p_retailprice").desc_nulls_first(), F.col("p_partkey").asc()]
    first = parts.orderBy(*order).limit(skip + keep)
    placed = first.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    return placed.filter(F.col("place") > skip).select("place", "p_partkey", "p_name", "p_retailprice")


def parts_price_page(spark: SparkSession, root: str) -> DataFrame:
    return price_page(read_table(spark, root, "part"))


def _first(df: DataFrame, keep: int, within: str, *order) -> DataFrame:
    """The first ``keep`` rows of every group, with their ``place``."""
    placed = df.withColumn("place", F.row_number().over(Window.partitionBy(within).orderBy(*order)))
    return placed.filter(F.col("place") <= keep)


def bought_together(lines: DataFrame, keep: int = 5, large: int = LARGE_ORDER) -> DataFrame:
    """For every part the ``keep`` others that share most orders with it, equal ones by their key.

    Orders of up to ``large`` parts list their pairs, so that work grows with the lines.
    A larger order would list too many.  Parts that are in the same large orders form a
    group instead, and only the first few parts of a group can be among the best partners
    without a small order to raise them.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    held = lines.select("l_orderkey", F.col("l_partkey").alias("part_key")).dropna()
    baskets = materialize(held.repartition(tasks, "l_orderkey").distinct()).repartition(tasks, "l_orderkey")
    sized = baskets.join(baskets.groupBy("l_orderkey").agg(F.count("*").alias("n")), "l_orderkey")
    small = sized.filter((F.col("n") > 1) & (F.col("n") <= large)).select("l_orderkey", "part_key")
    pairs = small.join(small.withColumnRenamed("part_key", "other_key"), "l_orderkey").filter("part_key <> other_key")
    pairs = pairs.repartition(tasks, "part_key", "other_key").groupBy("part_key", "other_key").agg(F.count("*").alias("orders"))

    in_large = sized.filter(F.col("n") > large)
    parts = materialize(in_large.groupBy("part_key").agg(F.sort_array(F.collect_set("l_orderkey")).alias("held")))
    if parts.isEmpty():
        return _first(pairs.repartition(tasks, "part_key"), keep, "part_key", F.desc("orders"), "other_key").select("part_key", "place", "other_key", "orders")
    groups = parts.select("held").distinct().select("held", F.explode("held").alias("l_orderkey"))
    meeting = groups.join(groups.withColumnRenamed("held", "other_held"), "l_orderkey")
    meeting = meeting.groupBy("held", "other_held").agg(F.count("*").alias("orders"))
    leading = _first(parts, keep + 1, "held", "part_key").select(F.col("held").alias("other_held"), F.col("part_key").alias("other_key"))
    partners = _first(meeting.join(leading, "other_held"), keep + 1, "held", F.desc("orders"), "other_key")
    from_large = parts.join(partners, "held").filter("part_key <> other_key").select("part_key", "other_key", "orders")

    both = pairs.repartition(tasks, "part_key").join(parts, "part_key", "left")
    others = parts.select(F.col("part_key").alias("other_key"), F.col("held").alias("other_held"))
    both = both.repartition(tasks, "other_key").join(others, "other_key", "left")
    shared = F.coalesce(F.size(F.array_intersect("held", "other_held")), F.lit(0))
    counted = both.select("part_key", "other_key", (F.col("orders") + F.greatest(shared, F.lit(0))).alias("orders"))
    best = counted.unionByName(from_large).repartition(tasks, "part_key", "other_key")
    best = best.groupBy("part_key", "other_key").agg(F.max("orders").alias("orders"))
    return _first(best.repartition(tasks, "part_key"), keep, "part_key", F.desc("orders"), "other_key").select("part_key", "place", "other_key", "orders")


def parts_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(read_table(spark, root, "lineitem"))


PARTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
     pairs AS (SELECT a.l_partkey AS part_key, b.l_partkey AS other_key, COUNT(*) AS orders
               FROM baskets a JOIN baskets b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey GROUP BY ALL)
SELECT part_key, CAST(ROW_NUMBER() OVER (PARTITION BY part_key ORDER BY orders DESC, other_key) AS INTEGER) AS place,
       other_key, orders
FROM pairs QUALIFY place <= 5
"""

PARTS_PRICE_PAGE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p_retailprice DESC NULLS FIRST, p_partkey) AS INTEGER) AS place,
       p_partkey, p_name, p_retailprice
FROM part QUALIFY place > 10 AND place <= 30
"""
