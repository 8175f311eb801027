"""Connected components of a link table, by repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links (``a``, ``b``), roots included.

    The root is a component's smallest node.  Every step hangs a node's larger
    neighbours, then its smaller ones, on the least of them, until all components are
    stars; the number of steps grows with the logarithm of the longest chain.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _least(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(near, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        small = large.join(_least(large), "a")
        hung = small.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(hung.unionByName(small.select("a", F.col("least").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
