"""Aggregation operators: group summaries, shares of a total, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import round_to_decimal


def share_of_total(grouped: DataFrame, measure: str, few_groups: bool = True) -> Column:
    """``measure * 100 / SUM(measure) OVER ()`` for an already grouped table.

    With ``few_groups`` (a dimension with a bounded domain, such as outlet type),
    the total is a window over the grouped rows: the table is scanned once and only
    the handful of group rows meet in one partition.  For groupings whose count
    grows with the data, pass ``few_groups=False``: the total becomes a scalar
    subquery, computed once and broadcast as a value, at the price of a second scan.
    """
    if few_groups:
        return F.col(measure) * 100 / F.sum(measure).over(Window.partitionBy())
    total = grouped.agg(F.sum(measure).alias("_total")).scalar()
    return F.col(measure) * 100 / total


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot: Column,
    values: Sequence[str],
    measure: Column,
    names: Sequence[str] | None = None,
    fill: float | None = 0.0,
) -> DataFrame:
    """One row per key, one summed column per listed pivot value (conditional sums).

    Listing the values up front avoids the extra job Spark's ``pivot`` runs to
    discover them, and every group appears even if it has none of the values.
    """
    names = list(names or values)
    aggs = []
    for value, name in zip(values, names):
        s = F.sum(F.when(pivot == F.lit(value), measure))
        aggs.append((F.coalesce(s, F.lit(fill)) if fill is not None else s).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def sales_summary(df: DataFrame, keys: Sequence[str | Column], sales: str, rating: str) -> DataFrame:
    """Sum, mean, row count and mean rating per group, rounded to two decimals."""
    return df.groupBy(*keys).agg(
        round_to_decimal(F.sum(sales), 2, 18).alias("sum_tot_sales"),
        round_to_decimal(F.avg(sales), 2, 18).alias("avg_tot_sales"),
        F.count(F.lit(1)).alias("count"),
        round_to_decimal(F.avg(rating), 2, 10).alias("avg_rating"),
    )
