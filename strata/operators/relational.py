"""Relational operators whose SQL semantics need care on Spark.

Most relational work is plain DataFrame code (select, filter, join, groupBy).
These helpers cover the cases where the SQL meaning differs from the obvious
DataFrame call: NULL-aware NOT IN, quantified comparisons, labelled unions and
symmetric differences, and Python-style text and calendar helpers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """SQL ``col NOT IN (SELECT sub_col ...)``: one NULL in the subquery gives no rows, and a
    NULL ``col`` never qualifies unless the subquery is empty.  A plain left-anti join differs
    on both counts."""
    values = sub.select(F.col(sub_col).alias("_v"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_v").isNull()).alias("nulls"))
    n, nulls = stats.select("n").scalar(), stats.select("nulls").scalar()
    survivors = df.join(values.filter(F.col("_v").isNotNull()), F.col(col) == F.col("_v"), "left_anti")
    return survivors.filter((n == 0) | ((nulls == 0) & F.col(col).isNotNull()))


def in_subquery(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """SQL ``col IN (subquery)`` and ``col = ANY (subquery)``: a semi join."""
    return df.join(sub.select(F.col(sub_col).alias("_v")), F.col(col) == F.col("_v"), "left_semi")


def equals_all(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """SQL ``col = ALL (subquery)``: true for an empty subquery; otherwise every value equals col.

    One summary row of the subquery (count, NULLs, min, max) decides each row.
    """
    s = sub.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(sub_col).isNull()).alias("nulls"),
                F.min(sub_col).alias("lo"), F.max(sub_col).alias("hi"))
    n, nulls, lo, hi = (s.select(c).scalar() for c in ("n", "nulls", "lo", "hi"))
    return df.filter((n == 0) | ((nulls == 0) & (F.col(col) == lo) & (F.col(col) == hi)))


def union_labelled(branches: Mapping[str, DataFrame], label: str = "label") -> DataFrame:
    """Tag each branch with its label and union them without duplicates; a row may carry several tags."""
    parts = [df.withColumn(label, F.lit(name)) for name, df in branches.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def difference(a: DataFrame, b: DataFrame, symmetric: bool = False) -> DataFrame:
    """Distinct rows of a not in b; with ``symmetric``, also those of b not in a."""
    out = a.subtract(b)
    return out.union(b.subtract(a)) if symmetric else out


def python_strip(c: Column) -> Column:
    """Python's ``str.strip()``: removes white space of every kind from both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def locate_ignore_case(needle: str, c: Column) -> Column:
    """1-based position of ``needle`` ignoring case, 0 when absent (case-insensitive LOCATE)."""
    return F.locate(needle.lower(), F.lower(c))


def month_length(d: Column) -> Column:
    return F.dayofmonth(F.last_day(d))


def is_leap_year(d: Column) -> Column:
    y = F.year(d)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
