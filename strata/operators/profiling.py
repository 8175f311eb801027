"""Profiling operators: NULL counts, numeric summaries, domains, frequencies, histograms.

Wide profiles are computed in one aggregation over all columns (one scan), then
unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.positions import _null_safe_join, exact_quantiles


def null_counts(df: DataFrame, any_row_label: str = "*") -> DataFrame:
    """NULL count per column, plus one row counting rows with any NULL column."""
    cols = df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    aggs.append(F.count_if(any_null).alias("_any_null"))
    wide = df.agg(*aggs)
    long = wide.unpivot([], [F.col(f"`{c}`") for c in cols] + [F.col("_any_null")], "column_name", "null_count")
    label = F.when(F.col("column_name") == "_any_null", F.lit(any_row_label)).otherwise(F.col("column_name"))
    return long.select(label.alias("column_name"), "null_count")


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max for each numeric column."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("s")
    ).select("s.column_name", "s.v")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quarts = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"], ["q25", "q50", "q75"]).drop("n")
    out = moments.join(quarts, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def domains(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values, NULL count and constancy of each column."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("s")
    ).select("s.column_name", "s.v")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_value.groupBy("column_name").agg(
        F.count("v").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
    )
    return summary.withColumn("is_constant", F.col("distinct_values") <= 1)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency and share of each non-NULL value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with the number of extra copies."""
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*cols, (F.col("_n") - 1).alias("extra_copies"))
    )


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the minimum and maximum; the last bin is closed.

    A constant column gets the range [v - 0.5, v + 0.5].  Every bin appears, with 0
    when empty.
    """
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo0, hi0 = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / bins
    binned = values.select(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
            (lo + F.col("bin") * width).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def box_stats(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group, from exact quantiles."""
    group = list(by)
    values = df.select(*group, F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    q = exact_quantiles(values, "x", [0.25, 0.5, 0.75], group, ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"_lo": F.col("q1") - 1.5 * F.col("iqr"), "_hi": F.col("q3") + 1.5 * F.col("iqr")}
    )
    joined = _null_safe_join(values, q.select(*group, "_lo", "_hi"), group)
    fences = joined.groupBy(*group).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi"))).alias("outliers"),
    )
    out = _null_safe_join(q.drop("_lo", "_hi"), fences, group)
    return out.select(*group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def zscores(df: DataFrame, key: str, col: str, threshold: float = 3.0) -> DataFrame:
    """z = (x - mean) / population deviation over the whole table, and |z| > threshold."""
    values = df.filter(F.col(col).isNotNull())
    stats = values.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s"))
    mean, sd = stats.select("m").scalar(), stats.select("s").scalar()
    z = F.when(sd != 0, (F.col(col) - mean) / sd)
    return values.select(key, z.alias("z")).withColumn(
        "is_outlier", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False))
    )


def top_value(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Per group: non-NULL count, distinct count, most frequent value (smallest on ties) and its frequency."""
    group = list(by)
    per_value = df.filter(F.col(col).isNotNull()).groupBy(*group, col).agg(F.count(F.lit(1)).alias("_n"))
    # max_by over (count, -value) in one aggregation: the most frequent, then the smallest value.
    return per_value.groupBy(*group).agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(col, F.struct(-F.col("_n"), F.col(col))).alias("top"),
        F.max("_n").alias("freq"),
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: its type and non-NULL count (one aggregation), plus the row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("type"), F.col(f"_nn{i}").alias("non_null"))
        for i, (c, t) in enumerate(df.dtypes)
    ])
    return counts.select(F.col("_rows").alias("rows"), F.explode(rows).alias("s")).select("s.*", "rows")
