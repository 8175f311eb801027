"""Table-change and validation operators for immutable tables.

Parquet tables are not updated in place: each change is a DataFrame transform
whose result is written to a new location (or merged by key, see
:func:`merge_by_key`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def constraint_violations(
    df: DataFrame, key: str, not_null: Sequence[str], max_lengths: Mapping[str, int]
) -> DataFrame:
    """One row per (row, broken rule) for a primary key, NOT NULL and text-length rules.

    Repeated keys are found with a grouped count joined back (partial aggregation,
    so a heavily repeated key does not gather in one task); all other rules are
    row-local and evaluated in one pass.
    """
    repeated = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(key, F.lit(True).alias("_repeated"))
    )
    flagged = df.join(repeated, key, "left")
    rules = [
        F.when(F.col(key).isNull(), F.struct(F.lit("null_key").alias("rule"), F.lit(None).cast("int").alias("length"))),
        F.when(
            F.coalesce(F.col("_repeated"), F.lit(False)),
            F.struct(F.lit("duplicate_key").alias("rule"), F.lit(None).cast("int").alias("length")),
        ),
    ]
    for col in not_null:
        rules.append(
            F.when(F.col(col).isNull(), F.struct(F.lit(f"null_{col}").alias("rule"), F.lit(None).cast("int").alias("length")))
        )
    for col, limit in max_lengths.items():
        n = F.length(col)
        rules.append(
            F.when(n > limit, F.struct(F.lit(f"{col}_too_long").alias("rule"), n.cast("int").alias("length")))
        )
    exploded = flagged.select(key, F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("v"))
    return exploded.select(key, "v.rule", "v.length")


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that comes last in ``order``."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """SQL ``INSERT``: append rows by column name; columns they omit become NULL."""
    return table.unionByName(rows, allowMissingColumns=True).select(*table.columns)


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """``ALTER TABLE ... ADD COLUMN``: a NULL column of the given type."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def change_type(df: DataFrame, name: str, dtype: str, max_length: int | None = None) -> DataFrame:
    """``ALTER ... TYPE``: cast a column; with ``max_length`` (``VARCHAR(n)``) longer text fails the job."""
    col = F.col(name).cast(dtype)
    if max_length is not None:
        col = F.when(F.length(col) > max_length, F.raise_error(F.lit(f"{name} longer than {max_length}"))).otherwise(col)
    return df.withColumn(name, col)


def replaced_table(spark: SparkSession, name: str, columns: str, path: str) -> str:
    """``CREATE TABLE`` with declared columns and its files at ``path``, in place of an earlier one of that name."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    return name


def truncate(df: DataFrame) -> DataFrame:
    """``TRUNCATE``: no rows, same schema."""
    return df.limit(0)


def update_from(df: DataFrame, source: DataFrame, key: str, col: str) -> DataFrame:
    """``UPDATE t JOIN s ON key SET t.col = s.col WHERE t.col IS NULL``.

    The source is reduced to one row per key first (the smallest value), so a key
    with several donors cannot multiply rows.
    """
    donors = source.filter(F.col(col).isNotNull()).groupBy(key).agg(F.min(col).alias("_donor"))
    return df.join(donors, key, "left").withColumn(col, F.coalesce(F.col(col), F.col("_donor"))).drop("_donor")
