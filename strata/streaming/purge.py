"""Scheduled retention purge of a versioned table.

The table lives in numbered versions (``v00001``...) with a pointer file naming
the current one.  A purge writes a new version without the matching rows and
then moves the pointer, so readers never see a half-written table; when no row
matches, nothing is written, which makes repeated runs idempotent.  The caller
owns the schedule (a timer, a workflow, or ``foreachBatch`` of a stream).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import delete_where
from strata.streaming.incremental import _fs, replace_file


def _pointer(table: str) -> str:
    return f"{table}/_current"


def current_version(spark: SparkSession, table: str) -> str | None:
    p, fs = _fs(spark, _pointer(table))
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream)).readLine().strip()
    finally:
        stream.close()


def _set_version(spark: SparkSession, table: str, version: str) -> None:
    replace_file(spark, _pointer(table), version)


def publish(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and make it current."""
    cur = current_version(spark, table)
    nxt = f"v{(int(cur[1:]) + 1) if cur else 0:05d}"
    df.write.mode("overwrite").parquet(f"{table}/{nxt}")
    _set_version(spark, table, nxt)
    return nxt


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/{current_version(spark, table)}")


def purge(spark: SparkSession, table: str, cond: Column) -> bool:
    """Remove rows where ``cond`` is true (NULL keeps the row); return whether a version was written."""
    current = read_current(spark, table)
    if current.filter(F.coalesce(cond, F.lit(False))).limit(1).count() == 0:
        return False
    publish(spark, delete_where(current, cond), table)
    return True
