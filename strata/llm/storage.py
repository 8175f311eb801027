"""Tables written to the shared work folder and read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet and go on from the files, which outlive a lost executor."""
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_in_buckets(df: DataFrame, job: str, column: str, buckets: int) -> DataFrame:
    """Like :func:`stored`, but grouping the result by ``column`` needs no shuffle.

    Only a catalog table can name its buckets, so there is one until the files have been found.
    """
    spark, path = df.sparkSession, f"{run_dir(df.sparkSession, job)}/table"
    name = f"{job}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, column).option("path", path).option("compression", "zstd").saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return found
