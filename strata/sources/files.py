"""File sources and sinks: CSV, text, binary files by folder, JSON metadata.

All are Spark readers and writers, so files are split and read in parallel; a
folder label comes from each file's path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",", header: bool = True,
             names: Sequence[str] | None = None, null_value: str | None = None) -> DataFrame:
    """CSV with quoted fields (commas inside quotes), a declared or inferred schema, optional names."""
    reader = spark.read.option("header", header).option("sep", sep).option("escape", '"').option("quote", '"')
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*names) if names else df


def read_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """One row per line, or one row per file with ``whole``."""
    return spark.read.text(path, wholetext=whole)


def read_binary(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Files under ``root`` as rows (path, content, length), labelled by their parent folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(root)
    return files.select("path", "content", "length", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("label"))


def write_text(df: DataFrame, col: str, path: str) -> None:
    df.select(F.col(col).cast("string").alias("value")).write.mode("overwrite").text(path)


def write_by_label(df: DataFrame, label: str, path: str) -> None:
    """Store rows (binary payloads included) in one folder per label value."""
    df.write.mode("overwrite").partitionBy(label).parquet(path)


def write_json_metadata(spark: SparkSession, path: str, entries: dict) -> None:
    """A small name -> value dictionary (feature list, class dictionary) as one JSON file."""
    rows = [(str(k), str(v)) for k, v in entries.items()]
    spark.createDataFrame(rows, "name string, value string").coalesce(1).write.mode("overwrite").json(path)


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    return {r["name"]: r["value"] for r in spark.read.json(path).collect()}
