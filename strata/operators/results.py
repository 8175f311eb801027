"""Several results from one pass over the data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation


def with_summary(df: DataFrame, path: str, **summary: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Write the rows of ``df`` to ``path`` and work out aggregates over them in the same pass."""
    seen = Observation()
    df.observe(seen, *[value.alias(name) for name, value in summary.items()]).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get
