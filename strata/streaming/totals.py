"""Totals that stay current while rows arrive.

Spark keeps the totals of all groups as the stream's state, and its checkpoint
records which rows they cover.  After every arrival they are written to a folder of
their own, and a small file is switched over to it in one step.  A batch that is
repeated after a stop starts from the totals before it, so no row counts twice.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.session import path_exists
from strata.streaming.incremental import replace_file


def start_totals(stream: DataFrame, keys: list[str], totals: list[Column], target: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``totals`` by ``keys`` current under ``target``; the groups must be few enough for one state each."""

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={number}")
        replace_file(batch.sparkSession, f"{target}/current.json", json.dumps({"batch": number}))

    writer = stream.groupBy(*keys).agg(*totals).writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", f"{target}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_totals(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The latest totals; none before the first arrival."""
    if not path_exists(spark, f"{target}/current.json"):
        return spark.createDataFrame([], schema)
    batch = json.loads(spark.read.text(f"{target}/current.json").first()[0])["batch"]
    return spark.read.schema(schema).parquet(f"{target}/batch={batch}")
