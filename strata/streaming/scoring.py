"""Score arriving records with a saved pipeline model, restart-safe.

Scoring is stateless, so each micro-batch is transformed independently and
appended through the exactly-once file sink; late records are scored like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_scoring(
    stream: DataFrame,
    model: PipelineModel,
    project: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    scored = project(model.transform(stream))
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(target)
