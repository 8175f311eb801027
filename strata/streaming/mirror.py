"""Copy selected columns of every arriving row into a second table.

The Parquet file sink commits each micro-batch in its own log and the
checkpoint records source progress, so a stopped query resumes where it left
off and a replayed batch is not written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

MIRRORED = ["transactions_id", "customer_id", "sale_date"]


def start_mirror(
    stream: DataFrame, target: str, checkpoint: str, columns: Sequence[str] = MIRRORED, available_now: bool = True
) -> StreamingQuery:
    writer = stream.select(*columns).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(target)
