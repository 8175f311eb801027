"""A total order over rows by integer id, cut into buckets that fit one task each.

A window without a partition key would sort the whole table in one task.  Here
approximate quantiles of the sort key give bucket bounds, one narrow aggregation
counts the rows of every bucket, and each bucket is then ordered on its own.  The
sort key is the id plus a fraction taken from a hash of the row, so a repeated id
is spread over buckets too.  Positions and neighbours do not depend on where the
bounds fall, on the file layout or on a retried task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 4
ORDER_COLUMNS = ("_bucket", "_id", "_tie")


@dataclass(frozen=True)
class OrderedRows:
    """Rows tagged with ``_bucket``, ``_id`` and ``_tie``; counts and first keys by bucket."""

    rows: DataFrame
    counts: list[int]
    firsts: list[tuple[int | None, int] | None]

    @property
    def total(self) -> int:
        return sum(self.counts)


def _longs(values: list[int | None]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _bucket_of(key: Column, bounds: list[float]) -> Column:
    """Number of bounds at or below ``key``, by binary search over the sorted bounds."""
    depth = max(1, len(bounds).bit_length())
    padded = F.array(*[F.lit(float(b)) for b in bounds + [float("inf")] * (2**depth - len(bounds))])
    steps = F.array(*[F.lit(2**i) for i in reversed(range(depth))])
    return F.aggregate(steps, F.lit(0), lambda low, step: low + F.when(F.get(padded, low + step - 1) <= key, step).otherwise(0))


def ordered(df: DataFrame, id_column: str, tie_columns: list[str]) -> OrderedRows:
    """Tag ``df`` with its place in the order of (id, hash of ``tie_columns``), null ids first."""
    tie = F.shiftrightunsigned(F.xxhash64(*[F.col(c) for c in tie_columns]), 11)
    keyed = df.withColumns({"_id": F.col(id_column).cast("long"), "_tie": tie})
    lowest = keyed.agg(F.min("_id")).first()[0]
    fraction = F.col("_tie") / F.lit(float(2**53))
    key = F.coalesce(F.col("_id").cast("double"), F.lit(float(lowest or 0) - 1)) + fraction
    wanted = BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / wanted for i in range(1, wanted)] or [0.5]
    found = keyed.agg(F.percentile_approx(key, shares, 20 * wanted)).first()[0] or []
    bounds = sorted(set(found))
    rows = keyed.withColumn("_bucket", _bucket_of(key, bounds))
    counts: list[int] = [0] * (len(bounds) + 1)
    firsts: list[tuple[int | None, int] | None] = [None] * (len(bounds) + 1)
    for row in rows.groupBy("_bucket").agg(F.count("*").alias("n"), F.min(F.struct("_id", "_tie")).alias("low")).collect():
        counts[row["_bucket"]], firsts[row["_bucket"]] = row["n"], tuple(row["low"])
    return OrderedRows(rows, counts, firsts)


def numbered(df: DataFrame, id_column: str, name: str) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from 0 in the order of the id; also return the row count."""
    order = ordered(df, id_column, df.columns)
    offsets, before = [], 0
    for n in order.counts:
        offsets.append(before)
        before += n
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy("_id", "_tie"))
    number = F.get(_longs(offsets), F.col("_bucket")) + inside - 1
    return order.rows.withColumn(name, number).drop(*ORDER_COLUMNS), before


def with_next(df: DataFrame, id_column: str, columns: list[str], tie_columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add the ``columns`` of the next row by id; the last row gets those of the first.

    The first row of each bucket also travels to the bucket before it, so one
    shuffle brings every row together with its successor.
    """
    order = ordered(df, id_column, tie_columns)
    filled = [b for b, n in enumerate(order.counts) if n]
    before: list[int | None] = [None] * len(order.counts)
    for at, bucket in enumerate(filled):
        before[bucket] = filled[at - 1]
    ids = _longs([f and f[0] for f in order.firsts])
    ties = _longs([f and f[1] for f in order.firsts])
    bucket = F.col("_bucket")
    is_first = F.col("_id").eqNullSafe(F.get(ids, bucket)) & (F.col("_tie") == F.get(ties, bucket))
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("ahead"))
    ahead = F.struct(F.get(_longs(before), bucket).cast("int").alias("bucket"), F.lit(True).alias("ahead"))
    placed = order.rows.withColumn("_place", F.explode(F.when(is_first, F.array(own, ahead)).otherwise(F.array(own))))
    following = Window.partitionBy("_place.bucket").orderBy("_place.ahead", "_id", "_tie")
    return (
        placed.withColumns({f"{prefix}{c}": F.lead(c).over(following) for c in columns})
        .filter(~F.col("_place.ahead"))
        .drop("_place", *ORDER_COLUMNS)
    )
