"""Positions, ranks, exact quantiles and running sums without one-partition windows.

An ordered window with no partition key runs in a single task, and a window
partitioned by a hot key (one customer holding a tenth of all rows) runs that
key in a single task.  The operators here avoid both:

1. Range-partition the rows on the full sort key and sort within partitions.
   Equal keys always land in the same partition, and a hot key is split across
   many partitions by the rest of the key.
2. Checkpoint that result (reliably, to the shared checkpoint folder), so that
   partition contents stay fixed even if an executor is lost and a later job
   recomputes.
3. Count rows per partition (one small aggregate) and add the running offset to
   each row's index within its partition, as ``RDD.zipWithIndex`` does.

Group-relative results (position within a group, rank within a group, running
totals per group) subtract or add small per-(partition, group) summaries, which
are joined back on keys whose partitions are bounded in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def _partitions(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_sorted(df: DataFrame, order: Sequence[Column | str], buckets: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, checkpointed, with ``_pid`` and ``_idx``.

    ``_pid`` is the partition number in sort order and ``_idx`` the 0-based index
    within the partition.  Both are materialized, so later jobs see the same values.
    """
    keys = _sort_cols(order)
    ranged = (
        df.repartitionByRange(_partitions(df, buckets), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = ranged.withColumn("_pid", F.shiftright("_mid", _INDEX_BITS).cast("int")).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    ).drop("_mid")
    return tagged.checkpoint(eager=True)


def _partition_offsets(tagged: DataFrame) -> Column:
    """Column holding, for each row, the number of rows in earlier partitions."""
    counts = dict(tagged.groupBy("_pid").count().collect())
    n = (max(counts) + 1) if counts else 0
    offsets, running = [], 0
    for pid in range(n):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return F.lit(0).cast("long")
    return F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal; keys appear once in the output."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "pos",
    start: int = 1,
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add consecutive positions in ``order`` (globally, or within ``partition_by`` groups).

    Give a total order for a result that does not depend on partitioning; ties get
    distinct positions in an unspecified order.
    """
    group = list(partition_by)
    tagged = range_sorted(df, [*[F.col(g).asc_nulls_first() for g in group], *_sort_cols(order)], buckets)
    glob = tagged.withColumn("_gpos", _partition_offsets(tagged) + F.col("_idx"))
    if not group:
        return glob.withColumn(name, F.col("_gpos") + F.lit(start)).drop("_pid", "_idx", "_gpos")
    starts = glob.groupBy(*group).agg(F.min("_gpos").alias("_gstart"))
    joined = _null_safe_join(glob, starts, group)
    return joined.withColumn(name, F.col("_gpos") - F.col("_gstart") + F.lit(start)).drop(
        "_pid", "_idx", "_gpos", "_gstart"
    )


def aligned(left: DataFrame, right: DataFrame, left_order: Sequence[Column | str], right_order: Sequence[Column | str],
            name: str = "pos") -> DataFrame:
    """Rows of two tables side by side by their places in the given orders; the longer table's rest has NULLs.

    Give total orders, as for :func:`with_position`.
    """
    return with_position(left, left_order, name).join(with_position(right, right_order, name), name, "full")


def with_rank(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    rank: str | None = "rnk",
    dense_rank: str | None = "dense_rnk",
) -> DataFrame:
    """SQL ``RANK`` and ``DENSE_RANK`` of ``value`` within groups, NULL values ranked last.

    rank = 1 + rows with a better value; dense rank = 1 + distinct better values.
    Both come from positions over range-partitioned rows, not from a window that
    would hold a whole group in one task.
    """
    group = list(partition_by)
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    out = df
    if rank:
        # Rows tied on value get the smallest position among them.
        pos = with_position(df, [key], "_p", start=1, partition_by=group)
        first = pos.groupBy(*group, value).agg(F.min("_p").alias(rank))
        out = _null_safe_join(pos.drop("_p"), first, [*group, value])
    if dense_rank:
        distinct_values = df.select(*group, value).distinct()
        dense = with_position(distinct_values, [key], dense_rank, start=1, partition_by=group)
        out = _null_safe_join(out, dense, [*group, value])
    for c in (rank, dense_rank):
        if c:
            out = out.withColumn(c, F.col(c).cast("int"))
    return out


def value_positions(df: DataFrame, value: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Each distinct known value with the 0-based sorted positions it fills: ``_from`` up to before ``_upto``.

    Values are counted before they are sorted, so a value that most rows share is one row.
    """
    group = list(partition_by)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_count"))
    upto = running_sum(counts, "_count", group, [value], "_upto").withColumn("_upto", F.col("_upto").cast("long"))
    return upto.withColumn("_from", F.col("_upto") - F.col("_count")).drop("_count")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    partition_by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n - 1) * p, per group.

    No group's values are ever held in memory at once (unlike ``percentile``, which
    keeps a map of every distinct value).
    Returns one row per group with ``n`` and one column per probability.
    """
    group = list(partition_by)
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    placed = value_positions(df, value, group)
    sizes = placed.groupBy(*group).agg(F.max("_upto").alias("_n"))
    with_n = _null_safe_join(placed, sizes, group) if group else placed.withColumn("_n", sizes.scalar())

    def at(position: Column) -> Column:
        held = (F.col("_from") <= position) & (position < F.col("_upto"))
        return F.max(F.when(held, F.col(value).cast("double")))

    aggs = [F.max("_n").alias("n")]
    for p, nm in zip(probs, names):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = at(F.floor(h)), at(F.ceil(h))
        aggs.append((lo + (hi - lo) * F.max(h - F.floor(h))).alias(nm))
    return with_n.groupBy(*group).agg(*aggs)


def running_sum(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    name: str = "running_total",
    buckets: int | None = None,
) -> DataFrame:
    """Running total of ``value`` per group in ``order_by`` order; rows tied on the order share a value.

    Range partitioning on (group, order) keeps tied rows in one partition and
    splits a hot group across partitions.  Each row's total is the sum over its
    group's earlier partitions plus a window inside its own (partition, group) slice.
    """
    group = list(partition_by)
    keys = [*[F.col(g).asc_nulls_first() for g in group], *[F.col(o).asc_nulls_first() for o in order_by]]
    tagged = range_sorted(df, keys, buckets).drop("_idx")
    slice_totals = tagged.groupBy("_pid", *group).agg(F.sum(value).alias("_slice"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.withColumn("_before", F.coalesce(F.sum("_slice").over(earlier), F.lit(0.0))).drop(
        "_slice"
    )
    inside = Window.partitionBy("_pid", *group).orderBy(*order_by).rangeBetween(Window.unboundedPreceding, 0)
    within = tagged.withColumn("_within", F.sum(value).over(inside))
    joined = _null_safe_join(within, offsets, ["_pid", *group])
    return joined.withColumn(name, F.col("_before") + F.col("_within")).drop("_pid", "_before", "_within")
