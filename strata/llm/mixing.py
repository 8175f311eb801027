"""Mixing sources to target weights by exact word budgets.

Each row gets a pseudo-random key from its id.  Within a source, rows are taken
in key order until the source's budget is used up: whole epochs first, then the
rows of one more epoch up to the last word of the budget.  Key ranges split every
source into buckets; word sums per bucket give each bucket its starting total, so
no source is ever sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table

MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """Give sources, in code point order with null last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in cycle]), place % len(cycle)))


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight) rows.

    The sum of all sizes is shared by weight.  A target stops at ``max_epochs``
    times its source's size, and the excess is shared among the others by weight.
    Sources are few against documents, so they are ordered in one task.
    """
    limit = max_epochs * F.col("source_size")
    rising = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    # The sources that fill up come first; the first that does not sets the level for the rest.
    levels = sizes.withColumn("_level", left / weight_left).withColumn("_full", limit / F.col("weight") <= F.col("_level"))
    level = F.min(F.when(~F.col("_full"), F.struct(limit / F.col("weight"), "_level"))).over(everywhere)["_level"]
    return levels.withColumn(
        "target", F.when(F.col("_full"), limit.cast("double")).otherwise(level * F.col("weight"))
    ).drop("_level", "_full")


def mixed(df: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes) to (doc_id, source, size) rows.

    ``targets`` holds one row per source.  Further columns of ``df`` pass through.
    Rows without words are kept with nothing taken.  Repeated ids share a key only
    if their other columns are equal too.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), 11)
    keyed = df.withColumns({"_key": key, "_bucket": F.floor(key / F.lit(2.0**53) * buckets)})
    keyed = keyed.withColumn("_part", F.xxhash64(F.isnull("source"), "source", "_bucket"))
    sums = keyed.groupBy("source", "_bucket", "_part").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    plan = (
        sums.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("_part", "_before", "source_size", "target")
    )
    inside = Window.partitionBy("_part").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    rows = keyed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = rows.join(plan, "_part")
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("_before") - F.col("_inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined.withColumn("taken", taken.cast("long")).drop("_key", "_bucket", "_part", "_inside", "_before")


def mixed_by_cycle(df: DataFrame) -> DataFrame:
    """Mix (doc_id, source, size) rows with the default weights, sharing all their words."""
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mixed(df, source_targets(cycled_weights(sizes)))


def whole_documents(docs: DataFrame) -> DataFrame:
    """Mix rows with a ``source`` and a ``text``, each taken as a whole, up to three times.

    The document at the end of a budget is taken if at least half of it fits.  Rows
    without words are left out, since they add nothing to any budget.
    """
    sized = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), "source", word_count(F.col("text")).alias("size"))
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    taken = mixed_by_cycle(sized).filter("size > 0").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
    return taken.select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixed_by_cycle(docs).select("doc_id", "size", "source_size", "target", "taken")
