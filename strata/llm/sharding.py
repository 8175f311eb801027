"""Reproducible shuffling into shards by a keyed permutation of row numbers.

Rows are numbered in the order of their id.  A Feistel network permutes the
numbers; values outside the table are permuted again until they fall inside
(cycle walking), so the result is a permutation of exactly the table's rows.  A
permuted position p lies in shard ``p % shards`` at slot ``p // shards``, which
anyone can compute for any row number without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import set_apart
from strata.llm.ordering import numbered
from strata.sources.tables import read_table

ROUNDS = 4
SHARDS = 16


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit hash of each value (multiply and shift, three times)."""
    x = values + np.uint64((key * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """The positions of row ``numbers`` (0 to total - 1) under the permutation of ``seed``."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), dtype=bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, seed * ROUNDS + turn + 1) & mask)
        out[outside] = (left << half) | right
        outside = out >= np.uint64(total)
    return out.astype(np.int64)


def with_shards(df: DataFrame, id_column: str = "doc_id", shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """Add ``shard`` and ``slot``; shard sizes differ by one row at most, slots have no gaps.

    Every row is placed, also those with a null or repeated id or a null text;
    identical rows get places of their own.  Existing columns of the two names
    are replaced.  An empty table stays empty.
    """

    def placed(apart: DataFrame) -> DataFrame:
        rows, total = numbered(apart, id_column, "_number")

        @F.pandas_udf("long")
        def place(numbers: pd.Series) -> pd.Series:
            return pd.Series(permuted(numbers.to_numpy(), total, seed))

        at = F.col("_place")
        columns = {"shard": (at % shards).cast("int"), "slot": F.floor(at / shards).cast("long")}
        return rows.withColumn("_place", place("_number")).withColumns(columns).drop("_number", "_place")

    return set_apart(df, [id_column], placed)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return with_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
