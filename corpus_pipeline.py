"""From raw documents to shuffled training shards, stage by stage.

Every stage works on all documents that the stage before it kept.  Its output is
written to the shared work folder and read again, so a lost executor never makes an
earlier stage run anew.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language, mixing, near_duplicates, sharding
from strata.llm.columns import rows_kept
from strata.session import run_dir
from strata.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told from their text."""
    model = language.train(docs)
    return rows_kept(docs, ["text"], lambda apart: language.identified(apart, model).filter("NOT rejected"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no ten consecutive words of a benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    return rows_kept(docs, ["text"], lambda apart: decontamination.searched(apart, items).filter(F.size("hits") == 0))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight allows, some documents several times."""
    return mixing.whole_documents(docs)


def shuffled_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharding.with_shards(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", shuffled_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
