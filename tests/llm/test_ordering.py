from strata.llm import fingerprints, mixing, sharding
from strata.llm.ordering import with_next
from pyspark.sql import functions as F

import numpy as np


def test_permutation_covers_every_position_once():
    for total in (1, 2, 7, 100, 1025):
        assert sorted(sharding.permuted(np.arange(total), total, seed=3)) == list(range(total))
    assert not np.array_equal(sharding.permuted(np.arange(100), 100, 1), sharding.permuted(np.arange(100), 100, 2))


def test_shards_are_even_gapless_and_independent_of_layout(odd_docs, no_docs):
    placed = sharding.with_shards(odd_docs, shards=4)
    rows = placed.collect()
    assert len(rows) == 14 and placed.columns == [*odd_docs.columns, "shard", "slot"]
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.with_shards(odd_docs.repartition(1), shards=4).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    assert sharding.with_shards(no_docs).count() == 0


def test_columns_of_the_input_survive_clashing_names(clashing_docs):
    out = sharding.with_shards(clashing_docs)
    assert {r._bucket for r in out.collect()} == {"mine"}
    assert dict(out.dtypes)["shard"] == "int"


def test_next_row_wraps_around(spark, no_docs):
    ids = [5, 1, 9, 30, None, 9]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id bigint, text string")
    found = sorted((r.text, r.next_text) for r in with_next(df, "doc_id", ["text"], ["text"]).collect())
    assert found == [("t1", "t5"), ("t30", "tNone"), ("t5", "t9"), ("t9", "t30"), ("t9", "t9"), ("tNone", "t1")]
    assert with_next(no_docs, "doc_id", ["text"], ["text"]).count() == 0


def test_targets_fill_small_sources_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 10, 2.0), ("c", 1000, 1.0), (None, 0, 3.0)], "source string, source_size bigint, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 30.0, "c": 960.0, None: 0.0}


def test_mix_takes_each_budget_to_the_word(spark, odd_docs, no_docs):
    sized = odd_docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.mixed_by_cycle(sized).collect()
    assert len(rows) == 14
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
        assert sum(r["size"] for r in own) == own[0].source_size
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    assert mixing.whole_documents(odd_docs).columns == odd_docs.columns
    assert mixing.whole_documents(no_docs).count() == 0


def test_fingerprints_find_edits(spark, odd_docs):
    lines = [f"line {i} has these words in it" for i in range(30)]
    edited = lines[:12] + ["something else"] + lines[13:]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(edited)), (None, ""), ("a b", "c d")], "a string, b string")
    marks = df.select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    rows = marks.select(
        fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), fingerprints.changed_paragraphs(F.col("a"), F.col("b")).alias("at")
    ).collect()
    assert 0.9 < rows[0]["near"] < 1 and rows[0]["at"] == [12]
    assert rows[1]["near"] == 1 and rows[1]["at"] == []
    assert rows[2]["near"] == 0 and rows[2]["at"] == [0]
    texts = odd_docs.select("text", fingerprints.root(fingerprints.fingerprint(F.col("text"))).alias("root")).distinct()
    assert texts.select("root").distinct().count() == odd_docs.select(F.coalesce("text", F.lit(""))).distinct().count()
