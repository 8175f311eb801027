import hashlib
import math
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import byte_pairs, clusters, turn_trie
from tests.llm.conftest import prose


def brute_clusters(vectors, count, rounds, seed=1):
    points = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors}
    drawn = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [points[i] for i in drawn[:count]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(nearest(p)[1], []).append(p)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {(i, *reversed(nearest(p))) for i, p in points.items()}, centroids


def test_clusters_equal_brute_force(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.choice([-2.0, 0.0, 1.0]) + rng.choice([0, rng.gauss(0, 0.2)]) for _ in range(64)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(100)]  # equal vectors tie between equal centroids
    odd = [(1000, None), (1001, [1.0] * 63), (1002, [None] + [1.0] * 63), (1003, [math.nan] * 64), (1004, [math.inf] + [0.0] * 63), (1005, [1e30] * 64), (1006, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>").withColumn("cluster", F.lit("mine"))
    found = clusters.clustered(df)
    expected, centroids = brute_clusters(vectors, 16, 3)
    assert {tuple(r) for r in found.rows.collect()} == expected
    assert found.centroids.tolist() == centroids
    assert clusters.clustered(df.filter("vec_id >= 1000")).rows.count() == 0
    assert len(clusters.clustered(df.filter("vec_id < 5")).centroids) == 5


def test_bounds_rule_out_centroids_only_when_safe():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-500, 500, (16, 64))
    points = np.vstack([centroids, rng.integers(-500, 500, (500, 64))])
    pivots = clusters.spread_out(centroids, 6)
    best, distance = clusters.nearest(points, clusters.lengths(points[:, None] - pivots[None]), centroids, pivots)
    every = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert np.array_equal(best, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.default_ranks()


TEXTS = [
    "It's we'll I'VE  two  spaces\n\n\n x\t\ty ", "über 漢字かな ١٢٣ ½ 🙂👩‍👩‍👧 é", " ", "\r\n \r\n", "'s's ''s",
    "\U000323b0 new letter ՘", "<|endoftext|>", "x" * 5000, " " * 3000 + "a", "a\x00b\x1fc​﻿", prose(3, 3000),
]


def test_tokens_equal_the_library_and_decode(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK_CHARS", 10_000)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "mine", "mine") for i, t in enumerate([*TEXTS, None, "", TEXTS[0]])] + [(0, TEXTS[0], "mine", "mine"), (None, "no id", None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, chunk string, row string").repartition(2)
    found = byte_pairs.encoded(df, ranks)
    assert found.columns == ["doc_id", "chunk", "row", "ids"]
    back = found.withColumn("bytes", byte_pairs.decoded(F.col("ids"), ranks)).collect()
    expected = sorted((repr(r[0]), library.encode_ordinary(r[1] or ""), (r[1] or "").encode(), r[2]) for r in rows)
    assert sorted((repr(r.doc_id), r.ids, bytes(r.bytes), r.chunk) for r in back) == expected
    assert byte_pairs.encoded(df.limit(0), ranks).count() == 0


def brute_trie(talks):
    members = {}
    for i, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(i)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(i) for i in sorted(inside) if len(talks[i]) == len(node))
        above = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.add((len(node), min(inside), above, len(inside), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("size", [7, 4096])
def test_trie_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(turn_trie, "SHARD_CONVERSATIONS", size)
    rng = random.Random(6)
    # Turns made up for the test; few different ones, so that many openings are shared.
    talks = {i: [(rng.choice(["user", ""]), rng.choice(["ja", "no", "😀é"])) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for i in range(-20, 150)}
    talks |= {i: talks[3] for i in range(200, 260)} | {500: [("user", "again")] * 300}
    rows = [(i, None if n == 0 else n, role or None, text, "mine") for i, said in talks.items() for n, (role, text) in enumerate(said)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "mine")], "conv_id bigint, turn bigint, role string, text string, key string")
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id bigint")
    found = turn_trie.trie(turns.repartition(5), ids)
    assert {tuple(r) for r in found.collect()} == brute_trie(talks)
    assert turn_trie.trie(turns.limit(0)).count() == 0
