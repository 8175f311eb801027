import os
import random
from collections import Counter

import numpy as np

from strata.operators.oversampling import balanced, nearest_of_class
from strata.plans import emotion

ROWS = "id bigint, class string, vector map<string,double>"


def sparse_rows(sizes, seed=1):
    rng = random.Random(seed)
    rows = []
    for name, n in sizes.items():
        for _ in range(n):
            vector = {f"t{rng.randrange(40)}": rng.uniform(0.1, 1) for _ in range(rng.choice([0, 1, 4, 9]))}
            rows.append((len(rows), name, vector))
    return rows


def apart(a, b):
    return sum((a.get(t, 0) - b.get(t, 0)) ** 2 for t in {*a, *b})


def test_neighbours_equal_brute_force(spark):
    rows = sparse_rows({"a": 120, "b": 3, "c": 40})
    df = spark.createDataFrame(rows, ROWS).repartition(5)
    found = nearest_of_class(df, df.filter("id % 3 = 0"), 3).collect()
    by_seed = {}
    for r in found:
        by_seed.setdefault(r.id, []).append(r.distance)
    for i, name, vector in rows[::3]:
        every = sorted(apart(vector, v) for j, c, v in rows if c == name and j != i)[:3]
        assert np.allclose(sorted(by_seed[i]), every)


def test_classes_are_balanced_between_neighbours(spark):
    rows = sparse_rows({"a": 60, "b": 25, "two": 2, "one": 1, "A": 7})
    real = {i: (c, v) for i, c, v in rows}
    out = balanced(spark.createDataFrame(rows, ROWS), k=3, seeds=10).collect()
    assert Counter(r["class"] for r in out) == {"a": 60, "b": 60, "two": 60, "one": 1, "A": 60}
    assert sorted(r.id for r in out if not r.synthetic) == sorted(real)
    for r in (r for r in out if r.synthetic):
        name, x = real[r.id]
        assert name == r["class"]
        near = sorted((apart(x, v), j) for j, (c, v) in real.items() if c == name and j != r.id)[:3]
        def on_line(y):
            whole, part = apart(x, y), apart(x, r.vector)
            return abs(whole**0.5 - part**0.5 - apart(y, r.vector) ** 0.5) < 1e-6
        limit = near[-1][0] + 1e-9
        assert any(on_line(v) for j, (c, v) in real.items() if c == name and j != r.id and apart(x, v) <= limit)


def test_emotions_of_posts(spark, data_root, tmp_path):
    for folder in ("sf0.01", "odd"):
        table = spark.read.parquet(os.path.join(data_root, folder, "messages.parquet"))
        rows = emotion.balanced_training_rows(table, f"{tmp_path}/{folder}").collect()
        largest = max(r.original for r in rows)
        assert all(r.total == r.original + r.synthetic and r.total == (largest if r.original > 1 else 1) for r in rows)
    assert emotion.balanced_training_rows(table.limit(0), f"{tmp_path}/none").count() == 0
