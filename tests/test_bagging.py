from collections import Counter

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from strata.functions.hashing import seeded_uniform
from strata.ml.bagging import fit_bagging, poisson_count, vote

MEMBERS = 3


def test_members_vote_and_leave_out_rows_they_learned_from(spark):
    rows = [(i, float(i % 7 > 3), Vectors.dense(float(i % 7), float(i % 5))) for i in range(120)]
    df = spark.createDataFrame(rows, ["id", "label", "features"])
    trees = fit_bagging(df, "id", members=MEMBERS, depth=1)
    drawn = df.select("id", *[poisson_count(seeded_uniform(f"0-{m}", "id"), 0.8).alias(f"n{m}") for m in range(MEMBERS)])
    counts = {r["id"]: list(r)[1:] for r in drawn.collect()}
    for out_of_bag in (False, True):
        expected = {}
        for i, _, features in rows:
            votes = Counter(t.predict(features) for t, n in zip(trees, counts[i]) if not out_of_bag or n == 0)
            if votes:
                expected[i] = min(votes, key=lambda c: (-votes[c], c))
        found = vote(trees, df, "id", [0.0, 1.0], out_of_bag=out_of_bag)
        assert {r["id"]: r["prediction"] for r in found.collect()} == expected


def test_repeated_keys_are_scored_once_each(spark):
    df = spark.createDataFrame([(i // 2, float(i % 2), Vectors.dense(float(i % 2))) for i in range(40)], ["id", "label", "features"])
    assert vote(fit_bagging(df, "id", members=2), df, "id", [0.0, 1.0]).agg(F.count("*")).first()[0] == 40
