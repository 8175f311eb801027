import random

from pyspark.sql import functions as F

from strata.operators.positions import exact_quantiles, running_sum, value_positions, with_position, with_rank


def test_global_positions_are_consecutive_and_follow_the_order(spark):
    rows = [(i, (i * 7919) % 101) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(5)
    got = with_position(df, ["k", "id"], "pos", buckets=7).collect()
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r["id"]: r["pos"] for r in got} == expected


def test_positions_within_groups_with_a_hot_and_a_null_group(spark):
    rows = [(i, None if i % 17 == 0 else ("hot" if i % 3 else f"g{i % 5}"), i % 11) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = {r["id"]: r["p"] for r in with_position(df, ["v", "id"], "p", start=0, partition_by=["g"], buckets=6).collect()}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[1], []).append(r)
    for members in by_group.values():
        for i, r in enumerate(sorted(members, key=lambda r: (r[2], r[0]))):
            assert got[r[0]] == i


def test_rank_and_dense_rank_match_sql(spark):
    random.seed(3)
    rows = [(f"c{random.randint(0, 3)}", i, float(random.randint(0, 20))) for i in range(400)]
    rows.append(("c0", 999, None))
    df = spark.createDataFrame(rows, "cat string, cust long, spend double")
    got = with_rank(df, "spend", ["cat"]).select("cust", "rnk", "dense_rnk").collect()
    df.createOrReplaceTempView("rank_input")
    want = spark.sql(
        "SELECT cust, rank() OVER (PARTITION BY cat ORDER BY spend DESC NULLS LAST) rnk, "
        "dense_rank() OVER (PARTITION BY cat ORDER BY spend DESC NULLS LAST) dense_rnk FROM rank_input"
    ).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_exact_quantiles_match_percentile(spark):
    random.seed(5)
    rows = [("a" if i % 4 else None, float(random.randint(0, 1000)) / 7) for i in range(999)]
    rows += [("one", 3.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75], ["g"]).collect()}
    want = df.groupBy("g").agg(
        F.count("x").alias("n"), F.percentile("x", [0.25, 0.5, 0.75]).alias("qs")
    ).collect()
    for w in want:
        g = got[w["g"]]
        assert g["n"] == w["n"]
        for name, q in zip(["q25", "q50", "q75"], w["qs"]):
            assert abs(g[name] - q) < 1e-9


def test_a_value_that_most_rows_share_is_sorted_as_one_row(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 900, 5.0).otherwise(F.col("id").cast("double")).alias("x"))
    placed = value_positions(df, "x")
    assert placed.count() == 101
    assert placed.filter("x = 5").select("_from", "_upto").first() == (0, 900)
    assert exact_quantiles(df, "x", [0.5, 0.95]).first()[1:] == (5.0, df.agg(F.percentile("x", 0.95)).first()[0])


def test_running_sum_shares_value_on_ties(spark):
    rows = [(i, "hot" if i % 2 else f"c{i % 7}", i // 4, float(i % 5)) for i in range(800)]
    df = spark.createDataFrame(rows, "id long, cust string, t long, x double")
    got = {r["id"]: r["running_total"] for r in running_sum(df, "x", ["cust"], ["t"], buckets=5).collect()}
    df.createOrReplaceTempView("run_input")
    want = spark.sql(
        "SELECT id, sum(x) OVER (PARTITION BY cust ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) r FROM run_input"
    ).collect()
    for w in want:
        assert abs(got[w["id"]] - w["r"]) < 1e-9
