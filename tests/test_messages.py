import pytest
from pyspark.sql import functions as F

from strata.plans import messages
from tests.conftest import assert_matches_sql

NAMES = [
    "messages_ingest", "messages_clean_text", "messages_token_counts", "messages_tfidf",
    "messages_profile_text", "messages_repeated_texts", "spam_naive_bayes_scores",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    sql = getattr(messages, name.upper() + "_SQL")
    assert_matches_sql(getattr(messages, name)(spark, root), root, sql, digits=8)


def test_clean_text_rules(spark):
    # Invented message texts for the test.
    rows = [(1, "@anna_b Hello\tthe  WORLD\nof café"), (2, None), (3, "the a an"), (4, "  ")]
    df = spark.createDataFrame(rows, "msg_id long, text string")
    got = {r[0]: r[1] for r in messages.clean_text(df).collect()}
    assert got == {1: "Hello WORLD café", 2: None, 3: "", 4: ""}


def test_tokens_keep_accents_and_fold_case(spark):
    df = spark.createDataFrame([(1, "Élan élan x 42 a_b")], "msg_id long, text string")
    got = {r["term"]: r["count"] for r in messages.token_counts(df).collect()}
    assert got == {"élan": 2, "42": 1, "a_b": 1}


def test_tfidf_rows_have_unit_length(spark, sf01):
    w = messages.messages_tfidf(spark, sf01)
    norms = w.groupBy("msg_id").agg(F.sum(F.col("weight") ** 2).alias("s")).agg(F.min("s"), F.max("s")).first()
    assert abs(norms[0] - 1) < 1e-9 and abs(norms[1] - 1) < 1e-9


def test_ingest_partitions_rows(spark, odd):
    raw = messages.read_table(spark, odd, "messages")
    accepted, quarantined = messages.split_ingest(raw)
    assert accepted.count() + quarantined.count() == raw.count()
    assert quarantined.filter(F.col("reason").isNull()).count() == 0


def test_spam_model_reports_holdout(spark, sf01):
    out = messages.spam_model(spark, sf01)
    rows = out.collect()
    assert rows and {r["predicted"] for r in rows} <= {"ham", "spam"}
    accuracy = sum(r["actual"] == r["predicted"] for r in rows) / len(rows)
    assert accuracy > 0.8
