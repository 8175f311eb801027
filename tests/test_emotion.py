from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from strata.operators import positions
from strata.plans import emotion, messages


def test_sql_token_stage_equals_dataframe_cleaning(spark, odd):
    m = messages.read_table(spark, odd, "messages")
    a = SQLTransformer(statement=emotion._tokens_sql()).transform(m).select("msg_id", F.array_sort("tokens").alias("t"))
    b = messages.clean_text(m).select(
        "msg_id", F.array_sort(F.coalesce(messages.word_tokens(F.col("clean_text")), F.array().cast("array<string>"))).alias("t")
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_model_report_and_scoring(spark, sf01, tmp_path):
    report = emotion.emotion_model(spark, sf01).collect()
    assert {r["model"] for r in report} == {"logistic_regression", "random_forest"}
    assert {r["emotion"] for r in report} <= set(messages.EMOTIONS)
    assert all(0 <= r["f1"] <= 1 for r in report)

    msgs = messages.read_table(spark, sf01, "messages")
    emotion.fit_logistic_pipeline(spark, msgs, str(tmp_path))
    model = PipelineModel.load(str(tmp_path / "pipeline"))
    posts = msgs.filter("channel = 'post'").select("msg_id", "text")
    scored = emotion.score_posts(model, posts)
    per = scored.groupBy("msg_id").agg(F.sum("probability").alias("s"), F.count_if("is_top").alias("t"), F.count("*").alias("n"))
    stats = per.agg(F.min("s"), F.max("s"), F.min("t"), F.max("t"), F.min("n"), F.max("n")).first()
    assert abs(stats[0] - 1) < 1e-9 and abs(stats[1] - 1) < 1e-9
    assert stats[2] == stats[3] == 1 and stats[4] == stats[5] == 8
    again = emotion.score_posts(PipelineModel.load(str(tmp_path / "pipeline")), posts)
    assert again.exceptAll(scored).count() == 0


def test_training_rows_lie_in_no_more_partitions_than_the_fits_can_use(spark, sf01, monkeypatch):
    """Every pass of a fit sends the driver more, the more partitions there are."""
    monkeypatch.setattr(positions, "_partitions", lambda *_: 50)
    parts = emotion._split(spark, messages.read_table(spark, sf01, "messages"), 21)
    assert all(part.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism for part in parts)


def test_classifiers_are_fitted_to_stored_vectors(spark, sf01, tmp_path, monkeypatch):
    """Fits read their rows several times, and would clean the texts each time."""
    seen = []
    fit = emotion.OneVsRest.fit
    monkeypatch.setattr(emotion.OneVsRest, "fit", lambda self, rows: seen.append(rows) or fit(self, rows))
    emotion.fit_logistic_pipeline(spark, messages.read_table(spark, sf01, "messages"), str(tmp_path))
    assert [rows.columns for rows in seen] == [["label", "features"]]
