"""Emotion classification of posts: TF-IDF features, a one-vs-rest logistic model
(C = 3.5) compared with a forest by macro F1, the saved text-to-emotion pipeline,
and probability scoring.

The pipeline is built from saveable stages only: a SQL stage that cleans and
tokenizes the text, the fitted vocabulary, the IDF weights (plus one, so that
weight = tf * (ln((1 + N) / (1 + df)) + 1)) as an element-wise product, L2
normalization, the label index and the classifier.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest, RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.ml.classification import averages, class_report, normalized_sigmoids
from strata.operators.oversampling import balanced
from strata.operators.sampling import stratified_split
from strata.plans.messages import EMOTIONS, STOP_WORDS, VOCABULARY_SIZE, clean_text, tfidf
from strata.session import compact, materialize, model_dir, path_exists, run_dir
from strata.sources.tables import read_table

C = 3.5
POSTS_PER_TASK = 100_000  # in the tables that fits pass over hundreds of times


def _tokens_sql(stop_words=STOP_WORDS) -> str:
    """SQL stage: clean text (no handles, no stop words) and its lower-cased word tokens."""
    words = ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(stop_words)))
    clean = (
        "array_join(filter(split(regexp_replace(text, '(?U)@\\\\w+', ''), '\\\\s+'), "
        f"t -> t != '' AND NOT lower(t) IN ({words})), ' ')"
    )
    return (
        f"SELECT *, regexp_extract_all(lower(coalesce({clean}, '')), '(?U)\\\\w\\\\w+', 0) AS tokens FROM __THIS__"
    )


def labelled_posts(messages: DataFrame) -> DataFrame:
    """Posts with a label; labels are trimmed and lower-cased, and only the eight emotions are kept."""
    label = F.lower(F.trim(F.col("emotion")))
    posts = messages.filter((F.col("channel") == "post") & F.col("emotion").isNotNull())
    return posts.select("msg_id", "text", label.alias("emotion")).filter(F.col("emotion").isin(*EMOTIONS))


def fit_vocabulary(spark: SparkSession, train: DataFrame, size: int = VOCABULARY_SIZE) -> tuple[list[str], list[float]]:
    """Most frequent terms of the training texts (ties by term) and their IDF + 1 weights."""
    tokens = SQLTransformer(statement=_tokens_sql()).transform(train)
    n_docs = train.count()
    counts = tokens.select("msg_id", F.explode("tokens").alias("term")).groupBy("msg_id", "term").agg(F.count(F.lit(1)).alias("count"))
    terms = counts.groupBy("term").agg(F.sum("count").alias("_total"), F.count(F.lit(1)).alias("_df"))
    top = terms.orderBy(F.col("_total").desc(), F.col("term")).limit(size).collect()
    vocab = [r["term"] for r in top]
    idf1 = [math.log((1 + n_docs) / (1 + r["_df"])) + 1 for r in top]
    return vocab, idf1


def feature_stages(vocab: list[str], idf1: list[float]) -> list:
    return [
        SQLTransformer(statement=_tokens_sql()),
        CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf1), inputCol="tf", outputCol="tfidf"),
        Normalizer(p=2.0, inputCol="tfidf", outputCol="features"),
    ]


def _split(spark: SparkSession, messages: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    posts = materialize(labelled_posts(messages))
    split = stratified_split(posts, "msg_id", "emotion", 0.3, seed)
    train = materialize(compact(split.filter(F.col("split") == "train").drop("split"), POSTS_PER_TASK))
    test = materialize(compact(split.filter(F.col("split") == "test").drop("split"), POSTS_PER_TASK))
    return train, test


def _preparation(vocab: list[str], idf1: list[float]) -> Pipeline:
    """All stages before the classifier."""
    indexer = StringIndexer(inputCol="emotion", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep")
    return Pipeline(stages=[*feature_stages(vocab, idf1), indexer])


def _logistic(n_train: int) -> OneVsRest:
    return OneVsRest(
        classifier=LogisticRegression(regParam=1.0 / (C * n_train), standardization=False, maxIter=100,
                                      aggregationDepth=3),
        parallelism=8,
    )


def fit_logistic_pipeline(spark: SparkSession, messages: DataFrame, target: str, seed: int = 21):
    """Fit the text-to-emotion logistic pipeline on the training split and save it.

    Returns the fitted pipeline, the vectors of the training posts, and the test posts.
    """
    train, test = _split(spark, messages, seed)
    preparation = _preparation(*fit_vocabulary(spark, train)).fit(train)
    # Fits read their rows several times; texts are cleaned and weighed only once.
    vectors = materialize(preparation.transform(train).select("label", "features"))
    model = PipelineModel([*preparation.stages, _logistic(vectors.count()).fit(vectors)])
    model.write().overwrite().save(f"{target}/pipeline")
    return model, vectors, test


def _labels(model: PipelineModel) -> list[str]:
    return [s for s in model.stages if hasattr(s, "labels")][0].labels


def _report(model: PipelineModel, test: DataFrame, name: str) -> DataFrame:
    labels = _labels(model)
    names = F.array(*[F.lit(lab) for lab in labels])
    scored = model.transform(test).select(
        "emotion", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted")
    )
    return materialize(class_report(scored, "emotion", "predicted", labels).withColumn("model", F.lit(name)))


def train_and_compare(spark: SparkSession, messages: DataFrame, target: str, seed: int = 21) -> DataFrame:
    """Fit both candidates on a stratified 70% split, report per-class test metrics, save the logistic pipeline."""
    logistic, vectors, test = fit_logistic_pipeline(spark, messages, target, seed)
    trees = RandomForestClassifier(numTrees=500, maxDepth=5, featureSubsetStrategy="sqrt", seed=seed).fit(vectors)
    forest = PipelineModel([*logistic.stages[:-1], trees])
    names = ["logistic_regression", "random_forest"]
    reports = [_report(model, test, name) for model, name in zip((logistic, forest), names)]
    means = [averages(rep).withColumn("model", F.lit(name)) for rep, name in zip(reports, names)]
    means[0].unionByName(means[1]).write.mode("overwrite").json(f"{target}/averages")
    report = reports[0].unionByName(reports[1])
    return report.select("model", F.col("cls").alias("emotion"), "precision", "recall", "f1", "support")


def score_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """One row per (post, emotion): normalized one-vs-rest probability and whether it is the top one."""
    labels = _labels(model)
    scored = model.transform(posts).select("msg_id", normalized_sigmoids(vector_to_array("rawPrediction")).alias("p"))
    best = F.array_position(F.col("p"), F.array_max("p"))
    names = F.array(*[F.lit(l) for l in labels])
    return scored.select(
        "msg_id", best.alias("_best"), F.posexplode(F.arrays_zip(names.alias("emotion"), F.col("p").alias("probability"))).alias("i", "z")
    ).select("msg_id", "z.emotion", "z.probability", (F.col("i") + 1 == F.col("_best")).alias("is_top"))


def balanced_training_rows(messages: DataFrame, target: str, k: int = 3, seed: int = 21) -> DataFrame:
    """Write the TF-IDF vectors of training posts with synthetic rows for rare emotions; count both by emotion.

    Labels count as they are written, so other spellings are emotions of their own.
    """
    posts = messages.filter((F.col("channel") == "post") & F.col("emotion").isNotNull()).select("msg_id", "text", "emotion")
    split = stratified_split(posts, "msg_id", "emotion", 0.3, seed).filter(F.col("split") == "train")
    train = materialize(split.join(clean_text(split), "msg_id"))
    weights = tfidf(train, "clean_text").groupBy("msg_id").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("vector"))
    rows = train.join(weights, "msg_id", "left").select(
        F.col("msg_id").alias("id"), F.col("emotion").alias("class"), F.coalesce("vector", F.create_map().cast("map<string,double>")).alias("vector")
    )
    balanced(materialize(rows), k, seed=seed).write.mode("overwrite").parquet(f"{target}/vectors")
    return messages.sparkSession.read.parquet(f"{target}/vectors").groupBy(F.col("class").alias("emotion")).agg(
        F.count_if(~F.col("synthetic")).alias("original"), F.count_if("synthetic").alias("synthetic"), F.count(F.lit(1)).alias("total")
    )


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def emotion_model(spark: SparkSession, root: str) -> DataFrame:
    return train_and_compare(spark, _messages(spark, root), model_dir(spark, "emotion_model", root))


def emotion_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score posts with the saved pipeline of this source folder, fitting it first if none is saved."""
    target = model_dir(spark, "emotion_model", root)
    messages = _messages(spark, root)
    if not path_exists(spark, f"{target}/pipeline/metadata"):
        fit_logistic_pipeline(spark, messages, target)
    model = PipelineModel.load(f"{target}/pipeline")
    posts = messages.filter(F.col("channel") == "post").select("msg_id", "text")
    return score_posts(model, posts)


def emotion_smote(spark: SparkSession, root: str) -> DataFrame:
    return balanced_training_rows(_messages(spark, root), run_dir(spark, "emotion_smote"))
