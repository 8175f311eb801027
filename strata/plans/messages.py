"""Short messages: ingest with label validation, text cleaning, term counts, TF-IDF,
text profiles, repeated texts, and naive Bayes spam scoring.

Text stays in long form (one row per message and term) and vocabularies are
bounded by a parameter before they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import seeded_uniform
from strata.functions.text import strip_handles_and_stopwords, word_tokens
from strata.ml.bayes import fit_multinomial, score_multinomial
from strata.operators.profiling import top_value
from strata.session import run_dir
from strata.sources.tables import read_table

# Default stop words removed from message texts.
STOP_WORDS = "a an and the of to in is it i you my for on that this with was".split()
# Valid labels: the eight post emotions and the two sms categories.
EMOTIONS = ["joy", "sadness", "fear", "anger", "surprise", "neutral", "disgust", "shame"]
SMS_CATEGORIES = ["ham", "spam"]
VOCABULARY_SIZE = 5000


def rejection_reason(df: DataFrame) -> F.Column:
    """Why a row breaks the label rules, or NULL when it is accepted."""
    ch, emo, cat = F.col("channel"), F.col("emotion"), F.col("category")
    return (
        F.when(ch.isNull() | ~ch.isin("post", "sms"), F.lit("unknown_channel"))
        .when((ch == "post") & emo.isNotNull() & ~emo.isin(*EMOTIONS), F.lit("unknown_emotion"))
        .when((ch == "post") & cat.isNotNull(), F.lit("category_on_post"))
        .when((ch == "sms") & cat.isNotNull() & ~cat.isin(*SMS_CATEGORIES), F.lit("unknown_category"))
        .when((ch == "sms") & emo.isNotNull(), F.lit("emotion_on_sms"))
    )


def split_ingest(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    flagged = messages.withColumn("_reason", rejection_reason(messages))
    accepted = flagged.filter(F.col("_reason").isNull()).drop("_reason")
    quarantined = flagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, quarantined


def write_ingest(spark: SparkSession, root: str, target: str) -> DataFrame:
    accepted, quarantined = split_ingest(read_table(spark, root, "messages"))
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantine")
    accepted.write.mode("overwrite").parquet(f"{target}/accepted")
    return spark.read.parquet(f"{target}/accepted")


def clean_text(messages: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    return messages.select("msg_id", strip_handles_and_stopwords(F.col("text"), stop_words).alias("clean_text"))


def token_counts(docs: DataFrame, text: str = "text", doc: str = "msg_id") -> DataFrame:
    """(doc, term, count) for every term occurring in a document."""
    exploded = docs.select(doc, F.explode(word_tokens(F.col(text))).alias("term"))
    return exploded.groupBy(doc, "term").agg(F.count(F.lit(1)).cast("int").alias("count"))


def tfidf(docs: DataFrame, text: str, doc: str = "msg_id", vocabulary_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Unit-length TF-IDF weights over the most frequent terms (ties by term).

    weight = count * (ln((1 + N) / (1 + df)) + 1); the vocabulary holds at most
    ``vocabulary_size`` rows, which bounds the broadcast of the term table.
    """
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    counts = token_counts(docs, text, doc)
    terms = counts.groupBy("term").agg(F.sum("count").alias("_total"), F.count(F.lit(1)).alias("_df"))
    vocab = terms.orderBy(F.col("_total").desc(), F.col("term")).limit(vocabulary_size)
    idf = vocab.select("term", (F.log((1 + n_docs) / (1 + F.col("_df"))) + 1).alias("_idf"))
    weighted = counts.join(F.broadcast(idf), "term").withColumn("_w", F.col("count") * F.col("_idf"))
    norms = weighted.groupBy(doc).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return weighted.join(norms, doc).select(doc, "term", (F.col("_w") / F.col("_norm")).alias("weight"))


def profile_text(messages: DataFrame) -> DataFrame:
    summary = top_value(messages, ["channel"], "text").withColumnRenamed("channel", "_ch")
    channels = messages.select("channel").distinct()
    out = channels.join(summary, channels["channel"].eqNullSafe(summary["_ch"]), "left")
    return out.select(
        "channel",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        "top",
        "freq",
    )


def repeated_texts(messages: DataFrame) -> DataFrame:
    return (
        messages.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("msg_id").alias("first_msg_id"))
        .filter(F.col("occurrences") > 1)
    )


def spam_scores(messages: DataFrame, train_filter=None) -> tuple[DataFrame, object]:
    """Fit on labelled sms (optionally a subset), score every sms: log odds of spam and the verdict."""
    sms = messages.filter(F.col("channel") == "sms")
    labelled = sms.filter(F.col("category").isin(*SMS_CATEGORIES))
    if train_filter is not None:
        labelled = labelled.filter(train_filter)
    counts = token_counts(sms)
    model = fit_multinomial(counts, labelled.select("msg_id", "category"), "msg_id", "category")
    scored = score_multinomial(model, counts, sms, "msg_id")
    i_spam, i_ham = model.classes.index("spam"), model.classes.index("ham")
    odds = F.col(f"score_{i_spam}") - F.col(f"score_{i_ham}")
    out = scored.select(
        "msg_id", odds.alias("log_odds"), F.when(odds > 0, F.lit("spam")).otherwise(F.lit("ham")).alias("predicted")
    )
    return out, model


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def messages_ingest(spark: SparkSession, root: str) -> DataFrame:
    return write_ingest(spark, root, run_dir(spark, "messages_ingest"))


def messages_clean_text(spark: SparkSession, root: str) -> DataFrame:
    return clean_text(_messages(spark, root))


def messages_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return token_counts(_messages(spark, root))


def post_clean_text(messages: DataFrame) -> DataFrame:
    return clean_text(messages.filter(F.col("channel") == "post"))


def messages_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return tfidf(post_clean_text(_messages(spark, root)), "clean_text")


def messages_profile_text(spark: SparkSession, root: str) -> DataFrame:
    return profile_text(_messages(spark, root))


def messages_repeated_texts(spark: SparkSession, root: str) -> DataFrame:
    return repeated_texts(_messages(spark, root))


def spam_naive_bayes_scores(spark: SparkSession, root: str) -> DataFrame:
    return spam_scores(_messages(spark, root))[0]


def spam_model(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Fit on a seeded 80% of labelled sms, save the model, and predict the held-out 20%."""
    messages = _messages(spark, root)
    u = seeded_uniform(seed, "msg_id")
    scores, model = spam_scores(messages, train_filter=u >= test_fraction)
    target = run_dir(spark, "spam_model")
    model.save(f"{target}/model")
    test = messages.filter(
        (F.col("channel") == "sms") & F.col("category").isin(*SMS_CATEGORIES) & (u < test_fraction)
    ).select("msg_id", F.col("category").alias("actual"))
    out = test.join(scores.select("msg_id", "predicted"), "msg_id")
    accuracy = out.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    accuracy.write.mode("overwrite").parquet(f"{target}/accuracy")
    return out


# Reference SQL (DuckDB dialect) over the raw ``messages`` table, used by the tests.
# Java's Unicode \w corresponds to letters, marks, decimal digits and connector punctuation.
DUCK_WORD_TOKEN = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]{2,}"

MESSAGES_INGEST_SQL = """
SELECT * FROM messages
WHERE (channel = 'post' AND (emotion IS NULL OR emotion IN ('joy','sadness','fear','anger','surprise','neutral','disgust','shame'))
       AND category IS NULL)
   OR (channel = 'sms' AND (category IS NULL OR category IN ('ham','spam')) AND emotion IS NULL)
"""

MESSAGES_CLEAN_TEXT_SQL = f"""
SELECT msg_id,
       CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_filter(
         string_split_regex(regexp_replace(text, '@[\\p{{L}}\\p{{M}}\\p{{Nd}}\\p{{Nl}}\\p{{Pc}}]+', '', 'g'), '\\s+'),
         lambda t: t <> '' AND lower(t) NOT IN ({", ".join(f"'{w}'" for w in STOP_WORDS)})), ' ') END AS clean_text
FROM messages
"""

MESSAGES_TOKEN_COUNTS_SQL = f"""
SELECT msg_id, term, CAST(COUNT(*) AS INTEGER) AS count
FROM (SELECT msg_id, UNNEST(regexp_extract_all(lower(text), '{DUCK_WORD_TOKEN}')) AS term FROM messages)
GROUP BY msg_id, term
"""

MESSAGES_TFIDF_SQL = f"""
WITH p AS (SELECT msg_id, clean_text FROM ({MESSAGES_CLEAN_TEXT_SQL}) WHERE msg_id IN (SELECT msg_id FROM messages WHERE channel = 'post')),
     n AS (SELECT COUNT(*) AS n FROM p),
     c AS (SELECT msg_id, term, COUNT(*) AS cnt
           FROM (SELECT msg_id, UNNEST(regexp_extract_all(lower(clean_text), '{DUCK_WORD_TOKEN}')) AS term FROM p)
           GROUP BY 1, 2),
     v AS (SELECT term, COUNT(*) AS df FROM c GROUP BY term ORDER BY SUM(cnt) DESC, term LIMIT 5000),
     w AS (SELECT c.msg_id, c.term, c.cnt * (ln((1 + n.n) / (1 + v.df)) + 1) AS w FROM c JOIN v USING (term), n)
SELECT msg_id, term, w / sqrt(SUM(w * w) OVER (PARTITION BY msg_id)) AS weight FROM w
"""

MESSAGES_PROFILE_TEXT_SQL = """
WITH v AS (SELECT channel, text, COUNT(*) AS n FROM messages WHERE text IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT channel, SUM(n) AS count, COUNT(*) AS uniq, arg_min(text, (-n, text)) AS top, MAX(n) AS freq FROM v GROUP BY 1)
SELECT c.channel, CAST(COALESCE(s.count, 0) AS BIGINT) AS count, COALESCE(s.uniq, 0) AS "unique", s.top, s.freq
FROM (SELECT DISTINCT channel FROM messages) c LEFT JOIN s ON c.channel = s.channel
"""

MESSAGES_REPEATED_TEXTS_SQL = """
SELECT text, COUNT(*) AS occurrences, MIN(msg_id) AS first_msg_id FROM messages
WHERE text IS NOT NULL GROUP BY text HAVING COUNT(*) > 1
"""

SPAM_NAIVE_BAYES_SCORES_SQL = f"""
WITH sms AS (SELECT * FROM messages WHERE channel = 'sms'),
     tok AS (SELECT msg_id, term, COUNT(*) AS cnt
             FROM (SELECT msg_id, UNNEST(regexp_extract_all(lower(text), '{DUCK_WORD_TOKEN}')) AS term FROM sms)
             GROUP BY 1, 2),
     lab AS (SELECT msg_id, category FROM sms WHERE category IN ('ham', 'spam')),
     tc AS (SELECT term, SUM(cnt) FILTER (WHERE category = 'spam') AS s, SUM(cnt) FILTER (WHERE category = 'ham') AS h
            FROM tok JOIN lab USING (msg_id) GROUP BY term),
     tot AS (SELECT SUM(s) AS ts, SUM(h) AS th, COUNT(*) AS v FROM tc),
     pri AS (SELECT ln(COUNT(*) FILTER (WHERE category = 'spam') / COUNT(*)) AS ps,
                    ln(COUNT(*) FILTER (WHERE category = 'ham') / COUNT(*)) AS ph FROM lab),
     lp AS (SELECT term, ln((COALESCE(s, 0) + 1) / (ts + v)) - ln((COALESCE(h, 0) + 1) / (th + v)) AS d FROM tc, tot),
     ll AS (SELECT msg_id, SUM(cnt * d) AS d FROM tok JOIN lp USING (term) GROUP BY msg_id)
SELECT sms.msg_id, pri.ps - pri.ph + COALESCE(ll.d, 0) AS log_odds,
       CASE WHEN pri.ps - pri.ph + COALESCE(ll.d, 0) > 0 THEN 'spam' ELSE 'ham' END AS predicted
FROM sms LEFT JOIN ll USING (msg_id), pri
"""
