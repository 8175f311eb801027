"""Bank telemarketing calls: preparation, smoothed target encoding, exact ROC AUC
of call duration, stratified folds and per-class samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.ml.evaluation import roc_auc
from strata.operators.positions import with_position
from strata.operators.sampling import per_class_sample, stratified_kfold
from strata.session import materialize, run_dir
from strata.sources.tables import read_table

DROPPED = ["duration", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed"]
RENAMES = {
    "job": "job_type", "default": "default_status", "housing": "housing_loan_status", "loan": "personal_loan_status",
    "contact": "contact_type", "month": "contact_month", "day_of_week": "contact_day_of_week",
    "campaign": "num_contacts", "pdays": "days_last_contact", "previous": "previous_contacts",
    "poutcome": "previous_outcome",
}
TEXT_PREDICTORS = [
    "job_type", "marital", "education", "default_status", "housing_loan_status", "personal_loan_status",
    "contact_type", "contact_month", "contact_day_of_week", "previous_outcome",
]
PREPARED = [
    "contact_id", "age", "job_type", "marital", "education", "default_status", "housing_loan_status",
    "personal_loan_status", "contact_type", "contact_month", "contact_day_of_week", "num_contacts",
    "days_last_contact", "previous_contacts", "previous_outcome", "result",
]


def prepare(calls: DataFrame) -> DataFrame:
    df = calls.drop(*DROPPED).withColumnsRenamed(RENAMES)
    result = F.when(F.col("y") == "yes", F.lit(1)).when(F.col("y") == "no", F.lit(0))
    return df.withColumn("result", result.cast("int")).drop("y").select(*PREPARED)


def write_prepared(spark: SparkSession, root: str, target: str) -> DataFrame:
    prepare(read_table(spark, root, "campaign_calls")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def target_encoding(prepared: DataFrame, columns=TEXT_PREDICTORS, label: str = "result",
                    min_samples: float = 20.0, smoothing: float = 10.0) -> DataFrame:
    """encoded = w * category mean + (1 - w) * prior, w = 1 / (1 + exp(-(n - min_samples) / smoothing)).

    All columns are encoded in one grouped pass over a long (column, value) view.
    """
    rows = prepared.filter(F.col(label).isNotNull())
    prior = rows.agg(F.avg(label)).scalar()
    long = rows.select(
        label,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns])).alias("s"),
    ).select("s.column_name", "s.category", label)
    stats = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("_m"))
    w = 1 / (1 + F.exp(-(F.col("n") - min_samples) / smoothing))
    return stats.select("column_name", "category", "n", (w * F.col("_m") + (1 - w) * prior).alias("encoded"))


def fold_encoding(prepared: DataFrame, target: str, folds: int = 3, columns=TEXT_PREDICTORS, label: str = "result",
                  min_samples: float = 20.0, smoothing: float = 10.0) -> DataFrame:
    """Encode text columns for cross-validation, each row from the labelled rows of the other folds only.

    One aggregation sums the labels by column, value and fold.  What the other folds
    know is then the total minus a row's own fold, and rows without a label, which are
    in no fold, take nothing off.  The sums are written to ``target``.
    """
    placed = with_position(prepared, ["contact_id"], "_place", start=0, partition_by=[label])
    fold = F.when(F.col(label).isNotNull(), (F.col("_place") % folds).cast("int"))
    rows = materialize(placed.select("*", fold.alias("fold")).drop("_place"))
    known = rows.filter(F.col(label).isNotNull())

    def sums(df: DataFrame, *keys: str) -> DataFrame:
        parts = [f(F.when(F.col("fold") == i, F.col(label))).alias(f"{name}{i}") for i in range(folds) for name, f in (("n", F.count), ("s", F.sum))]
        return df.groupBy(*keys).agg(*parts)

    def others(stats: Column | None, name: str) -> Column:
        """Sum over the folds other than the row's own."""
        parts = [F.coalesce(stats[f"{name}{i}"] if stats is not None else F.lit(whole[f"{name}{i}"]), F.lit(0)) for i in range(folds)]
        return sum((F.when(F.col("fold").eqNullSafe(F.lit(i)), 0).otherwise(part) for i, part in enumerate(parts)), F.lit(0))

    whole = sums(known).first()
    prior = F.try_divide(others(None, "s").cast("double"), others(None, "n"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    sums(known.select("fold", label, F.explode(pairs).alias("p")).select("fold", label, "p.*"), "column", "value").write.mode("overwrite").parquet(target)
    stored = prepared.sparkSession.read.parquet(target)
    for c in columns:
        stats = stored.filter(F.col("column") == c).select(F.col("value").alias("_value"), F.struct(*[x for x in stored.columns if x not in ("column", "value")]).alias("_stats"))
        n = others(F.col("_stats"), "n")
        w = 1 / (1 + F.exp(-(n - min_samples) / smoothing))
        value = F.when(n > 0, w * others(F.col("_stats"), "s") / n + (1 - w) * prior).otherwise(prior)
        rows = rows.join(stats, F.col(c).eqNullSafe(F.col("_value")), "left").withColumn(c, value).drop("_value", "_stats")
    return rows.select("contact_id", "fold", *[c for c in PREPARED if c != "contact_id"])


def duration_auc(calls: DataFrame) -> DataFrame:
    rows = calls.filter(F.col("y").isin("yes", "no") & F.col("duration").isNotNull())
    return roc_auc(rows, F.col("y") == "yes", F.col("duration"))


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_calls")


def campaign_prepare(spark: SparkSession, root: str) -> DataFrame:
    return write_prepared(spark, root, run_dir(spark, "campaign_prepare"))


def campaign_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    return target_encoding(prepare(_raw(spark, root)))


def campaign_fold_encoding(spark: SparkSession, root: str) -> DataFrame:
    return fold_encoding(prepare(_raw(spark, root)), run_dir(spark, "campaign_fold_encoding"))


def campaign_duration_auc(spark: SparkSession, root: str) -> DataFrame:
    return duration_auc(_raw(spark, root))


def campaign_stratified_kfold(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    return stratified_kfold(_raw(spark, root).select("contact_id", "y"), "contact_id", "y", k, seed).select("contact_id", "fold")


def campaign_downsample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return per_class_sample(_raw(spark, root).select("contact_id", "y"), "contact_id", "y", n, seed)


# Reference SQL (DuckDB dialect) over the raw ``campaign_calls`` table, used by the tests.
CAMPAIGN_PREPARE_SQL = """
SELECT contact_id, age, job AS job_type, marital, education, "default" AS default_status,
       housing AS housing_loan_status, loan AS personal_loan_status, contact AS contact_type,
       month AS contact_month, day_of_week AS contact_day_of_week, campaign AS num_contacts,
       pdays AS days_last_contact, previous AS previous_contacts, poutcome AS previous_outcome,
       CAST(CASE WHEN y = 'yes' THEN 1 WHEN y = 'no' THEN 0 END AS INTEGER) AS result
FROM campaign_calls
"""

CAMPAIGN_TARGET_ENCODING_SQL = f"""
WITH p AS ({CAMPAIGN_PREPARE_SQL}),
     r AS (SELECT * FROM p WHERE result IS NOT NULL),
     prior AS (SELECT AVG(result) AS prior FROM r),
     l AS (UNPIVOT r ON {", ".join(TEXT_PREDICTORS)} INTO NAME column_name VALUE category),
     s AS (SELECT column_name, category, COUNT(*) AS n, AVG(result) AS m FROM l GROUP BY 1, 2)
SELECT column_name, category, n,
       (1 / (1 + exp(-(n - 20) / 10))) * m + (1 - 1 / (1 + exp(-(n - 20) / 10))) * prior AS encoded
FROM s, prior
"""

CAMPAIGN_DURATION_AUC_SQL = """
WITH r AS (SELECT y = 'yes' AS pos, CAST(duration AS DOUBLE) AS s FROM campaign_calls
           WHERE y IN ('yes', 'no') AND duration IS NOT NULL),
     ranked AS (SELECT pos, AVG(rn) OVER (PARTITION BY s) AS rk FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY s) AS rn FROM r)),
     c AS (SELECT COUNT(*) FILTER (WHERE pos) AS p, COUNT(*) FILTER (WHERE NOT pos) AS n,
                  SUM(rk) FILTER (WHERE pos) AS rs FROM ranked)
SELECT p AS positives, n AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM c
"""

_OTHERS = "result IS NOT NULL AND fold IS DISTINCT FROM p.fold"
CAMPAIGN_FOLD_ENCODING_SQL = f"""
WITH q AS ({CAMPAIGN_PREPARE_SQL}),
     r AS (SELECT *, CASE WHEN result IS NOT NULL THEN
                  CAST((ROW_NUMBER() OVER (PARTITION BY result ORDER BY contact_id) - 1) % 3 AS INTEGER) END AS fold FROM q),
     f AS (SELECT DISTINCT fold FROM r),
     prior AS (SELECT p.fold, (SELECT AVG(result) FROM r WHERE {_OTHERS}) AS prior FROM f p),
     l AS (UNPIVOT r ON {", ".join(TEXT_PREDICTORS)} INTO NAME name VALUE category),
     s AS (SELECT p.fold, name, category, COUNT(*) AS n, AVG(result) AS m
           FROM l, f p WHERE result IS NOT NULL AND l.fold IS DISTINCT FROM p.fold GROUP BY 1, 2, 3),
     e AS (SELECT l.contact_id, l.name, prior + COALESCE((m - prior) / (1 + exp(-(n - 20) / 10)), 0) AS encoded
           FROM l JOIN prior p ON l.fold IS NOT DISTINCT FROM p.fold
           LEFT JOIN s ON s.fold IS NOT DISTINCT FROM l.fold AND s.name = l.name AND s.category = l.category),
     w AS (SELECT contact_id, {", ".join(f"MAX(encoded) FILTER (WHERE name = '{c}') AS {c}" for c in TEXT_PREDICTORS)} FROM e GROUP BY 1)
SELECT r.contact_id, r.fold, {", ".join(f"{'w' if c in TEXT_PREDICTORS else 'r'}.{c}" for c in PREPARED if c != "contact_id")}
FROM r JOIN w USING (contact_id)
"""
