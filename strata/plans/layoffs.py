"""Layoff announcements: cleaning and the exploratory totals built on it.

Text equality during deduplication and industry repair ignores case and accents
(the ``UNICODE_CI_AI`` collation), as the source database's default collation
did.  Repairs use a grouped minimum joined back, so a company with very many
rows is combined on the map side instead of gathered into one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import read_number
from strata.operators.cleaning import canonicalize_prefix
from strata.operators.profiling import duplicate_rows
from strata.session import run_dir
from strata.sources.tables import read_table

COLUMNS = [
    "company", "location", "industry", "total_laid_off", "percentage_laid_off",
    "date", "stage", "country", "funds_raised_millions",
]
TEXT = {"company", "location", "industry", "percentage_laid_off", "date", "stage", "country"}
COLLATION = "UNICODE_CI_AI"
DATE_FORMAT = "M/d/yyyy"


def _loose(c: str) -> Column:
    return F.collate(F.col(c), COLLATION) if c in TEXT else F.col(c)


def deduplicate(raw: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in all columns (text ignoring case and accents).

    The kept row is the smallest of its group in binary order, so the result does
    not depend on partitioning.
    """
    keys = [_loose(c).alias(f"_k{i}") for i, c in enumerate(COLUMNS)]
    return raw.groupBy(*keys).agg(F.min(F.struct(*COLUMNS)).alias("_row")).select("_row.*")


def standardize(df: DataFrame) -> DataFrame:
    """Trim company, merge crypto spellings, drop trailing dots of the United States, parse dates."""
    country = F.col("country")
    return df.withColumns(
        {
            "company": F.trim("company"),
            "industry": canonicalize_prefix("industry", "crypto", "Crypto"),
            "country": F.when(
                F.lower(country).startswith("united states"), F.regexp_replace(country, r"\.+$", "")
            ).otherwise(country),
            "date": F.try_to_date(F.col("date"), DATE_FORMAT),
        }
    )


def fill_industry(df: DataFrame) -> DataFrame:
    """Blank industry becomes NULL; NULL takes the smallest industry of the same company."""
    with_null = df.withColumn("industry", F.when(F.col("industry") != "", F.col("industry")))
    keyed = with_null.withColumn("_ck", F.collate(F.col("company"), COLLATION))
    donors = (
        keyed.filter(F.col("industry").isNotNull() & F.col("_ck").isNotNull())
        .groupBy("_ck")
        .agg(F.min("industry").alias("_donor"))
    )
    joined = keyed.join(donors, "_ck", "left")
    return joined.withColumn("industry", F.coalesce("industry", "_donor")).drop("_ck", "_donor")


def filled_industries(raw: DataFrame, target: str) -> DataFrame:
    """The rows whose missing industry another row of the same company can give, with that industry.

    The donor table, with one industry for each company, is written to ``target``.
    Companies compare without outer spaces, case and accents.
    """
    industry = canonicalize_prefix(F.when(F.col("industry") != "", F.col("industry")), "crypto", "Crypto")
    rows = raw.withColumns({"industry": industry, "_company": F.collate(F.trim("company"), COLLATION)})
    donors = rows.filter("industry IS NOT NULL").groupBy("_company").agg(F.min("industry").alias("industry"))
    donors.select(F.collate("_company", "UTF8_BINARY").alias("company"), "industry").write.mode("overwrite").parquet(target)
    stored = raw.sparkSession.read.parquet(target).select(F.collate("company", COLLATION).alias("_company"), F.col("industry").alias("_donor"))
    changed = rows.filter("industry IS NULL").join(stored, "_company").withColumn("industry", F.col("_donor"))
    return changed.select(*COLUMNS)


def clean(raw: DataFrame) -> DataFrame:
    """The full cleaning sequence; rows missing both layoff measures are dropped last."""
    out = fill_industry(standardize(deduplicate(raw)))
    out = out.filter(F.col("total_laid_off").isNotNull() | F.col("percentage_laid_off").isNotNull())
    return out.select(*COLUMNS)


def write_clean(spark: SparkSession, root: str, target: str) -> DataFrame:
    clean(read_table(spark, root, "layoffs")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def ranges(cleaned: DataFrame) -> DataFrame:
    pct = read_number(F.col("percentage_laid_off"))
    return cleaned.agg(
        F.min("total_laid_off").alias("min_total"),
        F.max("total_laid_off").alias("max_total"),
        F.min(pct).alias("min_pct"),
        F.max(pct).alias("max_pct"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def shutdowns(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(read_number(F.col("percentage_laid_off")) == 1)


def by_funding(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("funds_raised_millions", "company", "percentage_laid_off").orderBy(
        F.col("funds_raised_millions").desc_nulls_last()
    )


def totals(cleaned: DataFrame, key: Column | str, name: str | None = None) -> DataFrame:
    k = F.col(key) if isinstance(key, str) else key
    return cleaned.groupBy(k.alias(name) if name else k).agg(
        F.sum("total_laid_off").cast("long").alias("tot_lay")
    )


def running_total(cleaned: DataFrame) -> DataFrame:
    """Monthly totals with their cumulative sum; undated rows are left out.

    The window runs over one row per month, a table bounded by the calendar.
    """
    monthly = totals(cleaned.filter(F.col("date").isNotNull()), F.date_format("date", "yyyy-MM"), "yr")
    w = Window.orderBy("yr").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("rt", F.sum("tot_lay").over(w))


def top_companies(cleaned: DataFrame, ranks: int = 5) -> DataFrame:
    """Per year, companies in the top dense ranks by people laid off.

    The rank filter becomes a window group limit, applied before the shuffle too.
    """
    per_year = (
        cleaned.filter(F.col("date").isNotNull())
        .groupBy(F.col("company").alias("comp"), F.year("date").alias("yrs"))
        .agg(F.sum("total_laid_off").cast("long").alias("tot_lay"))
    )
    w = Window.partitionBy("yrs").orderBy(F.col("tot_lay").desc_nulls_last())
    return per_year.withColumn("ranking", F.dense_rank().over(w)).filter(F.col("ranking") <= ranks)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "layoffs")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean(_raw(spark, root))


def layoffs_update_from_join(spark: SparkSession, root: str) -> DataFrame:
    return filled_industries(read_table(spark, root, "layoffs"), f"{run_dir(spark, 'layoffs_update_from_join')}/donors")


def layoffs_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned layoff records written to a fresh folder."""
    return write_clean(spark, root, run_dir(spark, "layoffs_clean"))


def layoffs_ranges(spark: SparkSession, root: str) -> DataFrame:
    """One row: smallest and largest layoff count, fraction and date."""
    return ranges(_clean(spark, root))


def layoffs_shutdowns(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records where the whole company was laid off."""
    return shutdowns(_clean(spark, root))


def layoffs_by_funding(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned record with funds raised, ordered by funds (NULL last)."""
    return by_funding(_clean(spark, root))


def layoffs_totals_by_company(spark: SparkSession, root: str) -> DataFrame:
    """People laid off per company."""
    return totals(_clean(spark, root), "company")


def layoffs_totals_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """People laid off per industry."""
    return totals(_clean(spark, root), "industry")


def layoffs_totals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """People laid off per country."""
    return totals(_clean(spark, root), "country")


def layoffs_totals_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """People laid off per funding stage."""
    return totals(_clean(spark, root), "stage")


def layoffs_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    """People laid off per calendar year."""
    return totals(_clean(spark, root), F.year("date"), "yr")


def layoffs_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """People laid off per month number, pooled over years."""
    return totals(_clean(spark, root), F.date_format("date", "MM"), "mon")


def layoffs_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals with their cumulative sum, undated rows left out."""
    return running_total(_clean(spark, root))


def layoffs_top_companies(spark: SparkSession, root: str) -> DataFrame:
    """Per year, companies in the top five dense ranks by people laid off."""
    return top_companies(_clean(spark, root))


def layoffs_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows occurring more than once, with the number of extra copies."""
    return duplicate_rows(_raw(spark, root))


# Reference SQL (DuckDB dialect) over the raw ``layoffs`` table, used by the tests.
# Case- and accent-insensitive equality is spelled lower(strip_accents(...)).
CLEANED_LAYOFFS_SQL = """
WITH dedup AS (
  SELECT UNNEST(MIN({'company': company, 'location': location, 'industry': industry,
                     'total_laid_off': total_laid_off, 'percentage_laid_off': percentage_laid_off,
                     'date': date, 'stage': stage, 'country': country,
                     'funds_raised_millions': funds_raised_millions}))
  FROM layoffs
  GROUP BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)),
           total_laid_off, lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)),
           lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions
), std AS (
  SELECT trim(company, ' ') AS company, location,
         NULLIF(CASE WHEN lower(industry) LIKE 'crypto%' THEN 'Crypto' ELSE industry END, '') AS industry,
         total_laid_off, percentage_laid_off,
         CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, stage,
         CASE WHEN lower(country) LIKE 'united states%' THEN rtrim(country, '.') ELSE country END AS country,
         funds_raised_millions
  FROM dedup
), filled AS (
  SELECT company, location,
         COALESCE(industry, MIN(industry) OVER (PARTITION BY lower(strip_accents(company)))) AS industry,
         total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
  FROM std
)
SELECT * FROM filled WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
"""
_L = f"({CLEANED_LAYOFFS_SQL})"

LAYOFFS_CLEAN_SQL = CLEANED_LAYOFFS_SQL

LAYOFFS_RANGES_SQL = f"""
SELECT MIN(total_laid_off) AS min_total, MAX(total_laid_off) AS max_total,
       MIN(TRY_CAST(percentage_laid_off AS DOUBLE)) AS min_pct, MAX(TRY_CAST(percentage_laid_off AS DOUBLE)) AS max_pct,
       MIN(date) AS min_date, MAX(date) AS max_date
FROM {_L}
"""

LAYOFFS_SHUTDOWNS_SQL = f"SELECT * FROM {_L} WHERE TRY_CAST(percentage_laid_off AS DOUBLE) = 1"

LAYOFFS_BY_FUNDING_SQL = f"SELECT funds_raised_millions, company, percentage_laid_off FROM {_L}"


def _totals_sql(expr: str, name: str) -> str:
    return f"SELECT {expr} AS {name}, CAST(SUM(total_laid_off) AS BIGINT) AS tot_lay FROM {_L} GROUP BY 1"


LAYOFFS_TOTALS_BY_COMPANY_SQL = _totals_sql("company", "company")
LAYOFFS_TOTALS_BY_INDUSTRY_SQL = _totals_sql("industry", "industry")
LAYOFFS_TOTALS_BY_COUNTRY_SQL = _totals_sql("country", "country")
LAYOFFS_TOTALS_BY_STAGE_SQL = _totals_sql("stage", "stage")
LAYOFFS_TOTALS_BY_YEAR_SQL = _totals_sql("CAST(year(date) AS INTEGER)", "yr")
LAYOFFS_TOTALS_BY_MONTH_SQL = _totals_sql("strftime(date, '%m')", "mon")

LAYOFFS_RUNNING_TOTAL_SQL = f"""
SELECT yr, tot_lay, CAST(SUM(tot_lay) OVER (ORDER BY yr ROWS UNBOUNDED PRECEDING) AS BIGINT) AS rt
FROM (SELECT strftime(date, '%Y-%m') AS yr, CAST(SUM(total_laid_off) AS BIGINT) AS tot_lay
      FROM {_L} WHERE date IS NOT NULL GROUP BY 1)
"""

LAYOFFS_TOP_COMPANIES_SQL = f"""
SELECT * FROM (
  SELECT comp, yrs, tot_lay,
         CAST(DENSE_RANK() OVER (PARTITION BY yrs ORDER BY tot_lay DESC NULLS LAST) AS INTEGER) AS ranking
  FROM (SELECT company AS comp, CAST(year(date) AS INTEGER) AS yrs, CAST(SUM(total_laid_off) AS BIGINT) AS tot_lay
        FROM {_L} WHERE date IS NOT NULL GROUP BY 1, 2)
) WHERE ranking <= 5
"""

LAYOFFS_DUPLICATE_REPORT_SQL = """
SELECT company, location, industry, total_laid_off, percentage_laid_off, date, stage, country,
       funds_raised_millions, COUNT(*) - 1 AS extra_copies
FROM layoffs GROUP BY ALL HAVING COUNT(*) > 1
"""

LAYOFFS_UPDATE_FROM_JOIN_SQL = """
WITH r AS (SELECT * REPLACE (CASE WHEN industry ILIKE 'crypto%' THEN 'Crypto' WHEN industry <> '' THEN industry END AS industry),
                  lower(strip_accents(trim(company, ' '))) AS k FROM layoffs),
     d AS (SELECT k, MIN(industry) AS donor FROM r WHERE industry IS NOT NULL GROUP BY k)
SELECT company, location, donor AS industry, total_laid_off, percentage_laid_off, date, stage, country, funds_raised_millions
FROM r JOIN d USING (k) WHERE industry IS NULL
"""
