"""Point-of-sale transactions: cleaning with a quarantine, sales reports, customer
analytics and profiling.

The walk-in customer holds about a tenth of all rows, so customer-level work
avoids windows partitioned by customer over raw rows: running totals and ranks
use the range-partitioned operators in :mod:`strata.operators.positions`, and
per-customer summaries aggregate on the map side before they shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numbers import round_to_decimal
from strata.operators.cleaning import split_by_required
from strata.operators.positions import aligned, running_sum, with_position, with_rank
from strata.operators import profiling
from strata.operators.results import with_summary
from strata.session import run_dir
from strata.sources.streams import read_stream
from strata.sources.tables import read_table
from strata.streaming.totals import read_totals, start_totals

# Columns that must be present for a transaction to count; age and unit price are not checked.
REQUIRED = [
    "transactions_id", "sale_date", "sale_time", "customer_id", "gender",
    "category", "quantiy", "cogs", "total_sale",
]
NUMERIC = ["age", "quantiy", "price_per_unit", "cogs", "total_sale"]
WALK_IN_CUSTOMER = 1000


def cleaned(raw: DataFrame) -> DataFrame:
    return split_by_required(raw, REQUIRED)[0]


def write_clean(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write cleaned rows and the quarantine of incomplete rows; return the stored clean table."""
    good, bad = split_by_required(read_table(spark, root, "retail_txn"), REQUIRED)
    bad.write.mode("overwrite").parquet(f"{target}/quarantine")
    good.write.mode("overwrite").parquet(f"{target}/transactions")
    return spark.read.parquet(f"{target}/transactions")


def overview(raw: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return raw.agg(
        F.count_if(complete).alias("total_sales"),
        F.count_distinct(F.when(complete, F.col("customer_id"))).alias("total_customers"),
        F.count_distinct(F.when(complete, F.col("category"))).alias("total_categories"),
        F.count_if(~complete).alias("dropped_rows"),
    )


def on_date(txn: DataFrame, day: str | dt.date = "2022-11-05") -> DataFrame:
    return txn.filter(F.col("sale_date") == F.lit(day).cast("date"))


def daily_sales(spark: SparkSession, arriving: DataFrame, target: str) -> DataFrame:
    """Count the complete rows that have arrived into the totals of their day and category; return all totals.

    Late rows count for the day of sale.  Progress is kept under ``target``, so a
    later call takes up new arrivals only.
    """
    complete = arriving.dropna(subset=REQUIRED)
    totals = [F.count(F.lit(1)).alias("orders"), F.sum("total_sale").alias("total_sale")]
    start_totals(complete, ["sale_date", "category"], totals, target).awaitTermination()
    return read_totals(spark, target, "sale_date date, category string, orders bigint, total_sale double")


def category_month(txn: DataFrame, category: str = "Clothing", month: str = "2022-11", min_qty: int = 4) -> DataFrame:
    """Rows of one category and calendar month with a minimum quantity.

    The month is a date range, so the filter reaches the Parquet scan as two
    comparisons instead of a per-row formatted string.
    """
    first = dt.date.fromisoformat(month + "-01")
    after = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return txn.filter(
        (F.col("category") == category)
        & (F.col("sale_date") >= F.lit(first))
        & (F.col("sale_date") < F.lit(after))
        & (F.col("quantiy") >= min_qty)
    )


def category_totals(txn: DataFrame) -> DataFrame:
    return txn.groupBy("category").agg(
        F.sum("total_sale").alias("total_sale"), F.count(F.lit(1)).alias("total_order")
    )


def mean_age(txn: DataFrame, category: str = "Beauty") -> DataFrame:
    return txn.filter(F.col("category") == category).agg(round_to_decimal(F.avg("age"), 2, 10).alias("avg_age"))


def large_sales(txn: DataFrame, threshold: float = 1000) -> DataFrame:
    return txn.filter(F.col("total_sale") > threshold)


def gender_counts(txn: DataFrame) -> DataFrame:
    return txn.groupBy("category", "gender").agg(F.count(F.lit(1)).alias("total_trans"))


def best_month(txn: DataFrame) -> DataFrame:
    """Per year, every month whose rounded mean sale equals the year's best (ties kept).

    The rank filter is planned as a window group limit, which keeps only each
    partition's top months before the shuffle.
    """
    monthly = txn.groupBy(
        F.year("sale_date").alias("yr"), F.month("sale_date").alias("mon")
    ).agg(round_to_decimal(F.avg("total_sale"), 2, 10).alias("avg_sale"))
    w = Window.partitionBy("yr").orderBy(F.col("avg_sale").desc_nulls_last())
    return monthly.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1).drop("_r")


def top_customers(txn: DataFrame, k: int = 5) -> DataFrame:
    totals = txn.groupBy("customer_id").agg(F.sum("total_sale").alias("tot_sale"))
    return totals.orderBy(F.col("tot_sale").desc_nulls_last(), F.col("customer_id")).limit(k)


def unique_customers(txn: DataFrame) -> DataFrame:
    return txn.groupBy("category").agg(F.count_distinct("customer_id").alias("customers"))


def shift_of(sale_time) -> F.Column:
    hour = F.substring_index(sale_time, ":", 1).try_cast("int")
    return (
        F.when(hour < 12, "Morning").when((hour >= 12) & (hour <= 17), "Afternoon").otherwise("Evening")
    )


def shifts(txn: DataFrame) -> DataFrame:
    return txn.groupBy(shift_of(F.col("sale_time")).alias("shift")).agg(F.count(F.lit(1)).alias("orders"))


def customer_history(txn: DataFrame, customer: int = WALK_IN_CUSTOMER) -> DataFrame:
    return txn.filter(F.col("customer_id") == customer)


def sale_instant(sale_date, sale_time) -> F.Column:
    """Sale date plus the ``H:m:s`` sale time as one timestamp without zone."""
    return F.try_to_timestamp(
        F.concat_ws(" ", sale_date.cast("string"), sale_time), F.lit("yyyy-MM-dd H:m:s")
    ).cast("timestamp_ntz")


def customer_running_spend(txn: DataFrame) -> DataFrame:
    """Running spend per customer in time order; rows at the same instant share a value."""
    rows = txn.select(
        "transactions_id", "customer_id", "sale_date", "sale_time", "total_sale",
        sale_instant(F.col("sale_date"), F.col("sale_time")).alias("_at"),
    )
    out = running_sum(rows, "total_sale", ["customer_id"], ["_at"])
    return out.select("transactions_id", "customer_id", "sale_date", "sale_time", "total_sale", "running_total")


def category_customer_rank(txn: DataFrame) -> DataFrame:
    spend = txn.groupBy("category", "customer_id").agg(F.sum("total_sale").alias("spend"))
    ranked = with_rank(spend, "spend", ["category"], descending=True)
    return ranked.select("category", "customer_id", "spend", "rnk", "dense_rnk")


def yearly_leaders(txn: DataFrame, first_year: int = 2022, second_year: int = 2023) -> DataFrame:
    """The customers of two years, each year's highest spender first, side by side by place.

    Spending is summed in hundredths, so that equal totals are equal and go by customer.
    """

    def spending(year: int) -> DataFrame:
        cents = F.round(F.col("total_sale") * 100).cast("bigint")
        of_year = txn.filter(F.year("sale_date") == year).groupBy("customer_id").agg(F.sum(cents).alias("cents"))
        return of_year.select(F.col("customer_id").alias(f"customer_{year}"), (F.col("cents") / 100).alias(f"spend_{year}"))

    def order(year: int) -> list:
        return [F.col(f"spend_{year}").desc(), F.col(f"customer_{year}")]

    return aligned(spending(first_year), spending(second_year), order(first_year), order(second_year), "place")


def returning_customers(txn: DataFrame, first_year: int = 2022, second_year: int = 2023) -> DataFrame:
    """Customers of two years: in both 'returning', only the second 'new', only the first 'lapsed'.

    One grouped pass with two presence flags replaces a full outer join of the two
    customer sets.
    """
    yr = F.year("sale_date")
    flags = (
        txn.filter(yr.isin(first_year, second_year))
        .groupBy("customer_id")
        .agg(F.max(yr == first_year).alias("_a"), F.max(yr == second_year).alias("_b"))
    )
    status = F.when(F.col("_a") & F.col("_b"), "returning").when(F.col("_b"), "new").otherwise("lapsed")
    return flags.select("customer_id", status.alias("status"))


def surrogate_key(raw: DataFrame) -> DataFrame:
    """Consecutive ids 1..n in arrival order (loaded_at, then transactions_id)."""
    keyed = with_position(raw.select("transactions_id", "loaded_at"), ["loaded_at", "transactions_id"], "row_key")
    return keyed.select("transactions_id", "row_key")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_txn")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(_raw(spark, root))


def retail_clean(spark: SparkSession, root: str) -> DataFrame:
    return write_clean(spark, root, run_dir(spark, "retail_clean"))


def retail_overview(spark: SparkSession, root: str) -> DataFrame:
    return overview(_raw(spark, root))


def retail_on_date(spark: SparkSession, root: str, day: str = "2022-11-05") -> DataFrame:
    return on_date(_clean(spark, root), day)


def retail_category_month(spark: SparkSession, root: str) -> DataFrame:
    return category_month(_clean(spark, root))


def retail_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return category_totals(_clean(spark, root))


def retail_mean_age(spark: SparkSession, root: str, category: str = "Beauty") -> DataFrame:
    return mean_age(_clean(spark, root), category)


def retail_large_sales(spark: SparkSession, root: str) -> DataFrame:
    return large_sales(_clean(spark, root))


def retail_gender_counts(spark: SparkSession, root: str) -> DataFrame:
    return gender_counts(_clean(spark, root))


def retail_best_month(spark: SparkSession, root: str) -> DataFrame:
    return best_month(_clean(spark, root))


def retail_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(_clean(spark, root))


def retail_day_report(spark: SparkSession, root: str, date: str = "2022-11-05") -> DataFrame:
    """Sales of one day, each beside the day's number of sales and their total, from one pass over the table."""
    rows, day = with_summary(on_date(_clean(spark, root), date), run_dir(spark, "retail_day_report"), sales=F.count(F.lit(1)), total=F.sum("total_sale"))
    return rows.withColumns({"day_sales": F.lit(day["sales"]).cast("long"), "day_total": F.lit(day["total"]).cast("double")})


def retail_stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return daily_sales(spark, read_stream(spark, root, "retail_txn"), run_dir(spark, "retail_stream_daily_sales"))


def retail_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    return unique_customers(_clean(spark, root))


def retail_shifts(spark: SparkSession, root: str) -> DataFrame:
    return shifts(_clean(spark, root))


def retail_customer_history(spark: SparkSession, root: str, customer: int = WALK_IN_CUSTOMER) -> DataFrame:
    return customer_history(_clean(spark, root), customer)


def retail_customer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    return customer_running_spend(_clean(spark, root))


def retail_category_customer_rank(spark: SparkSession, root: str) -> DataFrame:
    return category_customer_rank(_clean(spark, root))


def retail_yearly_leaders(spark: SparkSession, root: str) -> DataFrame:
    return yearly_leaders(_clean(spark, root))


def retail_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return returning_customers(_clean(spark, root))


def retail_profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_counts(_raw(spark, root))


def retail_profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    return profiling.numeric_summary(_raw(spark, root), NUMERIC)


def retail_category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.value_counts(_raw(spark, root), "category")


def retail_sale_zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profiling.zscores(_raw(spark, root), "transactions_id", "total_sale")


def retail_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    return surrogate_key(_raw(spark, root))


def retail_sale_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiling.histogram(_raw(spark, root), "total_sale", 10)


def retail_sale_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_stats(_raw(spark, root), "total_sale", ["category"])


# Reference SQL (DuckDB dialect) over the raw ``retail_txn`` table, used by the tests.
CLEANED_TRANSACTIONS_SQL = """
SELECT * FROM retail_txn
WHERE transactions_id IS NOT NULL AND sale_date IS NOT NULL AND sale_time IS NOT NULL
  AND customer_id IS NOT NULL AND gender IS NOT NULL AND category IS NOT NULL
  AND quantiy IS NOT NULL AND cogs IS NOT NULL AND total_sale IS NOT NULL
"""
_C = f"({CLEANED_TRANSACTIONS_SQL})"

RETAIL_CLEAN_SQL = CLEANED_TRANSACTIONS_SQL

RETAIL_OVERVIEW_SQL = f"""
SELECT (SELECT COUNT(*) FROM {_C}) AS total_sales,
       (SELECT COUNT(DISTINCT customer_id) FROM {_C}) AS total_customers,
       (SELECT COUNT(DISTINCT category) FROM {_C}) AS total_categories,
       (SELECT COUNT(*) FROM retail_txn) - (SELECT COUNT(*) FROM {_C}) AS dropped_rows
"""

RETAIL_ON_DATE_SQL = f"SELECT * FROM {_C} WHERE sale_date = DATE '2022-11-05'"

RETAIL_DAY_REPORT_SQL = f"""
SELECT *, COUNT(*) OVER () AS day_sales, SUM(total_sale) OVER () AS day_total FROM {_C} WHERE sale_date = DATE '2022-11-05'
"""

RETAIL_STREAM_DAILY_SALES_SQL = f"""
SELECT sale_date, category, COUNT(*) AS orders, SUM(total_sale) AS total_sale FROM {_C} GROUP BY sale_date, category
"""

RETAIL_CATEGORY_MONTH_SQL = f"""
SELECT * FROM {_C}
WHERE category = 'Clothing' AND strftime(sale_date, '%Y-%m') = '2022-11' AND quantiy >= 4
"""

RETAIL_CATEGORY_TOTALS_SQL = f"""
SELECT category, SUM(total_sale) AS total_sale, COUNT(*) AS total_order FROM {_C} GROUP BY category
"""

RETAIL_MEAN_AGE_SQL = f"""
SELECT CAST(ROUND(AVG(age), 2) AS DECIMAL(10,2)) AS avg_age FROM {_C} WHERE category = 'Beauty'
"""

RETAIL_LARGE_SALES_SQL = f"SELECT * FROM {_C} WHERE total_sale > 1000"

RETAIL_GENDER_COUNTS_SQL = f"""
SELECT category, gender, COUNT(*) AS total_trans FROM {_C} GROUP BY category, gender
"""

RETAIL_BEST_MONTH_SQL = f"""
SELECT yr, mon, avg_sale FROM (
  SELECT yr, mon, avg_sale, RANK() OVER (PARTITION BY yr ORDER BY avg_sale DESC) AS r
  FROM (SELECT CAST(year(sale_date) AS INTEGER) AS yr, CAST(month(sale_date) AS INTEGER) AS mon,
               CAST(ROUND(AVG(total_sale), 2) AS DECIMAL(10,2)) AS avg_sale
        FROM {_C} GROUP BY 1, 2)
) WHERE r = 1
"""

RETAIL_TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, SUM(total_sale) AS tot_sale FROM {_C} GROUP BY customer_id
ORDER BY tot_sale DESC, customer_id LIMIT 5
"""

RETAIL_UNIQUE_CUSTOMERS_SQL = f"""
SELECT category, COUNT(DISTINCT customer_id) AS customers FROM {_C} GROUP BY category
"""

RETAIL_SHIFTS_SQL = f"""
SELECT CASE WHEN h < 12 THEN 'Morning' WHEN h BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS shift,
       COUNT(*) AS orders
FROM (SELECT TRY_CAST(split_part(sale_time, ':', 1) AS INTEGER) AS h FROM {_C}) GROUP BY 1
"""

RETAIL_CUSTOMER_HISTORY_SQL = f"SELECT * FROM {_C} WHERE customer_id = 1000"

RETAIL_CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT transactions_id, customer_id, sale_date, sale_time, total_sale,
       SUM(total_sale) OVER (PARTITION BY customer_id ORDER BY sale_date + CAST(sale_time AS TIME)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM {_C}
"""

RETAIL_CATEGORY_CUSTOMER_RANK_SQL = f"""
SELECT category, customer_id, spend,
       CAST(RANK() OVER (PARTITION BY category ORDER BY spend DESC) AS INTEGER) AS rnk,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY spend DESC) AS INTEGER) AS dense_rnk
FROM (SELECT category, customer_id, SUM(total_sale) AS spend FROM {_C} GROUP BY 1, 2)
"""

RETAIL_YEARLY_LEADERS_SQL = f"""
WITH spending AS (
  SELECT year(sale_date) AS y, customer_id, SUM(CAST(ROUND(total_sale * 100) AS BIGINT)) / 100 AS spend
  FROM {_C} WHERE year(sale_date) IN (2022, 2023) GROUP BY ALL),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY y ORDER BY spend DESC, customer_id) AS place FROM spending),
a AS (SELECT * FROM placed WHERE y = 2022), b AS (SELECT * FROM placed WHERE y = 2023)
SELECT COALESCE(a.place, b.place) AS place, a.customer_id AS customer_2022, a.spend AS spend_2022,
       b.customer_id AS customer_2023, b.spend AS spend_2023
FROM a FULL OUTER JOIN b ON a.place = b.place
"""

RETAIL_RETURNING_CUSTOMERS_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id FROM {_C} WHERE year(sale_date) = 2022),
     b AS (SELECT DISTINCT customer_id FROM {_C} WHERE year(sale_date) = 2023)
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL THEN 'returning'
            WHEN b.customer_id IS NOT NULL THEN 'new' ELSE 'lapsed' END AS status
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
"""

RETAIL_PROFILE_NULLS_SQL = """
SELECT column_name, null_count FROM (
  SELECT COUNT(*) FILTER (WHERE transactions_id IS NULL) AS transactions_id,
         COUNT(*) FILTER (WHERE sale_date IS NULL) AS sale_date,
         COUNT(*) FILTER (WHERE sale_time IS NULL) AS sale_time,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         COUNT(*) FILTER (WHERE gender IS NULL) AS gender,
         COUNT(*) FILTER (WHERE age IS NULL) AS age,
         COUNT(*) FILTER (WHERE category IS NULL) AS category,
         COUNT(*) FILTER (WHERE quantiy IS NULL) AS quantiy,
         COUNT(*) FILTER (WHERE price_per_unit IS NULL) AS price_per_unit,
         COUNT(*) FILTER (WHERE cogs IS NULL) AS cogs,
         COUNT(*) FILTER (WHERE total_sale IS NULL) AS total_sale,
         COUNT(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
         COUNT(*) FILTER (WHERE transactions_id IS NULL OR sale_date IS NULL OR sale_time IS NULL
           OR customer_id IS NULL OR gender IS NULL OR age IS NULL OR category IS NULL OR quantiy IS NULL
           OR price_per_unit IS NULL OR cogs IS NULL OR total_sale IS NULL OR loaded_at IS NULL) AS "*"
  FROM retail_txn
) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
"""


def _numeric_profile_sql(col: str) -> str:
    return f"""
SELECT '{col}' AS column_name, COUNT({col}) AS count, AVG({col}) AS mean, STDDEV_SAMP({col}) AS std,
       CAST(MIN({col}) AS DOUBLE) AS min,
       quantile_cont({col}, 0.25) AS q25, quantile_cont({col}, 0.5) AS q50, quantile_cont({col}, 0.75) AS q75,
       CAST(MAX({col}) AS DOUBLE) AS max
FROM retail_txn"""


RETAIL_PROFILE_NUMERIC_SQL = "\nUNION ALL".join(_numeric_profile_sql(c) for c in NUMERIC)

RETAIL_CATEGORY_VALUE_COUNTS_SQL = """
SELECT category, COUNT(*) AS count, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM retail_txn WHERE category IS NOT NULL GROUP BY category
"""

RETAIL_SALE_ZSCORE_OUTLIERS_SQL = """
WITH s AS (SELECT AVG(total_sale) AS m, STDDEV_POP(total_sale) AS sd FROM retail_txn)
SELECT transactions_id, CASE WHEN sd <> 0 THEN (total_sale - m) / sd END AS z,
       COALESCE(ABS(CASE WHEN sd <> 0 THEN (total_sale - m) / sd END) > 3, FALSE) AS is_outlier
FROM retail_txn, s WHERE total_sale IS NOT NULL
"""

RETAIL_SURROGATE_KEY_SQL = """
SELECT transactions_id, ROW_NUMBER() OVER (ORDER BY loaded_at, transactions_id) AS row_key FROM retail_txn
"""

RETAIL_SALE_HISTOGRAM_SQL = """
WITH b AS (SELECT CASE WHEN MIN(total_sale) = MAX(total_sale) THEN MIN(total_sale) - 0.5 ELSE MIN(total_sale) END AS lo,
                  CASE WHEN MIN(total_sale) = MAX(total_sale) THEN MAX(total_sale) + 0.5 ELSE MAX(total_sale) END AS hi
           FROM retail_txn WHERE total_sale IS NOT NULL),
     w AS (SELECT lo, (hi - lo) / 10 AS width FROM b),
     c AS (SELECT CAST(LEAST(FLOOR((total_sale - lo) / width) + 1, 10) AS INTEGER) AS bin, COUNT(*) AS n
           FROM retail_txn, w WHERE total_sale IS NOT NULL GROUP BY 1),
     g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
SELECT g.bin, lo + (g.bin - 1) * width AS bin_lo, lo + g.bin * width AS bin_hi, COALESCE(c.n, 0) AS count
FROM g CROSS JOIN w LEFT JOIN c ON g.bin = c.bin
"""

RETAIL_SALE_BOX_STATS_SQL = """
WITH q AS (
  SELECT category, COUNT(*) AS n, quantile_cont(total_sale, 0.25) AS q1, quantile_cont(total_sale, 0.5) AS median,
         quantile_cont(total_sale, 0.75) AS q3
  FROM retail_txn WHERE total_sale IS NOT NULL GROUP BY category
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.category, f.n, f.q1, f.median, f.q3,
       MIN(t.total_sale) FILTER (WHERE t.total_sale >= f.lo) AS lower_whisker,
       MAX(t.total_sale) FILTER (WHERE t.total_sale <= f.hi) AS upper_whisker,
       COUNT(*) FILTER (WHERE t.total_sale < f.lo OR t.total_sale > f.hi) AS outliers
FROM f JOIN retail_txn t ON t.category IS NOT DISTINCT FROM f.category AND t.total_sale IS NOT NULL
GROUP BY f.category, f.n, f.q1, f.median, f.q3
"""


# Streaming and scheduled forms -------------------------------------------------------------

def stream_mirror(spark: SparkSession, root: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy (transactions_id, customer_id, sale_date) of every arriving transaction into ``target``."""
    from strata.sources.streams import read_stream
    from strata.streaming.mirror import start_mirror

    query = start_mirror(read_stream(spark, root, "retail_txn", max_files_per_trigger), target, checkpoint)
    query.awaitTermination()
    return spark.read.schema("transactions_id bigint, customer_id bigint, sale_date date").parquet(target)


def retail_stream_mirror(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "retail_stream_mirror")
    return stream_mirror(spark, root, f"{work}/mirror", f"{work}/checkpoint")


def incremental_clean(spark: SparkSession, source: DataFrame, target: str, period: str = "month",
                      max_batches: int | None = None) -> DataFrame:
    """Merge arrival batches (by ``loaded_at`` day or month) of cleaned rows into ``target`` by key."""
    from strata.streaming.incremental import merge_batches, read_merged

    fmt = {"day": "yyyy-MM-dd", "month": "yyyy-MM"}[period]
    merge_batches(
        spark, source, target,
        batch_of=F.date_format("loaded_at", fmt),
        clean=lambda rows: split_by_required(rows, REQUIRED),
        max_batches=max_batches,
    )
    return read_merged(spark, target, "transactions_id", source.columns)


def retail_incremental_clean(spark: SparkSession, root: str) -> DataFrame:
    return incremental_clean(spark, _raw(spark, root), run_dir(spark, "retail_incremental_clean"))


RETENTION_AGE = 60


def retention_purge(spark: SparkSession, table: str, min_age: int = RETENTION_AGE) -> bool:
    """Remove every transaction of buyers aged ``min_age`` or more from the current table version."""
    from strata.streaming.purge import purge

    return purge(spark, table, F.col("age") >= min_age)


def retail_retention_purge(spark: SparkSession, root: str) -> DataFrame:
    """Publish the transactions as a versioned table, run the purge twice, return the current version."""
    from strata.streaming.purge import publish, read_current

    table = run_dir(spark, "retail_retention_purge") + "/transactions"
    publish(spark, _raw(spark, root), table)
    retention_purge(spark, table)
    retention_purge(spark, table)
    return read_current(spark, table)


RETAIL_STREAM_MIRROR_SQL = "SELECT transactions_id, customer_id, sale_date FROM retail_txn"
RETAIL_INCREMENTAL_CLEAN_SQL = CLEANED_TRANSACTIONS_SQL
RETAIL_RETENTION_PURGE_SQL = "SELECT * FROM retail_txn WHERE NOT COALESCE(age >= 60, FALSE)"
