"""Grocery outlet sales: canonical fat content and the sales reports built on it.

Every report is one aggregation over the outlet table with at most one shuffle
(partial aggregation on the map side, a small final aggregation after it).
Shares of the total use a scalar subquery over the grouped rows, never a
key-less window over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import round_to_decimal
from strata.operators.aggregates import pivot_sum, sales_summary, share_of_total
from strata.operators.cleaning import canonicalize
from strata.session import run_dir
from strata.sources.tables import read_table

# The five source spellings of fat content and the two canonical values they merge into.
FAT_SPELLINGS = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}


def clean(outlet: DataFrame) -> DataFrame:
    """Merge the fat-content spellings; every other column passes unchanged."""
    return outlet.withColumn("Item_fat_content", canonicalize("Item_fat_content", FAT_SPELLINGS))


def write_clean(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Read the raw outlet table, clean it and write it to ``target``; return the stored table."""
    clean(read_table(spark, root, "outlet")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def outlet_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned outlet table, written to a fresh folder under the shared work folder."""
    return write_clean(spark, root, run_dir(spark, "outlet_clean"))


def kpis(outlet: DataFrame) -> DataFrame:
    """Total sales in millions, mean sale, row count, item types and mean rating."""
    return outlet.agg(
        round_to_decimal(F.sum("Total_sales") / 1_000_000, 2, 18).alias("total_sales_million"),
        round_to_decimal(F.avg("Total_sales"), 2, 18).alias("avg_sales"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("Item_type").alias("item_types"),
        round_to_decimal(F.avg("Rating"), 2, 10).alias("avg_rating"),
    )


def by_fat_content(outlet: DataFrame) -> DataFrame:
    return sales_summary(clean(outlet), ["Item_fat_content"], "Total_sales", "Rating")


def by_item_type(outlet: DataFrame) -> DataFrame:
    return sales_summary(outlet, ["Item_type"], "Total_sales", "Rating")


def location_fat(outlet: DataFrame) -> DataFrame:
    return sales_summary(clean(outlet), ["Outlet_location_type", "Item_fat_content"], "Total_sales", "Rating")


def fat_pivot(outlet: DataFrame) -> DataFrame:
    """Sales per location tier, one column per canonical fat content (0 when absent)."""
    cleaned = clean(outlet)
    return pivot_sum(
        cleaned,
        ["Outlet_location_type"],
        F.col("Item_fat_content"),
        ["Low Fat", "Regular"],
        F.col("Total_sales"),
        names=["Low_Fat", "Regular"],
    )


def by_year(outlet: DataFrame) -> DataFrame:
    return outlet.groupBy("Outlet_establishment_yr").agg(F.sum("Total_sales").alias("total_sales"))


def share_by(outlet: DataFrame, key: str) -> DataFrame:
    """Sales and whole-number share of all sales per value of ``key``."""
    grouped = outlet.groupBy(key).agg(F.sum("Total_sales").alias("_sales"))
    return grouped.select(
        key,
        round_to_decimal("_sales", 2, 18).alias("total_sales"),
        round_to_decimal(share_of_total(grouped, "_sales"), 0, 10).alias("percentage_sales"),
    )


def scorecard(outlet: DataFrame) -> DataFrame:
    """Per outlet type: sales sum, share of all sales, mean sale, row count and mean rating."""
    grouped = outlet.groupBy("Outlet_type").agg(
        F.sum("Total_sales").alias("_sales"),
        F.avg("Total_sales").alias("_mean"),
        F.count(F.lit(1)).alias("count"),
        F.avg("Rating").alias("_rating"),
    )
    return grouped.select(
        "Outlet_type",
        round_to_decimal("_sales", 2, 18).alias("sum_of_sales"),
        round_to_decimal(share_of_total(grouped, "_sales"), 0, 10).alias("percentage_sales"),
        round_to_decimal("_mean", 2, 18).alias("avg_tot_sales"),
        "count",
        round_to_decimal("_rating", 2, 10).alias("avg_rating"),
    )


def _outlet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outlet")


def outlet_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row: total sales in millions, mean sale, rows, distinct item types, mean rating."""
    return kpis(_outlet(spark, root))


def outlet_by_fat_content(spark: SparkSession, root: str) -> DataFrame:
    """Sales sum, mean, row count and mean rating per canonical fat content."""
    return by_fat_content(_outlet(spark, root))


def outlet_by_item_type(spark: SparkSession, root: str) -> DataFrame:
    """Sales sum, mean, row count and mean rating per item type."""
    return by_item_type(_outlet(spark, root))


def outlet_location_fat(spark: SparkSession, root: str) -> DataFrame:
    """Sales sum, mean, row count and mean rating per location tier and fat content."""
    return location_fat(_outlet(spark, root))


def outlet_fat_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Sales per location tier with one column for Low Fat and one for Regular."""
    return fat_pivot(_outlet(spark, root))


def outlet_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per outlet establishment year."""
    return by_year(_outlet(spark, root))


def outlet_share_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Sales and whole-number share of all sales per outlet size."""
    return share_by(_outlet(spark, root), "Outlet_size")


def outlet_share_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Sales and whole-number share of all sales per location tier."""
    return share_by(_outlet(spark, root), "Outlet_location_type")


def outlet_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per outlet type: sales sum, share of total, mean sale, row count, mean rating."""
    return scorecard(_outlet(spark, root))


# Reference SQL (DuckDB dialect) over the raw ``outlet`` table, used by the tests.
CANONICAL_FAT_SQL = (
    "CASE WHEN Item_fat_content IN ('LF', 'low fat') THEN 'Low Fat' "
    "WHEN Item_fat_content = 'reg' THEN 'Regular' ELSE Item_fat_content END"
)

OUTLET_CLEAN_SQL = f"""
SELECT {CANONICAL_FAT_SQL} AS Item_fat_content, Item_identifier, Item_type,
       Outlet_establishment_yr, Outlet_identifier, Outlet_location_type, Outlet_size,
       Outlet_type, Item_visibility, Item_weight, Total_sales, Rating
FROM outlet
"""

OUTLET_KPIS_SQL = """
SELECT CAST(ROUND(SUM(Total_sales) / 1000000, 2) AS DECIMAL(18,2)) AS total_sales_million,
       CAST(ROUND(AVG(Total_sales), 2) AS DECIMAL(18,2)) AS avg_sales,
       COUNT(*) AS items,
       COUNT(DISTINCT Item_type) AS item_types,
       CAST(ROUND(AVG(Rating), 2) AS DECIMAL(10,2)) AS avg_rating
FROM outlet
"""

_SUMMARY_SQL = """
       CAST(ROUND(SUM(Total_sales), 2) AS DECIMAL(18,2)) AS sum_tot_sales,
       CAST(ROUND(AVG(Total_sales), 2) AS DECIMAL(18,2)) AS avg_tot_sales,
       COUNT(*) AS count,
       CAST(ROUND(AVG(Rating), 2) AS DECIMAL(10,2)) AS avg_rating
"""

OUTLET_BY_FAT_CONTENT_SQL = f"""
SELECT {CANONICAL_FAT_SQL} AS Item_fat_content, {_SUMMARY_SQL}
FROM outlet GROUP BY 1
"""

OUTLET_BY_ITEM_TYPE_SQL = f"""
SELECT Item_type, {_SUMMARY_SQL}
FROM outlet GROUP BY Item_type
"""

OUTLET_LOCATION_FAT_SQL = f"""
SELECT Outlet_location_type, {CANONICAL_FAT_SQL} AS Item_fat_content, {_SUMMARY_SQL}
FROM outlet GROUP BY 1, 2
"""

OUTLET_FAT_PIVOT_SQL = f"""
SELECT Outlet_location_type,
       COALESCE(SUM(CASE WHEN {CANONICAL_FAT_SQL} = 'Low Fat' THEN Total_sales END), 0) AS Low_Fat,
       COALESCE(SUM(CASE WHEN {CANONICAL_FAT_SQL} = 'Regular' THEN Total_sales END), 0) AS Regular
FROM outlet GROUP BY Outlet_location_type
"""

OUTLET_BY_YEAR_SQL = """
SELECT Outlet_establishment_yr, SUM(Total_sales) AS total_sales
FROM outlet GROUP BY Outlet_establishment_yr
"""


def _share_sql(key: str) -> str:
    return f"""
SELECT {key},
       CAST(ROUND(SUM(Total_sales), 2) AS DECIMAL(18,2)) AS total_sales,
       CAST(ROUND(SUM(Total_sales) * 100 / SUM(SUM(Total_sales)) OVER (), 0) AS DECIMAL(10,0)) AS percentage_sales
FROM outlet GROUP BY {key}
"""


OUTLET_SHARE_BY_SIZE_SQL = _share_sql("Outlet_size")
OUTLET_SHARE_BY_LOCATION_SQL = _share_sql("Outlet_location_type")

OUTLET_SCORECARD_SQL = """
SELECT Outlet_type,
       CAST(ROUND(SUM(Total_sales), 2) AS DECIMAL(18,2)) AS sum_of_sales,
       CAST(ROUND(SUM(Total_sales) * 100 / SUM(SUM(Total_sales)) OVER (), 0) AS DECIMAL(10,0)) AS percentage_sales,
       CAST(ROUND(AVG(Total_sales), 2) AS DECIMAL(18,2)) AS avg_tot_sales,
       COUNT(*) AS count,
       CAST(ROUND(AVG(Rating), 2) AS DECIMAL(10,2)) AS avg_rating
FROM outlet GROUP BY Outlet_type
"""
