"""Quick-commerce catalogue: validation, cleaning and the catalogue reports.

The cleaned catalogue drops zero-price SKUs and converts prices from hundredths.
Reports over it are lazy plans on the raw table, so their filters and column
selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import round_to_decimal
from strata.operators.cleaning import delete_where
from strata.operators.tables import constraint_violations
from strata.session import run_dir
from strata.sources.tables import read_table

# Declared limits of the catalogue table: key, required columns and text lengths.
KEY = "sku_id"
REQUIRED = ["name"]
MAX_LENGTHS = {"category": 120, "name": 150}


def clean(inventory: DataFrame) -> DataFrame:
    """Drop SKUs with a zero list price (NULL prices stay) and convert prices from hundredths."""
    kept = delete_where(inventory, F.col("mrp") == 0)
    return kept.withColumns(
        {
            "mrp": round_to_decimal(F.col("mrp") / 100, 2, 8),
            "discountSellingPrice": round_to_decimal(F.col("discountSellingPrice") / 100, 2, 8),
        }
    )


def violations(inventory: DataFrame) -> DataFrame:
    """Rows breaking the declared key, not-null and length rules, one row per (row, rule)."""
    return constraint_violations(inventory, KEY, REQUIRED, MAX_LENGTHS)


def write_clean(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Validate, clean and write the catalogue; the violation report is written beside it."""
    raw = read_table(spark, root, "inventory")
    violations(raw).write.mode("overwrite").parquet(f"{target}/violations")
    clean(raw).write.mode("overwrite").parquet(f"{target}/catalogue")
    return spark.read.parquet(f"{target}/catalogue")


def overview(inventory: DataFrame) -> DataFrame:
    return inventory.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("category").alias("categories"),
        F.count_if(~F.col("outOfStock")).alias("in_stock"),
        F.count_if(F.col("outOfStock")).alias("out_of_stock"),
        F.count_if(F.col("outOfStock").isNull()).alias("stock_unknown"),
    )


def repeated_names(inventory: DataFrame) -> DataFrame:
    return (
        inventory.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("sku_count"))
        .filter(F.col("sku_count") > 1)
    )


def top_discounts(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct (name, mrp, discount) triples with the highest discount, NULL discounts first."""
    triples = cleaned.select("name", "mrp", "discountPercent").distinct()
    return triples.orderBy(
        F.col("discountPercent").desc_nulls_first(), F.col("name").asc_nulls_first(), F.col("mrp").asc_nulls_first()
    ).limit(k)


def costly_out_of_stock(cleaned: DataFrame, min_price: float = 300) -> DataFrame:
    return (
        cleaned.filter(F.col("outOfStock") & (F.col("mrp") > min_price)).select("name", "mrp").distinct()
    )


def revenue_by_category(cleaned: DataFrame) -> DataFrame:
    revenue = F.col("discountSellingPrice") * F.col("availableQuantity")
    return cleaned.groupBy("category").agg(F.sum(revenue).cast("decimal(38,2)").alias("total_revenue"))


def low_discount_premium(cleaned: DataFrame, min_price: float = 500, max_discount: float = 10) -> DataFrame:
    return (
        cleaned.filter((F.col("mrp") > min_price) & (F.col("discountPercent") < max_discount))
        .select("name", "mrp", "discountPercent")
        .distinct()
    )


def category_discount(cleaned: DataFrame, k: int = 5) -> DataFrame:
    grouped = cleaned.groupBy("category").agg(round_to_decimal(F.avg("discountPercent"), 2, 7).alias("avg_disc"))
    return grouped.orderBy(F.col("avg_disc").desc_nulls_first(), F.col("category").asc_nulls_first()).limit(k)


def unit_price(cleaned: DataFrame, min_weight: int = 100) -> DataFrame:
    triples = (
        cleaned.filter(F.col("weightInGms") >= min_weight)
        .select("name", "weightInGms", "discountSellingPrice")
        .distinct()
    )
    return triples.withColumn(
        "price_per_gram", round_to_decimal(F.col("discountSellingPrice") / F.col("weightInGms"), 2, 10)
    )


def weight_bands(cleaned: DataFrame) -> DataFrame:
    band = (
        F.when(F.col("weightInGms") < 1000, "Low").when(F.col("weightInGms") < 5000, "Medium").otherwise("Bulk")
    )
    return cleaned.select("name", "weightInGms").distinct().withColumn("weight_category", band)


def weight_by_category(cleaned: DataFrame) -> DataFrame:
    weight = F.col("weightInGms").cast("long") * F.col("availableQuantity").cast("long")
    return cleaned.groupBy("category").agg(F.sum(weight).alias("total_weight"))


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inventory")


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean(_raw(spark, root))


def inventory_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validated, cleaned catalogue written (with its violation report) to a fresh folder."""
    return write_clean(spark, root, run_dir(spark, "inventory_clean"))


def inventory_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows, distinct categories, SKUs in stock, out of stock and of unknown stock."""
    return overview(_raw(spark, root))


def inventory_repeated_names(spark: SparkSession, root: str) -> DataFrame:
    """Names held by two or more SKUs, with their SKU counts."""
    return repeated_names(_raw(spark, root))


def inventory_top_discounts(spark: SparkSession, root: str) -> DataFrame:
    """The ten distinct (name, price, discount) triples with the highest discount."""
    return top_discounts(_cleaned(spark, root))


def inventory_costly_out_of_stock(spark: SparkSession, root: str) -> DataFrame:
    """Distinct out-of-stock products listed above 300."""
    return costly_out_of_stock(_cleaned(spark, root))


def inventory_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact sum of selling price times available quantity per category."""
    return revenue_by_category(_cleaned(spark, root))


def inventory_low_discount_premium(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products above 500 with a discount under 10 percent."""
    return low_discount_premium(_cleaned(spark, root))


def inventory_category_discount(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the highest mean discount (two decimals)."""
    return category_discount(_cleaned(spark, root))


def inventory_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Price per gram of distinct products weighing at least 100 g."""
    return unit_price(_cleaned(spark, root))


def inventory_weight_bands(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (name, weight) with a Low / Medium / Bulk weight band."""
    return weight_bands(_cleaned(spark, root))


def inventory_weight_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sum of weight times available quantity per category, as 64-bit integers."""
    return weight_by_category(_cleaned(spark, root))


def inventory_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows breaking the key, not-null or length rules, one row per rule."""
    return violations(_raw(spark, root))


# Reference SQL (DuckDB dialect) over the raw ``inventory`` table, used by the tests.
CLEANED_CATALOGUE_SQL = """
SELECT sku_id, category, name,
       CAST(ROUND(mrp / 100, 2) AS DECIMAL(8,2)) AS mrp, discountPercent, availableQuantity,
       CAST(ROUND(discountSellingPrice / 100, 2) AS DECIMAL(8,2)) AS discountSellingPrice,
       weightInGms, outOfStock, quantity
FROM inventory WHERE mrp IS NULL OR mrp <> 0
"""

INVENTORY_CLEAN_SQL = CLEANED_CATALOGUE_SQL

INVENTORY_OVERVIEW_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT category) AS categories,
       COUNT(*) FILTER (WHERE NOT outOfStock) AS in_stock,
       COUNT(*) FILTER (WHERE outOfStock) AS out_of_stock,
       COUNT(*) FILTER (WHERE outOfStock IS NULL) AS stock_unknown
FROM inventory
"""

INVENTORY_REPEATED_NAMES_SQL = """
SELECT name, COUNT(*) AS sku_count FROM inventory WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(*) > 1
"""

INVENTORY_TOP_DISCOUNTS_SQL = f"""
SELECT DISTINCT name, mrp, discountPercent FROM ({CLEANED_CATALOGUE_SQL})
ORDER BY discountPercent DESC NULLS FIRST, name ASC NULLS FIRST, mrp ASC NULLS FIRST LIMIT 10
"""

INVENTORY_COSTLY_OUT_OF_STOCK_SQL = f"""
SELECT DISTINCT name, mrp FROM ({CLEANED_CATALOGUE_SQL}) WHERE outOfStock AND mrp > 300
"""

INVENTORY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, CAST(SUM(discountSellingPrice * availableQuantity) AS DECIMAL(38,2)) AS total_revenue
FROM ({CLEANED_CATALOGUE_SQL}) GROUP BY category
"""

INVENTORY_LOW_DISCOUNT_PREMIUM_SQL = f"""
SELECT DISTINCT name, mrp, discountPercent FROM ({CLEANED_CATALOGUE_SQL})
WHERE mrp > 500 AND discountPercent < 10
"""

INVENTORY_CATEGORY_DISCOUNT_SQL = f"""
SELECT category, CAST(ROUND(AVG(discountPercent), 2) AS DECIMAL(7,2)) AS avg_disc
FROM ({CLEANED_CATALOGUE_SQL}) GROUP BY category
ORDER BY avg_disc DESC NULLS FIRST, category ASC NULLS FIRST LIMIT 5
"""

INVENTORY_UNIT_PRICE_SQL = f"""
SELECT name, weightInGms, discountSellingPrice,
       -- exact half-up division in integer hundredths (prices and weights are positive)
       CAST(CAST((CAST(discountSellingPrice * 100 AS BIGINT) * 2 + weightInGms) // (2 * weightInGms)
                 AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2)) AS price_per_gram
FROM (SELECT DISTINCT name, weightInGms, discountSellingPrice FROM ({CLEANED_CATALOGUE_SQL})
      WHERE weightInGms >= 100)
"""

INVENTORY_WEIGHT_BANDS_SQL = f"""
SELECT name, weightInGms,
       CASE WHEN weightInGms < 1000 THEN 'Low' WHEN weightInGms < 5000 THEN 'Medium' ELSE 'Bulk' END
         AS weight_category
FROM (SELECT DISTINCT name, weightInGms FROM ({CLEANED_CATALOGUE_SQL}))
"""

INVENTORY_WEIGHT_BY_CATEGORY_SQL = f"""
SELECT category, CAST(SUM(CAST(weightInGms AS BIGINT) * availableQuantity) AS BIGINT) AS total_weight
FROM ({CLEANED_CATALOGUE_SQL}) GROUP BY category
"""

INVENTORY_CONSTRAINT_VIOLATIONS_SQL = """
WITH keyed AS (
  SELECT *, COUNT(*) OVER (PARTITION BY sku_id) AS n FROM inventory
)
SELECT sku_id, 'null_key' AS rule, CAST(NULL AS INTEGER) AS length FROM keyed WHERE sku_id IS NULL
UNION ALL
SELECT sku_id, 'duplicate_key', CAST(NULL AS INTEGER) FROM keyed WHERE sku_id IS NOT NULL AND n > 1
UNION ALL
SELECT sku_id, 'null_name', CAST(NULL AS INTEGER) FROM keyed WHERE name IS NULL
UNION ALL
SELECT sku_id, 'category_too_long', CAST(length(category) AS INTEGER) FROM keyed WHERE length(category) > 120
UNION ALL
SELECT sku_id, 'name_too_long', CAST(length(name) AS INTEGER) FROM keyed WHERE length(name) > 150
"""
