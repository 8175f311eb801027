"""Declared schemas of the raw tables and a reader that enforces them.

Each raw table arrives as Parquet under one folder (``<root>/<name>.parquet``).
Reading with a declared schema, rather than inferring one, keeps a job's plan
stable when a file is missing a column or a writer changes a type: the scan
fails loudly or fills NULLs instead of silently retyping columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, as Spark DDL, of the source tables the jobs read.
SCHEMAS: dict[str, str] = {
    "inventory": (
        "sku_id bigint, category string, name string, mrp decimal(8,2), "
        "discountPercent decimal(5,2), availableQuantity int, "
        "discountSellingPrice decimal(8,2), weightInGms int, outOfStock boolean, quantity int"
    ),
    "outlet": (
        "Item_fat_content string, Item_identifier string, Item_type string, "
        "Outlet_establishment_yr int, Outlet_identifier string, Outlet_location_type string, "
        "Outlet_size string, Outlet_type string, Item_visibility double, Item_weight double, "
        "Total_sales double, Rating double"
    ),
    "retail_txn": (
        "transactions_id bigint, sale_date date, sale_time string, customer_id bigint, "
        "gender string, age int, category string, quantiy int, price_per_unit double, "
        "cogs double, total_sale double, loaded_at timestamp_ntz"
    ),
    "layoffs": (
        "company string, location string, industry string, total_laid_off int, "
        "percentage_laid_off string, date string, stage string, country string, "
        "funds_raised_millions int"
    ),
    "listings": (
        "listing_id bigint, area_type string, availability string, location string, "
        "size string, society string, total_sqft string, bath double, balcony double, price double"
    ),
    "load_readings": "zone_id bigint, Datetime timestamp_ntz, load_mw double",
    "subscribers": (
        "CustomerID string, Count int, Country string, State string, City string, "
        "Zip_Code int, Lat_Long string, Latitude double, Longitude double, Gender string, "
        "Senior_Citizen string, Partner string, Dependents string, Tenure_Months int, "
        "Phone_Service string, Multiple_Lines string, Internet_Service string, "
        "Online_Security string, Online_Backup string, Device_Protection string, "
        "Tech_Support string, Streaming_TV string, Streaming_Movies string, Contract string, "
        "Paperless_Billing string, Payment_Method string, Monthly_Charges double, "
        "Total_Charges string, Churn_Label string, Churn_Value int, Churn_Score int, "
        "CLTV int, Churn_Reason string"
    ),
    "campaign_calls": (
        "contact_id bigint, age int, job string, marital string, education string, "
        "default string, housing string, loan string, contact string, month string, "
        "day_of_week string, duration int, campaign int, pdays int, previous int, "
        "poutcome string, emp_var_rate double, cons_price_idx double, cons_conf_idx double, "
        "euribor3m double, nr_employed double, y string"
    ),
    "messages": (
        "msg_id bigint, channel string, sent_at timestamp_ntz, text string, "
        "emotion string, category string"
    ),
    "photos": (
        "photo_id bigint, "
        "image struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>, "
        "boxes array<struct<kind: string, x: int, y: int, w: int, h: int>>"
    ),
    "banknotes": (
        "note_id bigint, variance double, skewness double, curtosis double, entropy double, "
        "class int, submitted_at timestamp_ntz"
    ),
    "passengers": (
        "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
        "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
    ),
    "heart_patients": (
        "patient_id bigint, Age int, Sex string, ChestPainType string, RestingBP int, Cholesterol int, "
        "FastingBS int, RestingECG string, MaxHR int, ExerciseAngina string, Oldpeak double, "
        "ST_Slope string, HeartDisease int"
    ),
    "credit_accounts": (
        "ID bigint, LIMIT_BAL int, SEX int, EDUCATION int, MARRIAGE int, AGE int, PAY_0 int, PAY_2 int, "
        "PAY_3 int, PAY_4 int, PAY_5 int, PAY_6 int, BILL_AMT1 int, BILL_AMT2 int, BILL_AMT3 int, "
        "BILL_AMT4 int, BILL_AMT5 int, BILL_AMT6 int, PAY_AMT1 int, PAY_AMT2 int, PAY_AMT3 int, "
        "PAY_AMT4 int, PAY_AMT5 int, PAY_AMT6 int, default_payment_next_month int"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (or as stored, for undeclared tables)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
