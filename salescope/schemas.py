"""Declared schemas and column groups of the sales data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 business columns of a landed extract line, in stored order.
RAW_BUSINESS_COLUMNS = [
    "distributor", "customer_name", "city", "country", "latitude", "longitude",
    "channel", "sub_channel", "product_name", "product_class", "quantity", "price",
    "sales", "month", "year", "name_of_sales_rep", "manager", "sales_team",
]
# Landing metadata added by the ingestion zone.
LANDING_COLUMNS = ["received_at", "source_file"]

RAW_SCHEMA = T.StructType([
    T.StructField("distributor", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sub_channel", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_class", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("name_of_sales_rep", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("sales_team", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

RAW_BUSINESS_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name in RAW_BUSINESS_COLUMNS])

PRICE_TYPE = T.DecimalType(10, 2)
SALES_TYPE = T.DecimalType(12, 2)
POSITION_TYPE = T.DecimalType(9, 6)

CLEAN_SCHEMA = T.StructType([
    T.StructField("distributor", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sub_channel", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_class", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("sales", SALES_TYPE),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("sales_rep", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("sales_team", T.StringType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("date", T.DateType()),
])
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

# Star schema as the warehouse declares it (ids widened to 64 bits).
STAR_SCHEMAS = {
    "dim_distributor": T.StructType([
        T.StructField("distributor_id", T.LongType()),
        T.StructField("distributor_name", T.StringType()),
    ]),
    "dim_customer": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", POSITION_TYPE),
        T.StructField("longitude", POSITION_TYPE),
        T.StructField("channel", T.StringType()),
        T.StructField("sub_channel", T.StringType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_class", T.StringType()),
    ]),
    "dim_sales_rep": T.StructType([
        T.StructField("rep_id", T.LongType()),
        T.StructField("sales_rep", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("sales_team", T.StringType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("date_id", T.LongType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]),
    "fact_sales": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("distributor_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("rep_id", T.LongType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("sales", SALES_TYPE),
    ]),
}
DIMENSIONS = ["dim_distributor", "dim_customer", "dim_product", "dim_sales_rep", "dim_date"]
STAR_TABLES = DIMENSIONS + ["fact_sales"]

# Foreign key of the fact -> (dimension, its id column).
FACT_KEYS = {
    "distributor_id": "dim_distributor",
    "customer_id": "dim_customer",
    "product_id": "dim_product",
    "rep_id": "dim_sales_rep",
    "date_id": "dim_date",
}

FORECAST_LOG_SCHEMA = T.StructType([
    T.StructField("sales_rep", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("actual_next_month_sales", T.DoubleType()),
    T.StructField("predicted_rf", T.DoubleType()),
    T.StructField("predicted_lr", T.DoubleType()),
    T.StructField("predicted_naive", T.DoubleType()),
    T.StructField("abs_error_rf", T.DoubleType()),
])
