"""Read the sales tables from a folder holding one `<name>.parquet` per table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from salescope.schemas import FORECAST_LOG_SCHEMA, RAW_SCHEMA, STAR_SCHEMAS

# Stored name of each star table in a table folder.
STORED_STAR_NAMES = {
    "dim_distributor": "dim_distributor",
    "dim_customer": "dim_customer",
    "dim_product": "dim_product",
    "dim_sales_rep": "dim_sales_rep",
    "dim_date": "dim_date",
    "fact_sales": "fact_rx_sale",
}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet scan of one table; Catalyst prunes its columns and pushes filters into it."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The landed extract with its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(folder, "rx_sales_raw"))


def read_forecast_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FORECAST_LOG_SCHEMA).parquet(table_path(folder, "forecast_log"))


def read_star(spark: SparkSession, folder: str, tables=None) -> dict[str, DataFrame]:
    """The warehouse star tables, keyed by model name (`fact_sales`, `dim_*`)."""
    names = tables or list(STORED_STAR_NAMES)
    return {
        n: spark.read.schema(STAR_SCHEMAS[n]).parquet(table_path(folder, STORED_STAR_NAMES[n]))
        for n in names
    }
