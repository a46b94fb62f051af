"""Streaming jobs run over a table folder's landed extract.

Each run streams the folder's `rx_sales_raw` files through a fresh output and
checkpoint folder until all available data is processed, then returns the
resulting table. In production the same `start_*` functions run continuously
against the landing zone.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from salescope.plans.cleaning import CLEAN_SALES_CTE, raw_lines_sql
from salescope.plans.star import BUILD_STAR_SCHEMA_SQL
from salescope.session import fresh_path
from salescope.sources.tables import table_path
from salescope.streaming import ingest
from salescope.streaming.merge import StarMerger, start_star_merge


def _source(tables_dir: str) -> str:
    return table_path(tables_dir, "rx_sales_raw")


def stream_clean_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the extract through cleaning into clean and quarantine tables; return the clean table."""
    out = fresh_path(spark, "streams", "clean_ingest")
    ingest.start_clean_ingest(spark, _source(tables_dir), out).awaitTermination()
    return ingest.read_clean_ingest(spark, out)


def stream_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream clean monthly totals, revised by late lines; return the final totals."""
    out = fresh_path(spark, "streams", "monthly_sales")
    ingest.start_monthly_sales(spark, _source(tables_dir), out).awaitTermination()
    return ingest.read_monthly_sales(spark, out)


def stream_dedup_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream each distinct landed line once with its first arrival and copies."""
    out = fresh_path(spark, "streams", "dedup_landing")
    ingest.start_dedup_landing(spark, _source(tables_dir), out).awaitTermination()
    return ingest.read_dedup_landing(spark, out)


def incremental_star_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the extract into a star batch by batch; return each table's row count."""
    out = fresh_path(spark, "streams", "star_merge")
    start_star_merge(spark, _source(tables_dir), posixpath.join(out, "star"),
                     posixpath.join(out, "_checkpoint")).awaitTermination()
    return StarMerger(spark, posixpath.join(out, "star")).row_counts()


# Final results stated in plain SQL over the stored raw table.

STREAM_CLEAN_INGEST_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM clean_sales"

STREAM_MONTHLY_SALES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT CAST(year AS INTEGER) AS year, CAST(month_num AS INTEGER) AS month_num,
       CAST(COUNT(*) AS BIGINT) AS num_transactions, CAST(SUM(sales) AS DOUBLE) AS total_sales
FROM clean_sales GROUP BY year, month_num
"""

_LINE_COLS = ("distributor, customer_name, city, country, latitude, longitude, channel, sub_channel, "
              "product_name, product_class, quantity, price, sales, month, year, name_of_sales_rep, "
              "manager, sales_team")

STREAM_DEDUP_LANDING_SQL = f"""
WITH lines AS ({raw_lines_sql(("received_at",))})
SELECT {_LINE_COLS}, MIN(received_at) AS first_received_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM lines GROUP BY ALL
"""

INCREMENTAL_STAR_MERGE_SQL = BUILD_STAR_SCHEMA_SQL
