"""Business-question jobs over the exported warehouse star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import business as ops
from salescope.sources.tables import read_forecast_log, read_star


def _star(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_star(spark, tables_dir, list(names))


def country_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer country: sales count, rounded total and rounded mean deal size."""
    s = _star(spark, tables_dir, "fact_sales", "dim_customer")
    return ops.country_overview(s["fact_sales"], s["dim_customer"])


def rep_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reps ranked by total sales overall and within their team; ties share a rank."""
    s = _star(spark, tables_dir, "fact_sales", "dim_sales_rep")
    return ops.rep_leaderboard(s["fact_sales"], s["dim_sales_rep"])


def team_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team: distinct reps, rounded total and sales per rep."""
    s = _star(spark, tables_dir, "fact_sales", "dim_sales_rep")
    return ops.team_performance(s["fact_sales"], s["dim_sales_rep"])


def rep_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rep: distinct customer cities, rounded total and sales per city covered."""
    s = _star(spark, tables_dir, "fact_sales", "dim_sales_rep", "dim_customer")
    return ops.rep_efficiency(s["fact_sales"], s["dim_sales_rep"], s["dim_customer"])


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals with the previous present month and growth in percent."""
    s = _star(spark, tables_dir, "fact_sales", "dim_date")
    return ops.mom_growth(s["fact_sales"], s["dim_date"])


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling product names in each customer country."""
    s = _star(spark, tables_dir, "fact_sales", "dim_customer", "dim_product")
    return ops.top_products_per_country(s["fact_sales"], s["dim_customer"], s["dim_product"])


def product_class_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product class: rounded total and its percent of all fact sales."""
    s = _star(spark, tables_dir, "fact_sales", "dim_product")
    return ops.product_class_share(s["fact_sales"], s["dim_product"])


def channel_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and rounded total per channel and sub-channel."""
    s = _star(spark, tables_dir, "fact_sales", "dim_customer")
    return ops.channel_segmentation(s["fact_sales"], s["dim_customer"])


def rep_running_total(spark: SparkSession, tables_dir: str, rep: str = ops.DEFAULT_REP) -> DataFrame:
    """One rep's monthly sales and never-resetting running total."""
    s = _star(spark, tables_dir, "fact_sales", "dim_sales_rep", "dim_date")
    return ops.rep_running_total(s["fact_sales"], s["dim_sales_rep"], s["dim_date"], rep)


def team_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly team totals with the previous present year and growth in percent."""
    s = _star(spark, tables_dir, "fact_sales", "dim_sales_rep", "dim_date")
    return ops.team_yoy_growth(s["fact_sales"], s["dim_sales_rep"], s["dim_date"])


def approx_rep_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers and cities per rep (HyperLogLog++)."""
    s = _star(spark, tables_dir, "fact_sales", "dim_sales_rep", "dim_customer")
    return ops.approx_rep_reach(s["fact_sales"], s["dim_sales_rep"], s["dim_customer"])


def approx_kpi_distincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and estimated distinct customers, products and reps."""
    return ops.approx_kpi_distincts(_star(spark, tables_dir, "fact_sales")["fact_sales"])


def rep_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rep efficiency with its rank and the rep's mean forecast error."""
    s = _star(spark, tables_dir, "fact_sales", "dim_sales_rep", "dim_customer")
    return ops.rep_scorecard(s["fact_sales"], s["dim_sales_rep"], s["dim_customer"],
                             read_forecast_log(spark, tables_dir))


REP_SCORECARD_SQL = """
WITH eff AS (
    SELECT r.sales_rep, COUNT(DISTINCT c.city) AS cities_covered, SUM(f.sales) AS s,
           SUM(f.sales) / NULLIF(COUNT(DISTINCT c.city), 0) AS spc
    FROM fact_rx_sale f
    JOIN dim_sales_rep r ON f.rep_id = r.rep_id
    JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY r.sales_rep
), ranked AS (
    SELECT *, CASE WHEN spc IS NULL THEN NULL
                   ELSE CAST(RANK() OVER (ORDER BY spc DESC NULLS LAST) AS INTEGER) END AS efficiency_rank
    FROM eff
), errors AS (
    SELECT sales_rep, AVG(abs_error_rf) AS mean_abs_error_rf FROM forecast_log GROUP BY sales_rep
)
SELECT r.sales_rep, CAST(r.cities_covered AS BIGINT) AS cities_covered,
       CAST(ROUND(r.s, 0) AS DOUBLE) AS total_sales, CAST(ROUND(r.spc, 0) AS DOUBLE) AS sales_per_city,
       r.efficiency_rank, e.mean_abs_error_rf
FROM ranked r LEFT JOIN errors e ON r.sales_rep = e.sales_rep
"""

# Exact counts the approximate jobs estimate (within 5% relative).
APPROX_REP_REACH_EXACT_SQL = """
SELECT r.sales_rep, CAST(COUNT(DISTINCT f.customer_id) AS DOUBLE) AS approx_customers,
       CAST(COUNT(DISTINCT c.city) AS DOUBLE) AS approx_cities
FROM fact_rx_sale f
JOIN dim_sales_rep r ON f.rep_id = r.rep_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY r.sales_rep
"""

APPROX_KPI_DISTINCTS_EXACT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS sales_rows,
       CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS approx_customers,
       CAST(COUNT(DISTINCT product_id) AS DOUBLE) AS approx_products,
       CAST(COUNT(DISTINCT rep_id) AS DOUBLE) AS approx_reps
FROM fact_rx_sale
"""
