"""Exploratory and dashboard jobs over clean sales and the forecast log.

Clean rows come from the raw extract under the cleaning rules, as one lazy
plan; a deployment that already keeps the clean table can call the operators
in `salescope.operators.explore` and `.dashboards` on it directly.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import dashboards as dash
from salescope.operators import explore
from salescope.plans.cleaning import CLEAN_SALES_CTE, clean_sales_of
from salescope.session import output_path
from salescope.sources.files import write_parquet
from salescope.sources.paths import finish_run, new_run
from salescope.sources.tables import read_forecast_log


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact clean sales per country, largest first."""
    return explore.sales_by_country(clean_sales_of(spark, tables_dir))


def sales_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact clean sales per customer channel, largest first."""
    return explore.sales_by_channel(clean_sales_of(spark, tables_dir))


def sales_by_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact clean sales per rep and team, largest first."""
    return explore.sales_by_rep(clean_sales_of(spark, tables_dir))


def team_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team: total, mean deal size, distinct reps and sales count."""
    return explore.team_stats(clean_sales_of(spark, tables_dir))


def sales_by_product_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact clean sales per product class, largest first."""
    return explore.sales_by_product_class(clean_sales_of(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact clean sales per sale month, in date order."""
    return explore.monthly_trend(clean_sales_of(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen (city, country) pairs with the largest clean sales."""
    return explore.top_cities(clean_sales_of(spark, tables_dir))


def rep_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rep: distinct cities, total and unrounded sales per city."""
    return explore.rep_coverage(clean_sales_of(spark, tables_dir))


def performance_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top and bottom team, rep and class with the percent gap between them."""
    return explore.performance_spread(clean_sales_of(spark, tables_dir))


def territory_exclusivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: how many reps sell there, and which one holds how much of its sales."""
    return explore.territory_exclusivity(clean_sales_of(spark, tables_dir))


def flat_reporting_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat dashboard table and return it.

    Without `out_dir`, the run gets a folder of its own and becomes the current one.
    """
    run_dir = out_dir or new_run(output_path(spark, "dashboards"))
    path = posixpath.join(run_dir, "flat_reporting_table")
    flat = dash.flat_reporting_table(clean_sales_of(spark, tables_dir))
    write_parquet(flat, path)
    if not out_dir:
        finish_run(spark, run_dir)
    return spark.read.parquet(path)


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard cards: total sales, sales count, distinct reps and products, mean sale."""
    return dash.kpi_cards(clean_sales_of(spark, tables_dir))


def rep_efficiency_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reps by their sales per city, averaged over their flat-table rows."""
    return dash.rep_efficiency_view(dash.flat_reporting_table(clean_sales_of(spark, tables_dir)))


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales per country and its fraction of all clean sales."""
    return dash.country_share(clean_sales_of(spark, tables_dir))


def product_class_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales per class with its place in the manual display order."""
    return dash.product_class_ordered(clean_sales_of(spark, tables_dir))


def product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales per product within its class."""
    return dash.product_mix(clean_sales_of(spark, tables_dir))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales per channel and sub-channel."""
    return dash.channel_mix(clean_sales_of(spark, tables_dir))


def product_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales per product and country with the product's total."""
    return dash.product_sales_by_country(clean_sales_of(spark, tables_dir))


def sales_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales per team."""
    return dash.sales_by_team(clean_sales_of(spark, tables_dir))


def rep_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rep by year cross-tab of clean sales."""
    return dash.rep_year_matrix(clean_sales_of(spark, tables_dir))


def geo_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and mean position at city, country and overall level."""
    return dash.geo_drilldown(clean_sales_of(spark, tables_dir))


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed actuals and forest predictions per forecast origin month."""
    return dash.actual_vs_predicted(read_forecast_log(spark, tables_dir))


def forecast_error_by_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute forest error per rep from the forecast log."""
    return dash.forecast_error_by_rep(read_forecast_log(spark, tables_dir))


# The same datasets in plain SQL over the stored tables.

def _by(keys: str) -> str:
    return (f"WITH {CLEAN_SALES_CTE} SELECT {keys}, CAST(SUM(sales) AS DOUBLE) AS total_sales "
            f"FROM clean_sales GROUP BY {keys}")


SALES_BY_COUNTRY_SQL = _by("country")
SALES_BY_CHANNEL_SQL = _by("channel")
SALES_BY_REP_SQL = _by("sales_rep, sales_team")
SALES_BY_PRODUCT_CLASS_SQL = _by("product_class")
PRODUCT_MIX_SQL = _by("product_class, product_name")
CHANNEL_MIX_SQL = _by("channel, sub_channel")
SALES_BY_TEAM_SQL = _by("sales_team")
MONTHLY_TREND_SQL = _by("date")

TEAM_STATS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT sales_team, CAST(SUM(sales) AS DOUBLE) AS total_sales,
       CAST(SUM(sales) / NULLIF(COUNT(sales), 0) AS DOUBLE) AS avg_deal_size,
       CAST(COUNT(DISTINCT sales_rep) AS BIGINT) AS num_reps,
       CAST(COUNT(sales) AS BIGINT) AS num_transactions
FROM clean_sales GROUP BY sales_team
"""

TOP_CITIES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT city, country, CAST(SUM(sales) AS DOUBLE) AS total_sales
FROM clean_sales GROUP BY city, country
ORDER BY SUM(sales) DESC, city ASC NULLS LAST, country ASC NULLS LAST LIMIT 15
"""

_REP_COVERAGE = """
rep_cov AS (
    SELECT sales_rep, COUNT(DISTINCT city) AS cities_covered, SUM(sales) AS total_sales,
           SUM(sales) / NULLIF(COUNT(DISTINCT city), 0) AS sales_per_city
    FROM clean_sales GROUP BY sales_rep
)"""

REP_COVERAGE_SQL = f"""
WITH {CLEAN_SALES_CTE}, {_REP_COVERAGE}
SELECT sales_rep, CAST(cities_covered AS BIGINT) AS cities_covered,
       CAST(total_sales AS DOUBLE) AS total_sales, CAST(sales_per_city AS DOUBLE) AS sales_per_city
FROM rep_cov
"""

PERFORMANCE_SPREAD_SQL = f"""
WITH {CLEAN_SALES_CTE}, {_REP_COVERAGE},
members AS (
    SELECT 'sales_team' AS dimension, sales_team AS m, CAST(SUM(sales) AS DOUBLE) AS v
    FROM clean_sales GROUP BY sales_team
    UNION ALL
    SELECT 'sales_rep', sales_rep, CAST(sales_per_city AS DOUBLE) FROM rep_cov
    UNION ALL
    SELECT 'product_class', product_class, CAST(SUM(sales) AS DOUBLE)
    FROM clean_sales GROUP BY product_class
), picked AS (
    SELECT dimension,
           arg_min(m, (-v, m)) AS top_member, arg_min(v, (-v, m)) AS top_value,
           arg_min(m, (v, m)) AS bottom_member, arg_min(v, (v, m)) AS bottom_value
    FROM members WHERE m IS NOT NULL AND v IS NOT NULL GROUP BY dimension
)
SELECT dimension, top_member, top_value, bottom_member, bottom_value,
       (top_value - bottom_value) * 100 / NULLIF(bottom_value, 0) AS gap_pct
FROM picked
"""

FLAT_REPORTING_TABLE_SQL = f"""
WITH {CLEAN_SALES_CTE}, {_REP_COVERAGE},
ranked AS (
    SELECT sales_rep, CAST(sales_per_city AS DOUBLE) AS sales_per_city,
           CASE WHEN sales_per_city IS NULL THEN NULL
                ELSE CAST(RANK() OVER (ORDER BY sales_per_city DESC NULLS LAST) AS INTEGER) END AS efficiency_rank
    FROM rep_cov
)
SELECT c.*, CAST((c.month_num - 1) // 3 + 1 AS INTEGER) AS quarter,
       printf('%04d-%02d', c.year, c.month_num) AS year_month,
       r.sales_per_city, r.efficiency_rank
FROM clean_sales c LEFT JOIN ranked r ON c.sales_rep IS NOT DISTINCT FROM r.sales_rep
"""

KPI_CARDS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT CAST(SUM(sales) AS DOUBLE) AS total_sales, CAST(COUNT(sales) AS BIGINT) AS num_sales,
       CAST(COUNT(DISTINCT sales_rep) AS BIGINT) AS num_reps,
       CAST(COUNT(DISTINCT product_name) AS BIGINT) AS num_products,
       CAST(SUM(sales) / NULLIF(COUNT(sales), 0) AS DOUBLE) AS avg_sale
FROM clean_sales
"""

REP_EFFICIENCY_VIEW_SQL = f"""
WITH {CLEAN_SALES_CTE}, {_REP_COVERAGE}
SELECT r.sales_rep, AVG(CAST(r.sales_per_city AS DOUBLE)) AS avg_sales_per_city
FROM clean_sales c JOIN rep_cov r ON c.sales_rep IS NOT DISTINCT FROM r.sales_rep
GROUP BY r.sales_rep
"""

COUNTRY_SHARE_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT country, CAST(SUM(sales) AS DOUBLE) AS total_sales,
       CAST(SUM(sales) / (SELECT SUM(sales) FROM clean_sales) AS DOUBLE) AS share
FROM clean_sales GROUP BY country
"""

_ORDER_LIST = "[" + ", ".join(f"'{c}'" for c in dash.PRODUCT_CLASS_ORDER) + "]"

PRODUCT_CLASS_ORDERED_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT product_class, CAST(SUM(sales) AS DOUBLE) AS total_sales,
       CAST(CASE WHEN coalesce(list_position({_ORDER_LIST}, product_class), 0) > 0
                 THEN list_position({_ORDER_LIST}, product_class) END AS INTEGER) AS sort_order
FROM clean_sales GROUP BY product_class
"""

PRODUCT_SALES_BY_COUNTRY_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT product_name, country, CAST(SUM(sales) AS DOUBLE) AS total_sales,
       CAST(SUM(SUM(sales)) OVER (PARTITION BY product_name) AS DOUBLE) AS product_total
FROM clean_sales GROUP BY product_name, country
"""

REP_YEAR_MATRIX_SQL = f"WITH {CLEAN_SALES_CTE} SELECT sales_rep, " + ", ".join(
    f"CAST(SUM(sales) FILTER (WHERE year = {y}) AS DOUBLE) AS sales_{y}" for y in dash.MATRIX_YEARS
) + " FROM clean_sales GROUP BY sales_rep"

GEO_DRILLDOWN_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT CASE GROUPING(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, city, CAST(SUM(sales) AS DOUBLE) AS total_sales,
       AVG(latitude) AS avg_latitude, AVG(longitude) AS avg_longitude
FROM clean_sales GROUP BY ROLLUP (country, city)
"""

ACTUAL_VS_PREDICTED_SQL = """
SELECT date, SUM(actual_next_month_sales) AS actual_sales, SUM(predicted_rf) AS predicted_rf_sales
FROM forecast_log GROUP BY date
"""

FORECAST_ERROR_BY_REP_SQL = """
SELECT sales_rep, AVG(abs_error_rf) AS mean_abs_error_rf FROM forecast_log GROUP BY sales_rep
"""

TERRITORY_EXCLUSIVITY_SQL = f"""
WITH {CLEAN_SALES_CTE},
r AS (SELECT city, country, sales_rep, SUM(sales) AS s FROM clean_sales GROUP BY ALL)
SELECT city, country, CAST(COUNT(sales_rep) AS BIGINT) AS reps, CAST(SUM(s) AS DOUBLE) AS total_sales,
       arg_min(sales_rep, (-s, sales_rep)) FILTER (WHERE sales_rep IS NOT NULL) AS lead_rep,
       CAST(MAX(s) FILTER (WHERE sales_rep IS NOT NULL) AS DOUBLE) / CAST(SUM(s) AS DOUBLE) AS lead_share
FROM r GROUP BY city, country
"""
