"""Sales-force planning jobs over the exported warehouse star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import planning as ops
from salescope.sources.tables import read_star


def customer_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort customers into sales deciles, to decide whom reps should visit most."""
    s = read_star(spark, tables_dir, ["fact_sales", "dim_customer"])
    return ops.customer_deciles(s["fact_sales"], s["dim_customer"])


CUSTOMER_DECILES_SQL = """
WITH totals AS (
    SELECT c.customer_id, CAST(COALESCE(SUM(f.sales), 0) AS DECIMAL(22,2)) AS total_sales
    FROM dim_customer c LEFT JOIN fact_rx_sale f ON f.customer_id = c.customer_id
    GROUP BY c.customer_id
), cents AS (
    SELECT *, CAST(GREATEST(total_sales, 0) * 100 AS HUGEINT) AS amount FROM totals
), placed AS (
    SELECT *, SUM(amount) OVER (ORDER BY amount DESC RANGE UNBOUNDED PRECEDING)
              - amount * COUNT(*) OVER (PARTITION BY amount) AS ahead,
           SUM(amount) OVER () AS whole
    FROM cents
)
SELECT customer_id, total_sales,
       CAST(CASE WHEN amount = 0 THEN 0
                 ELSE 10 - CAST(10 * ahead AS HUGEINT) // CAST(whole AS HUGEINT) END AS INTEGER) AS decile
FROM placed
"""


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products bought together in a month more often than by chance, for cross-selling."""
    s = read_star(spark, tables_dir, ["fact_sales", "dim_product"])
    return ops.product_affinity(s["fact_sales"], s["dim_product"])


PRODUCT_AFFINITY_SQL = """
WITH held AS (
    SELECT DISTINCT f.customer_id, f.date_id, p.product_name
    FROM fact_rx_sale f JOIN dim_product p ON f.product_id = p.product_id
    WHERE f.customer_id IS NOT NULL AND f.date_id IS NOT NULL
), single AS (
    SELECT product_name, COUNT(*) AS n FROM held GROUP BY product_name
), pairs AS (
    SELECT a.product_name AS product_a, b.product_name AS product_b, COUNT(*) AS baskets
    FROM held a JOIN held b
      ON a.customer_id = b.customer_id AND a.date_id = b.date_id AND a.product_name < b.product_name
    GROUP BY 1, 2
)
SELECT product_a, product_b, baskets, baskets / a.n AS share_of_a, baskets / b.n AS share_of_b,
       CAST(baskets AS DOUBLE) * (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, date_id FROM held))
           / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.product_name = product_a JOIN single b ON b.product_name = product_b
"""


def sales_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain each team's yearly change in sales by volume, price, mix and products gained or lost."""
    s = read_star(spark, tables_dir, ["fact_sales", "dim_sales_rep", "dim_date"])
    return ops.sales_change_drivers(s["fact_sales"], s["dim_sales_rep"], s["dim_date"])


SALES_CHANGE_DRIVERS_SQL = """
WITH yearly AS (
    SELECT r.sales_team, d.year, f.product_id, SUM(f.quantity) AS q, SUM(f.sales) AS s
    FROM fact_rx_sale f JOIN dim_sales_rep r ON f.rep_id = r.rep_id JOIN dim_date d ON f.date_id = d.date_id
    GROUP BY ALL
), years AS (
    SELECT sales_team, year, LAG(year) OVER (PARTITION BY sales_team ORDER BY year) AS prev
    FROM (SELECT DISTINCT sales_team, year FROM yearly)
), products AS (
    SELECT DISTINCT t.sales_team, t.year, t.prev, y.product_id
    FROM years t JOIN yearly y ON y.sales_team IS NOT DISTINCT FROM t.sales_team AND y.year IN (t.year, t.prev)
    WHERE t.prev IS NOT NULL
), compared AS (
    SELECT p.sales_team, p.year, COALESCE(o.q, 0) AS q0, CAST(COALESCE(o.s, 0) AS DOUBLE) AS s0,
           COALESCE(n.q, 0) AS q1, CAST(COALESCE(n.s, 0) AS DOUBLE) AS s1, q0 > 0 AND q1 > 0 AS stays
    FROM products p
    LEFT JOIN yearly o ON o.sales_team IS NOT DISTINCT FROM p.sales_team AND o.year = p.prev
                      AND o.product_id IS NOT DISTINCT FROM p.product_id
    LEFT JOIN yearly n ON n.sales_team IS NOT DISTINCT FROM p.sales_team AND n.year = p.year
                      AND n.product_id IS NOT DISTINCT FROM p.product_id
)
SELECT sales_team, CAST(year AS INTEGER) AS year, ROUND(SUM(s1) - SUM(s0), 2) AS sales_change,
       COALESCE(SUM(s0) FILTER (stays) * (SUM(q1) FILTER (stays) - SUM(q0) FILTER (stays))
                / SUM(q0) FILTER (stays), 0) AS volume_effect,
       COALESCE(SUM(s1 - q1 * s0 / q0) FILTER (stays), 0) AS price_effect,
       COALESCE(SUM(q1 * s0 / q0) FILTER (stays)
                - SUM(s0) FILTER (stays) * SUM(q1) FILTER (stays) / SUM(q0) FILTER (stays), 0) AS mix_effect,
       COALESCE(SUM(s1) FILTER (NOT stays), 0) AS gained_sales, COALESCE(SUM(s0) FILTER (NOT stays), 0) AS lost_sales
FROM compared GROUP BY sales_team, year
"""
