"""Star schema jobs: build and save the star from clean sales, load an exported
star into catalog tables, denormalise it, and check its declared constraints."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.copies import without_copies
from salescope.operators import loading, quality
from salescope.operators import star as ops
from salescope.operators.cleaning import business_lines, keep_active, rename_columns
from salescope.plans.cleaning import CLEAN_SALES_CTE, clean_sales_of
from salescope.schemas import DIMENSIONS, STAR_SCHEMAS, STAR_TABLES
from salescope.session import fresh_path, output_path, stored
from salescope.sources.files import write_parquet
from salescope.sources.paths import finish_run, new_run
from salescope.sources.tables import STORED_STAR_NAMES, read_raw_sales, read_star


def build_star_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build five dimensions and the fact from the clean sales, save all six, report row counts."""
    return ops.table_row_counts(build_star(spark, tables_dir, out_dir))


def build_star(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The six tables of the star, built from the clean sales and saved under `out_dir`.

    The clean table is the cleaning job's output for exactly these raw files
    (the job runs first when there is none), so the star never cleans twice.
    Without `out_dir`, the run gets a folder of its own and becomes the current one.
    """
    run_dir = out_dir or new_run(output_path(spark, "star"))
    clean = clean_sales_of(spark, tables_dir)
    members = _members(clean)
    for table, rows in members.items():
        write_parquet(ops.dimension_table(rows, ops.DIMENSION_SPECS[table]), posixpath.join(run_dir, table))
    fact = ops.fact_rows(clean, members, clean_is_stored=True)
    write_parquet(fact, posixpath.join(run_dir, "fact_sales"))
    if not out_dir:
        finish_run(spark, run_dir)
    saved = {t: spark.read.parquet(posixpath.join(run_dir, t)) for t in STAR_TABLES}
    ops.reconcile_fact(clean.count(), saved["fact_sales"].count())
    return saved


def _members(clean: DataFrame) -> dict[str, DataFrame]:
    """Numbered members of every dimension, stored."""
    spark, found = clean.sparkSession, {}
    for table in DIMENSIONS:
        path = fresh_path(spark, "members", table)
        ops.dimension_members(clean, ops.DIMENSION_SPECS[table]).write.parquet(path)
        found[table] = ops.sent_if_few(spark.read.parquet(path))
    return found


def dim_distributor_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributor dimension of the clean sales with dense ids."""
    return ops.build_dimension(clean_sales_of(spark, tables_dir), "dim_distributor")


def dim_customer_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension: distinct name, place, position and channel tuples with dense ids."""
    return ops.build_dimension(clean_sales_of(spark, tables_dir), "dim_customer")


def dim_product_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension: distinct (name, class) pairs with dense ids."""
    return ops.build_dimension(clean_sales_of(spark, tables_dir), "dim_product")


def dim_sales_rep_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rep dimension: distinct (rep, manager, team) triples with dense ids."""
    return ops.build_dimension(clean_sales_of(spark, tables_dir), "dim_sales_rep")


def dim_date_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month dimension: observed sale months with calendar fields and dense ids."""
    return ops.build_dimension(clean_sales_of(spark, tables_dir), "dim_date")


def fact_sales_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact built with dimensions of the same run."""
    clean = clean_sales_of(spark, tables_dir)
    return ops.fact_rows(clean, _members(clean), clean_is_stored=True)


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact row with all five keys matched, widened with its dimension attributes."""
    star = read_star(spark, tables_dir)
    return ops.star_join(star["fact_sales"], star)


def star_unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values held by more than one row of a declared key or unique column."""
    return quality.unique_violations(read_star(spark, tables_dir), stored_names=STORED_STAR_NAMES)


def star_not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every declared NOT NULL column of the star."""
    return quality.not_null_violations(read_star(spark, tables_dir), stored_names=STORED_STAR_NAMES)


def star_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact foreign key: null rows, orphan rows and distinct orphan ids."""
    star = read_star(spark, tables_dir)
    return quality.orphan_keys(star["fact_sales"], star)


def star_type_bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than their column's declared width."""
    return quality.type_bound_violations(read_star(spark, tables_dir, DIMENSIONS))


def extract_vs_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the warehouse fact with the clean extract per distributor and sale month."""
    star = read_star(spark, tables_dir, ["fact_sales", "dim_distributor", "dim_date"])
    return ops.extract_vs_warehouse(clean_sales_of(spark, tables_dir), star)


def warehouse_load_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split active sales lines by whether a strict load would take them; count refusals per column.

    Writes `accepted` and `refused` under `out_dir`, the latter with the columns that refuse
    each row. Numbers are judged as they landed, before any cast.
    """
    out_dir = out_dir or fresh_path(spark, "warehouse-load")
    lines, _ = without_copies(business_lines(read_raw_sales(spark, tables_dir)))
    lines = stored(rename_columns(keep_active(lines)), "active")
    marked = loading.with_refusals(lines)
    write_parquet(marked.where(F.size("refused_by") == 0).drop("refused_by"), posixpath.join(out_dir, "accepted"))
    write_parquet(marked.where(F.size("refused_by") > 0), posixpath.join(out_dir, "refused"))
    return loading.load_check(lines)


def save_star(star: dict[str, DataFrame], database: str = "sales",
              location: str | None = None) -> dict[str, str]:
    """Full refresh of the six tables as named catalog tables in `database`.

    Each table is written with its declared types under `location` (default:
    the warehouse) and registered over those files, so reloading replaces rather
    than appends, and a new session can re-register the same folders.
    """
    spark = next(iter(star.values())).sparkSession
    root = location or output_path(spark, f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {}
    for table in STAR_TABLES:
        schema = STAR_SCHEMAS[table]
        typed = star[table].select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        path = posixpath.join(root, table)
        full = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        typed.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(full)
        names[table] = full
    return names


def load_star_catalog(spark: SparkSession, tables_dir: str, database: str = "sales") -> DataFrame:
    """Load the exported star into catalog tables by full refresh; one row count per table."""
    names = save_star(read_star(spark, tables_dir), database)
    return ops.table_row_counts({t: spark.table(n) for t, n in names.items()})


# Cross-checks in plain SQL over the stored star tables.

STAR_JOIN_SQL = """
SELECT f.sale_id, d.distributor_name, c.customer_name, c.city, c.country, c.latitude, c.longitude,
       c.channel, c.sub_channel, p.product_name, p.product_class, r.sales_rep, r.manager,
       r.sales_team, t.full_date, CAST(t.year AS INTEGER) AS year,
       CAST(t.month_num AS INTEGER) AS month_num, f.quantity, f.price, f.sales
FROM fact_rx_sale f
JOIN dim_distributor d ON f.distributor_id = d.distributor_id
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_sales_rep r ON f.rep_id = r.rep_id
JOIN dim_date t ON f.date_id = t.date_id
"""

STAR_UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{STORED_STAR_NAMES[t]}' AS tbl, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, "
    f"CAST(COUNT(*) AS BIGINT) AS occurrences FROM {STORED_STAR_NAMES[t]} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, c in quality.UNIQUE_COLUMNS)

STAR_NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{STORED_STAR_NAMES[t]}' AS tbl, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {STORED_STAR_NAMES[t]}"
    for t, c in quality.NOT_NULL_COLUMNS)

STAR_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS fk_column, "
    f"CAST(COUNT(*) FILTER (WHERE f.{k} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(COUNT(*) FILTER (WHERE f.{k} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {d} x WHERE x.{k} = f.{k})) AS BIGINT) AS orphan_rows, "
    f"CAST(COUNT(DISTINCT f.{k}) FILTER (WHERE f.{k} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {d} x WHERE x.{k} = f.{k})) AS BIGINT) AS orphan_values "
    f"FROM fact_rx_sale f"
    for k, d in {"distributor_id": "dim_distributor", "customer_id": "dim_customer",
                 "product_id": "dim_product", "rep_id": "dim_sales_rep", "date_id": "dim_date"}.items())

STAR_TYPE_BOUND_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, '{c}' AS column_name, CAST({w} AS INTEGER) AS max_chars, "
    f"CAST(COUNT(*) FILTER (WHERE length({c}) > {w}) AS BIGINT) AS too_long, "
    f"CAST(MAX(length({c})) AS INTEGER) AS longest FROM {t}"
    for t, c, w in quality.TEXT_WIDTHS)

LOAD_STAR_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, CAST(COUNT(*) AS BIGINT) AS row_count FROM {STORED_STAR_NAMES[t]}"
    for t in STAR_TABLES)

BUILD_STAR_SCHEMA_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT 'dim_distributor' AS tbl, CAST(COUNT(*) AS BIGINT) AS row_count
    FROM (SELECT DISTINCT distributor FROM clean_sales)
UNION ALL SELECT 'dim_customer', COUNT(*) FROM (SELECT DISTINCT customer_name, city, country,
    latitude, longitude, channel, sub_channel FROM clean_sales)
UNION ALL SELECT 'dim_product', COUNT(*) FROM (SELECT DISTINCT product_name, product_class FROM clean_sales)
UNION ALL SELECT 'dim_sales_rep', COUNT(*) FROM (SELECT DISTINCT sales_rep, manager, sales_team FROM clean_sales)
UNION ALL SELECT 'dim_date', COUNT(*) FROM (SELECT DISTINCT date FROM clean_sales)
UNION ALL SELECT 'fact_sales', COUNT(*) FROM clean_sales
"""

# Members of each built dimension without their ids (ids are dense but in no set order).
DIMENSION_MEMBERS_SQL = {
    "dim_distributor": f"WITH {CLEAN_SALES_CTE} SELECT DISTINCT distributor AS distributor_name FROM clean_sales",
    "dim_customer": f"""WITH {CLEAN_SALES_CTE}
        SELECT customer_name, city, country, CAST(latitude AS DECIMAL(9,6)) AS latitude,
               CAST(longitude AS DECIMAL(9,6)) AS longitude, channel, sub_channel
        FROM (SELECT DISTINCT customer_name, city, country, latitude, longitude, channel, sub_channel
              FROM clean_sales)""",
    "dim_product": f"WITH {CLEAN_SALES_CTE} SELECT DISTINCT product_name, product_class FROM clean_sales",
    "dim_sales_rep": f"WITH {CLEAN_SALES_CTE} SELECT DISTINCT sales_rep, manager, sales_team FROM clean_sales",
    "dim_date": f"""WITH {CLEAN_SALES_CTE}
        SELECT DISTINCT date AS full_date, month AS month_name, month_num,
               CAST((month_num - 1) // 3 + 1 AS INTEGER) AS quarter, year FROM clean_sales""",
}

EXTRACT_VS_WAREHOUSE_SQL = f"""
WITH {CLEAN_SALES_CTE},
e AS (SELECT distributor, date, COUNT(*) AS n, SUM(sales) AS s FROM clean_sales GROUP BY ALL),
w AS (
    SELECT d.distributor_name AS distributor, t.full_date AS date, COUNT(*) AS n, SUM(f.sales) AS s
    FROM fact_rx_sale f LEFT JOIN dim_distributor d USING (distributor_id) LEFT JOIN dim_date t USING (date_id)
    GROUP BY ALL
)
SELECT coalesce(e.distributor, w.distributor) AS distributor, coalesce(e.date, w.date) AS date,
       CAST(coalesce(e.n, 0) AS BIGINT) AS extract_rows, CAST(coalesce(w.n, 0) AS BIGINT) AS warehouse_rows,
       coalesce(e.s, 0) AS extract_sales, coalesce(w.s, 0) AS warehouse_sales,
       coalesce(e.s, 0) - coalesce(w.s, 0) AS sales_gap
FROM e FULL OUTER JOIN w ON e.distributor IS NOT DISTINCT FROM w.distributor AND e.date IS NOT DISTINCT FROM w.date
"""
