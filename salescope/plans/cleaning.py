"""The first batch job: clean the landed extract, quarantine inactive lines, audit.

`clean_raw_sales` writes the clean table (partitioned by year), the quarantine
and the audit row under an output folder, and returns the clean table read back. Jobs that only need clean rows use
`clean_sales_of`, the same rules as one lazy plan.
"""

from __future__ import annotations

import hashlib
import inspect
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from salescope import schemas
from salescope.functions import money, text
from salescope.functions.copies import without_copies
from salescope.functions.text import MONTH_NAMES, UNICODE_WHITESPACE
from salescope.operators import cleaning, quality, spelling
from salescope.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_BUSINESS_COLUMNS, RAW_BUSINESS_SCHEMA
from salescope.session import output_path, stored
from salescope.sources.files import write_parquet
from salescope.sources.landed import read_landed_csv
from salescope.sources.paths import current_run, fingerprint, finish_run, new_run
from salescope.sources.tables import read_raw_sales, read_table, table_path

log = logging.getLogger(__name__)


def _rules_digest() -> str:
    """Digest of the code that decides what cleaning returns."""
    code = "".join(inspect.getsource(m) for m in (cleaning, text, money, schemas))
    return hashlib.sha1(code.encode()).hexdigest()[:12]


def default_clean_dir(spark: SparkSession, tables_dir: str) -> str:
    """Output folder of the cleaning job for this raw table, keyed by its files'
    fingerprint and by the cleaning rules, so changed rules never reuse old output."""
    key = fingerprint(spark, table_path(tables_dir, "rx_sales_raw"))
    return output_path(spark, "cleaning", f"{key}-{_rules_digest()}")


def clean_sales_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the folder's raw extract.

    Reuses the clean table the cleaning job wrote for exactly these raw files,
    and runs the job first when there is none; all jobs on clean sales thus
    share one deduplication pass and read a year-partitioned table.
    """
    recorded = _recorded(spark, tables_dir, "clean_sales", CLEAN_SCHEMA)
    clean = clean_raw_sales(spark, tables_dir) if recorded is None else recorded
    return clean.select(*CLEAN_COLUMNS)


def quarantine_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine the cleaning job wrote for the folder's raw extract (run first
    when there is none): deduplicated inactive lines in the 18 business columns."""
    clean_sales_of(spark, tables_dir)
    return _recorded(spark, tables_dir, "quarantine", RAW_BUSINESS_SCHEMA)


def clean_raw_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw extract, write clean, quarantine and audit tables, return the clean table."""
    return clean_extract(read_raw_sales(spark, tables_dir), out_dir or default_clean_dir(spark, tables_dir))


def clean_landed_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Clean an extract that landed as CSV files with readable headers, as `clean_raw_sales` does.

    Columns are found by name in each file, whatever their order and the headers' case and
    padding; a file without one of them stops the job.
    """
    out_dir = out_dir or output_path(spark, "cleaning", f"{fingerprint(spark, csv_path)}-{_rules_digest()}")
    # Stored, as cleaning reads its input several times and CSV is slow to parse.
    return clean_extract(stored(read_landed_csv(spark, csv_path, RAW_BUSINESS_SCHEMA), "landed"), out_dir)


def clean_extract(raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean the lines of an extract, write clean, quarantine and audit tables, return the clean table.

    Every run writes a folder of its own under `out_dir` and marks it as finished at the
    end. Readers take the newest finished run, so a table in use is never overwritten and a
    run that fails leaves the last good one in place.
    """
    spark = raw.sparkSession
    run_dir = new_run(out_dir)
    lines = cleaning.business_lines(raw)
    deduped, copied = without_copies(lines)
    clean = cleaning.type_clean_rows(cleaning.keep_active(deduped))
    write_parquet(clean, posixpath.join(run_dir, "clean_sales"), partition_by=["year"])
    write_parquet(cleaning.quarantine_inactive(deduped), posixpath.join(run_dir, "quarantine"))
    audit = cleaning.audit_of_lines(lines, copied)
    write_parquet(audit.coalesce(1), posixpath.join(run_dir, "cleaning_audit"))
    finish_run(spark, run_dir)
    counts = spark.read.parquet(posixpath.join(run_dir, "cleaning_audit")).first()
    log.info("cleaning audit: %s", counts.asDict() if counts else None)
    return spark.read.schema(CLEAN_SCHEMA).parquet(posixpath.join(run_dir, "clean_sales")).select(*CLEAN_COLUMNS)


def _recorded(spark: SparkSession, tables_dir: str, table: str, schema: StructType | None = None) -> DataFrame | None:
    """A table of the newest finished cleaning run for exactly these raw files, if any."""
    run_dir = current_run(spark, default_clean_dir(spark, tables_dir))
    if run_dir is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(posixpath.join(run_dir, table))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning's row accounting: the recorded audit row, else computed from the raw table.

    Needs no month check, so it also reports on extracts the cleaning job rejects.
    """
    recorded = _recorded(spark, tables_dir, "cleaning_audit")
    if recorded is not None:
        return recorded
    return cleaning.cleaning_audit(read_raw_sales(spark, tables_dir))


def quarantine_inactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated inactive lines: the recorded quarantine, else computed from the raw table."""
    recorded = _recorded(spark, tables_dir, "quarantine", RAW_BUSINESS_SCHEMA)
    if recorded is not None:
        return recorded.select(*RAW_BUSINESS_COLUMNS)
    raw = read_raw_sales(spark, tables_dir)
    return cleaning.drop_exact_duplicates(cleaning.quarantine_inactive(cleaning.business_lines(raw)))


def raw_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw extract and, per stored column, its position, type and present values."""
    return quality.table_profile(read_table(spark, tables_dir, "rx_sales_raw"))


def spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map variant spellings in the text columns of the clean sales to the preferred ones."""
    names = [f.name for f in CLEAN_SCHEMA if isinstance(f.dataType, StringType)]
    return spelling.spelling_map(clean_sales_of(spark, tables_dir), names)


def clean_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean columns that still hold nulls, with their null counts."""
    return quality.null_counts(clean_sales_of(spark, tables_dir))


def raw_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies in the raw extract by whole row, by business columns, and after trimming."""
    return quality.duplicate_profile(read_raw_sales(spark, tables_dir))


def nonpositive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with zero or negative quantity, sales, or either."""
    return quality.nonpositive_counts(read_raw_sales(spark, tables_dir))


def distributor_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trimmed distributor with its first arrival, rows and stored spellings."""
    return quality.distributor_first_seen(read_raw_sales(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of clean sales: size, total, date range, lists and distinct counts."""
    return quality.dataset_summary(clean_sales_of(spark, tables_dir))


def rep_team_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reps sold under more than one manager and team, with each team's span of months."""
    return quality.rep_team_moves(clean_sales_of(spark, tables_dir))


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines and files by months between sale month and arrival."""
    return quality.arrival_lag_profile(read_raw_sales(spark, tables_dir))


# The cleaning rules in plain SQL over the stored raw table, for cross-checks.

_WS = UNICODE_WHITESPACE
_TEXT = ["distributor", "customer_name", "city", "country", "channel", "sub_channel",
         "product_name", "product_class", "month", "name_of_sales_rep", "manager", "sales_team"]
_FLOAT = ["latitude", "longitude", "quantity", "price", "sales"]


def _line_expr(c: str) -> str:
    if c in _TEXT:
        return f"trim({c}, '{_WS}') AS {c}"
    if c in _FLOAT:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    return c


def raw_lines_sql(extra: tuple[str, ...] = ()) -> str:
    """Trimmed business columns of the raw table, NaN as null, plus any extra stored columns."""
    return "SELECT " + ", ".join([_line_expr(c) for c in RAW_BUSINESS_COLUMNS] + list(extra)) + " FROM rx_sales_raw"


RAW_LINES_SQL = raw_lines_sql()

_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"

CLEAN_SALES_CTE = f"""
raw_lines AS ({RAW_LINES_SQL}),
dedup_lines AS (SELECT DISTINCT * FROM raw_lines),
clean_sales AS (
    SELECT distributor, customer_name, city, country, latitude, longitude, channel, sub_channel,
           product_name, product_class, CAST(trunc(quantity) AS INTEGER) AS quantity,
           CAST(price AS DECIMAL(10,2)) AS price, CAST(sales AS DECIMAL(12,2)) AS sales,
           month, year, name_of_sales_rep AS sales_rep, manager, sales_team,
           CAST(list_position({_MONTH_LIST}, month) AS INTEGER) AS month_num,
           make_date(year, CAST(list_position({_MONTH_LIST}, month) AS INTEGER), 1) AS date
    FROM dedup_lines WHERE quantity > 0 AND sales > 0
)
"""

CLEAN_RAW_SALES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM clean_sales"

CLEANING_AUDIT_SQL = f"""
WITH {CLEAN_SALES_CTE},
counts AS (
    SELECT (SELECT COUNT(*) FROM rx_sales_raw) AS raw_rows,
           COUNT(*) AS dedup_rows,
           COUNT(*) FILTER (WHERE quantity <= 0 OR sales <= 0) AS quarantined_rows,
           COUNT(*) FILTER (WHERE quantity > 0 AND sales > 0) AS clean_rows,
           COUNT(*) FILTER (WHERE quantity > 0 AND sales > 0 AND
               abs(CAST(sales AS DECIMAL(12,2)) - CAST(price AS DECIMAL(10,2)) * CAST(quantity AS DECIMAL(18,6))) > 0.01)
               AS amount_mismatches
    FROM dedup_lines
)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(dedup_rows AS BIGINT) AS dedup_rows,
       CAST(raw_rows - dedup_rows AS BIGINT) AS duplicates_dropped,
       CAST(quarantined_rows AS BIGINT) AS quarantined_rows,
       CAST(ROUND(CAST(quarantined_rows AS DECIMAL(20,0)) * 100 / NULLIF(dedup_rows, 0), 2) AS DOUBLE) AS quarantined_pct,
       CAST(dedup_rows - quarantined_rows - clean_rows AS BIGINT) AS unclassified_rows,
       CAST(clean_rows AS BIGINT) AS clean_rows,
       CAST(amount_mismatches AS BIGINT) AS amount_mismatches
FROM counts
"""

QUARANTINE_INACTIVE_SQL = f"""
WITH raw_lines AS ({RAW_LINES_SQL})
SELECT DISTINCT * FROM raw_lines WHERE quantity <= 0 OR sales <= 0
"""

RAW_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if t == 'double' else ''}) AS BIGINT) AS non_null "
    f"FROM rx_sales_raw"
    for i, (c, t) in enumerate(
        [(c, "double" if c in _FLOAT else "int" if c == "year" else "string") for c in RAW_BUSINESS_COLUMNS]
        + [("received_at", "timestamp"), ("source_file", "string")]))

CLEAN_NULL_COUNTS_SQL = f"WITH {CLEAN_SALES_CTE}, n AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM clean_sales"
    for c in CLEAN_COLUMNS) + ") SELECT * FROM n WHERE null_count > 0"

RAW_DUPLICATE_PROFILE_SQL = f"""
WITH raw_lines AS ({RAW_LINES_SQL})
SELECT CAST((SELECT COUNT(*) FROM rx_sales_raw) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM rx_sales_raw)) AS BIGINT) AS exact_copies,
       CAST((SELECT COUNT(*) FROM rx_sales_raw) - (SELECT COUNT(*) FROM (SELECT DISTINCT {", ".join(RAW_BUSINESS_COLUMNS)} FROM rx_sales_raw)) AS BIGINT) AS business_copies,
       CAST((SELECT COUNT(*) FROM rx_sales_raw) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_lines)) AS BIGINT) AS trimmed_copies
"""

NONPOSITIVE_COUNTS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE quantity <= 0 AND NOT isnan(quantity)) AS BIGINT) AS quantity_nonpositive,
       CAST(COUNT(*) FILTER (WHERE sales <= 0 AND NOT isnan(sales)) AS BIGINT) AS sales_nonpositive,
       CAST(COUNT(*) FILTER (WHERE (quantity <= 0 AND NOT isnan(quantity)) OR (sales <= 0 AND NOT isnan(sales))) AS BIGINT) AS either_nonpositive
FROM rx_sales_raw
"""

DISTRIBUTOR_FIRST_SEEN_SQL = f"""
SELECT trim(distributor, '{_WS}') AS distributor,
       min(received_at) AS first_received_at,
       arg_min(source_file, (received_at, source_file)) AS first_source_file,
       CAST(COUNT(*) AS BIGINT) AS raw_rows,
       CAST(COUNT(DISTINCT distributor) + MAX(CASE WHEN distributor IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS spellings
FROM rx_sales_raw
GROUP BY 1
"""

DATASET_SUMMARY_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(sales) AS DOUBLE) AS total_sales,
       MIN(date) AS first_date, MAX(date) AS last_date,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries,
       list_sort(list_distinct(list(sales_team) FILTER (WHERE sales_team IS NOT NULL))) AS sales_teams,
       CAST(COUNT(DISTINCT sales_rep) AS BIGINT) AS num_reps,
       CAST(COUNT(DISTINCT distributor) AS BIGINT) AS num_distributors,
       CAST(COUNT(DISTINCT city) AS BIGINT) AS num_cities,
       CAST(COUNT(DISTINCT product_name) AS BIGINT) AS num_products,
       CAST(COUNT(DISTINCT product_class) AS BIGINT) AS num_classes
FROM clean_sales
"""

REP_TEAM_MOVES_SQL = f"""
WITH {CLEAN_SALES_CTE},
spans AS (
    SELECT sales_rep, manager, sales_team, MIN(date) AS first_month, MAX(date) AS last_month
    FROM clean_sales WHERE sales_rep IS NOT NULL GROUP BY sales_rep, manager, sales_team
)
SELECT sales_rep, CAST(COUNT(*) AS BIGINT) AS combinations,
       list(sales_team ORDER BY first_month, last_month, sales_team, manager) AS teams,
       list(first_month ORDER BY first_month, last_month, sales_team, manager) AS first_months,
       list(last_month ORDER BY first_month, last_month, sales_team, manager) AS last_months
FROM spans GROUP BY sales_rep HAVING COUNT(*) > 1
"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH lines AS (
    SELECT received_at, source_file, year,
           list_position({_MONTH_LIST}, trim(month, '{_WS}')) AS m
    FROM rx_sales_raw
), lagged AS (
    SELECT source_file,
           CASE WHEN coalesce(m, 0) > 0 THEN
               CAST((year(CAST(received_at AS DATE)) * 12 + month(CAST(received_at AS DATE)))
                    - (year * 12 + m) AS INTEGER) END AS lag_months
    FROM lines
)
SELECT lag_months, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT source_file) AS BIGINT) AS files
FROM lagged GROUP BY lag_months
"""

SPELLING_MAP_SQL = f"""
WITH {CLEAN_SALES_CTE},
v AS (
    SELECT column_name, value, COUNT(*) AS clean_rows
    FROM (UNPIVOT (SELECT distributor, customer_name, city, country, channel, sub_channel, product_name,
                          product_class, month, sales_rep, manager, sales_team FROM clean_sales)
          ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
),
p AS (
    SELECT *, first_value(value) OVER (
        PARTITION BY column_name, regexp_replace(lower(nfc_normalize(value)), '\\s+', ' ', 'g')
        ORDER BY clean_rows DESC, value) AS preferred
    FROM v
)
SELECT column_name, value, preferred, CAST(clean_rows AS BIGINT) AS clean_rows FROM p WHERE value <> preferred
"""
