"""Cleaning of a landed sales extract.

Order of work: normalise names, read NaN as null, trim text, drop rows equal in
the 18 business columns, split active rows from the quarantine, then cast,
derive the sale month and rename. Deduplication is the only shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.copies import without_copies
from salescope.functions.money import amount_mismatch
from salescope.functions.text import checked_month_number, normalize_column_name, strip_unicode
from salescope.schemas import CLEAN_COLUMNS, PRICE_TYPE, RAW_BUSINESS_COLUMNS, SALES_TYPE

RENAMES = {"name_of_sales_rep": "sales_rep"}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names; each space or hyphen becomes `_`."""
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    mapping = {k: v for k, v in (mapping or RENAMES).items() if k in df.columns}
    return df.withColumnsRenamed(mapping)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Read NaN in floating columns as null."""
    cols = [F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from both ends of every text column."""
    cols = [strip_unicode(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def business_lines(raw: DataFrame) -> DataFrame:
    """The 18 business columns, NaN as null and text trimmed; landing columns dropped."""
    return trim_strings(nan_to_null(raw.select(*RAW_BUSINESS_COLUMNS)))


def drop_exact_duplicates(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """Keep one of each set of rows equal in every column (null equals null).

    With `order_col`, rows are compared on the other columns and the copy with
    the smallest `order_col` (for example the earliest arrival) is kept.
    """
    if order_col is None:
        return df.distinct()
    others = [c for c in df.columns if c != order_col]
    return df.groupBy(*others).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def is_active(quantity: Column | str = "quantity", sales: Column | str = "sales") -> Column:
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    s = F.col(sales) if isinstance(sales, str) else sales
    return (q > 0) & (s > 0)


def is_inactive(quantity: Column | str = "quantity", sales: Column | str = "sales") -> Column:
    """Zero or negative quantity or sales. Not the complement of `is_active`:
    a null quantity with positive sales is in neither."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    s = F.col(sales) if isinstance(sales, str) else sales
    return (q <= 0) | (s <= 0)


def quarantine_inactive(lines: DataFrame) -> DataFrame:
    return lines.filter(is_inactive())


def keep_active(lines: DataFrame) -> DataFrame:
    return lines.filter(is_active())


def type_clean_rows(active: DataFrame) -> DataFrame:
    """Casts and derived month columns of active lines, in the clean column order.

    quantity is truncated toward zero, price and sales become decimals, and a
    month name outside January..December stops the job.
    """
    month_num = checked_month_number("month")
    typed = active.select(
        *[c for c in RAW_BUSINESS_COLUMNS if c not in ("quantity", "price", "sales")],
        F.col("quantity").cast("int").alias("quantity"),
        F.col("price").cast(PRICE_TYPE).alias("price"),
        F.col("sales").cast(SALES_TYPE).alias("sales"),
        month_num.alias("month_num"),
    ).withColumn("date", F.make_date(F.col("year"), F.col("month_num"), F.lit(1)))
    return rename_columns(typed).select(*CLEAN_COLUMNS)


@dataclass
class CleaningResult:
    clean: DataFrame
    quarantine: DataFrame
    lines: DataFrame


def clean_sales(raw: DataFrame, persist_lines: bool = False) -> CleaningResult:
    """Split a raw extract into clean rows and the quarantine.

    Both outputs share the deduplicated lines; pass `persist_lines=True` when
    both are computed in one run so the dedup shuffle runs once.
    """
    lines = drop_exact_duplicates(business_lines(raw))
    if persist_lines:
        lines = lines.persist()
    return CleaningResult(
        clean=type_clean_rows(keep_active(lines)),
        quarantine=quarantine_inactive(lines),
        lines=lines,
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean sales rows of a raw extract (20 typed columns)."""
    return clean_sales(raw).clean


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Row accounting of cleaning in one pass over the deduplicated lines.

    dedup_rows = quarantined_rows + unclassified_rows + clean_rows.
    """
    lines = business_lines(raw)
    return audit_of_lines(lines, without_copies(lines)[1])


def audit_of_lines(lines: DataFrame, copied: DataFrame) -> DataFrame:
    """Audit row from all lines and, once each, those that have copies, with their number in `copies`.

    Every line counts, less the surplus ones among the copied.
    """
    measures = ["quantity", "price", "sales"]
    n = F.col("__n")
    counted = lines.select(*measures, F.lit(1).cast("long").alias("__n")).unionByName(
        copied.select(*measures, (1 - F.col("copies")).alias("__n")))

    def kept(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    active = is_active()
    return audit_columns(counted.agg(
        F.count_if(n == 1).alias("raw_rows"),
        kept(F.lit(True)).alias("dedup_rows"),
        kept(is_inactive()).alias("quarantined_rows"),
        kept(active).alias("clean_rows"),
        kept(active & amount_mismatch("price", "quantity", "sales")).alias("amount_mismatches"),
    ))


def audit_columns(a: DataFrame) -> DataFrame:
    """Final audit columns from raw, dedup, quarantined, clean and mismatch counts."""
    return a.select(
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.col("dedup_rows").cast("long"),
        (F.coalesce(F.col("raw_rows"), F.lit(0)) - F.col("dedup_rows")).cast("long").alias("duplicates_dropped"),
        F.col("quarantined_rows").cast("long"),
        F.round(F.try_divide(F.col("quarantined_rows").cast("decimal(20,0)") * 100,
                             F.col("dedup_rows").cast("decimal(20,0)")), 2)
        .cast("double").alias("quarantined_pct"),
        (F.col("dedup_rows") - F.col("quarantined_rows") - F.col("clean_rows")).cast("long")
        .alias("unclassified_rows"),
        F.col("clean_rows").cast("long"),
        F.col("amount_mismatches").cast("long"),
    )


def count_amount_mismatches(active_lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Active lines whose sales differ from price x quantity; they are kept, only counted."""
    return active_lines.agg(
        F.count_if(amount_mismatch("price", "quantity", "sales", tolerance)).cast("long")
        .alias("amount_mismatches"))
