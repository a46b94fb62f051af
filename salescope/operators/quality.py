"""Profiles and data-quality checks of raw extracts, clean sales and the star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.copies import rows_with_hash, shared_hashes, signless
from salescope.functions.text import strip_unicode
from salescope.operators.cleaning import business_lines
from salescope.schemas import RAW_BUSINESS_COLUMNS
from salescope.session import stored


def _present(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, type, table rows and present values.

    A single aggregation pass; NaN counts as missing, empty text as present.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(_present(f)).alias(f"__c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__c{i}").cast("long").alias("non_null"))
        for i, f in enumerate(fields)])
    return agg.select(F.col("__rows").cast("long").alias("row_count"),
                      F.explode(entries).alias("e")).select(
        F.col("e.position").cast("int").alias("position"), "e.column_name", "e.data_type",
        "row_count", "e.non_null").orderBy("position")


def null_counts(df: DataFrame, only_nonzero: bool = True) -> DataFrame:
    """Nulls per column (real nulls only; empty text is a value)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"__n{i}").cast("long").alias("null_count"))
                        for i, c in enumerate(df.columns)])
    out = agg.select(F.explode(entries).alias("e")).select("e.column_name", "e.null_count")
    return out.filter(F.col("null_count") > 0) if only_nonzero else out


def surplus_copies(df: DataFrame, cols: list[str] | None = None) -> Column:
    """Scalar column: rows beyond the first of each set of equal rows (k copies add k - 1)."""
    cols = cols or df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__k"))
    return grouped.agg(F.coalesce(F.sum(F.col("__k") - 1), F.lit(0)).cast("long")).scalar()


def duplicate_profile(raw: DataFrame) -> DataFrame:
    """Surplus copies by whole stored row, by business columns, and by trimmed business columns.

    Rows that are equal in any of these ways are equal once trimmed, so only rows whose trimmed
    line shares its hash with another are compared.
    """
    def trimmed(name: str) -> Column:
        kind = raw.schema[name].dataType
        if isinstance(kind, T.StringType):
            return strip_unicode(name)
        return signless(F.nanvl(name, F.lit(None).cast(kind))) if isinstance(kind, (T.DoubleType, T.FloatType)) else F.col(name)

    line_hash = F.xxhash64(*map(trimmed, RAW_BUSINESS_COLUMNS))
    shared = shared_hashes(raw.select(line_hash.alias("__hash")))
    alike = raw if shared is None else stored(rows_with_hash(raw, line_hash, shared), "alike")
    return raw.sparkSession.range(1).select(
        surplus_copies(alike).alias("exact_copies"),
        surplus_copies(alike.select(*RAW_BUSINESS_COLUMNS)).alias("business_copies"),
        surplus_copies(business_lines(alike)).alias("trimmed_copies"),
    )


def nonpositive_counts(raw: DataFrame) -> DataFrame:
    """Rows with quantity <= 0, sales <= 0, and either (null and NaN are never counted)."""
    q = F.col("quantity") <= 0
    s = F.col("sales") <= 0
    return raw.agg(
        F.count_if(q).cast("long").alias("quantity_nonpositive"),
        F.count_if(s).cast("long").alias("sales_nonpositive"),
        F.count_if(q | s).cast("long").alias("either_nonpositive"),
    )


def distributor_first_seen(raw: DataFrame) -> DataFrame:
    """Each trimmed distributor with its first arrival, its rows and its stored spellings."""
    rows = raw.select(
        strip_unicode("distributor").alias("distributor"),
        F.col("distributor").alias("stored"), "received_at", "source_file")
    agg = rows.groupBy("distributor").agg(
        F.min(F.struct("received_at", "source_file")).alias("first"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("stored").alias("__spellings"),
        F.max(F.col("stored").isNull().cast("int")).alias("__has_null"),
    )
    return agg.select(
        "distributor", F.col("first.received_at").alias("first_received_at"),
        F.col("first.source_file").alias("first_source_file"),
        F.col("raw_rows").cast("long"),
        (F.col("__spellings") + F.col("__has_null")).cast("long").alias("spellings"),
    ).orderBy("first_received_at", "distributor")


def distinct_values(df: DataFrame, col: str, order_by: str, n: int | None = None) -> DataFrame:
    """Distinct values of `col` in order of first appearance by `order_by`, optionally the first n."""
    firsts = df.groupBy(col).agg(F.min(order_by).alias("first_seen")).orderBy("first_seen", col)
    return firsts.limit(n) if n is not None else firsts


def dataset_summary(clean: DataFrame) -> DataFrame:
    """One-row summary of clean sales: size, total, date range, lists and distinct counts."""
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("sales").cast("double").alias("total_sales"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.sort_array(F.collect_set("sales_team")).alias("sales_teams"),
        F.countDistinct("sales_rep").cast("long").alias("num_reps"),
        F.countDistinct("distributor").cast("long").alias("num_distributors"),
        F.countDistinct("city").cast("long").alias("num_cities"),
        F.countDistinct("product_name").cast("long").alias("num_products"),
        F.countDistinct("product_class").cast("long").alias("num_classes"),
    )


# Star schema constraint checks: declared keys, NOT NULL columns, foreign keys, widths.

UNIQUE_COLUMNS = [
    ("fact_sales", "sale_id"), ("dim_distributor", "distributor_id"),
    ("dim_customer", "customer_id"), ("dim_product", "product_id"),
    ("dim_sales_rep", "rep_id"), ("dim_date", "date_id"),
    ("dim_distributor", "distributor_name"), ("dim_product", "product_name"),
    ("dim_sales_rep", "sales_rep"), ("dim_date", "full_date"),
]

NOT_NULL_COLUMNS = [
    ("dim_distributor", "distributor_id"), ("dim_distributor", "distributor_name"),
    ("dim_customer", "customer_id"), ("dim_customer", "customer_name"),
    ("dim_product", "product_id"), ("dim_product", "product_name"),
    ("dim_sales_rep", "rep_id"), ("dim_sales_rep", "sales_rep"),
    ("dim_date", "date_id"), ("dim_date", "full_date"),
    ("fact_sales", "sale_id"), ("fact_sales", "quantity"), ("fact_sales", "price"),
    ("fact_sales", "sales"),
]

# Declared VARCHAR widths of the dimension text columns.
TEXT_WIDTHS = [
    ("dim_distributor", "distributor_name", 100),
    ("dim_customer", "customer_name", 150), ("dim_customer", "city", 100),
    ("dim_customer", "country", 50), ("dim_customer", "channel", 50),
    ("dim_customer", "sub_channel", 50),
    ("dim_product", "product_name", 150), ("dim_product", "product_class", 50),
    ("dim_sales_rep", "sales_rep", 100), ("dim_sales_rep", "manager", 100),
    ("dim_sales_rep", "sales_team", 50),
    ("dim_date", "month_name", 20),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_violations(tables: dict[str, DataFrame], checks=UNIQUE_COLUMNS,
                      stored_names: dict[str, str] | None = None) -> DataFrame:
    """Non-null values held by more than one row of a key or unique column."""
    names = stored_names or {}
    parts = []
    for tbl, col in checks:
        counted = (tables[tbl].select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
                   .groupBy("v").agg(F.count(F.lit(1)).alias("occurrences"))
                   .filter(F.col("occurrences") > 1))
        parts.append(counted.select(
            F.lit(names.get(tbl, tbl)).alias("tbl"), F.lit(col).alias("column_name"),
            F.col("v").cast("string").alias("key_value"), F.col("occurrences").cast("long")))
    return _union(parts)


def not_null_violations(tables: dict[str, DataFrame], checks=NOT_NULL_COLUMNS,
                        stored_names: dict[str, str] | None = None) -> DataFrame:
    """Null count of every declared NOT NULL column, zero included (one pass per table)."""
    names = stored_names or {}
    by_table: dict[str, list[str]] = {}
    for tbl, col in checks:
        by_table.setdefault(tbl, []).append(col)
    parts = []
    for tbl, cols in by_table.items():
        a = tables[tbl].agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("long").alias("null_count"))
                            for i, c in enumerate(cols)])
        parts.append(a.select(F.explode(entries).alias("e")).select(
            F.lit(names.get(tbl, tbl)).alias("tbl"), "e.column_name", "e.null_count"))
    return _union(parts)


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per fact foreign key: null rows, rows pointing to no dimension id, and distinct such ids.

    Rows are counted per key value before the join, so a hot key crosses the
    shuffle as one row; the join then runs over distinct values only.
    """
    from salescope.schemas import FACT_KEYS
    parts = []
    for key, dim in FACT_KEYS.items():
        per_value = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        ids = dims[dim].select(F.col(key)).filter(F.col(key).isNotNull()).distinct() \
            .withColumn("__hit", F.lit(True))
        marked = per_value.join(ids, key, "left")
        orphan = F.col(key).isNotNull() & F.col("__hit").isNull()
        o = marked.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("__n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).cast("long").alias("orphan_values"))
        parts.append(o.select(F.lit(key).alias("fk_column"), "null_rows", "orphan_rows", "orphan_values"))
    return _union(parts)


def type_bound_violations(dims: dict[str, DataFrame], checks=TEXT_WIDTHS) -> DataFrame:
    """Text values longer than their declared width, counted in Unicode code points."""
    by_table: dict[str, list[tuple[str, int]]] = {}
    for tbl, col, width in checks:
        by_table.setdefault(tbl, []).append((col, width))
    parts = []
    for tbl, cols in by_table.items():
        aggs = []
        for i, (c, w) in enumerate(cols):
            aggs += [F.count_if(F.length(c) > w).alias(f"__t{i}"), F.max(F.length(c)).alias(f"__l{i}")]
        a = dims[tbl].agg(*aggs)
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("max_chars"),
                                     F.col(f"__t{i}").cast("long").alias("too_long"),
                                     F.col(f"__l{i}").cast("int").alias("longest"))
                            for i, (c, w) in enumerate(cols)])
        parts.append(a.select(F.explode(entries).alias("e")).select(
            F.lit(tbl).alias("tbl"), "e.column_name", F.col("e.max_chars").cast("int").alias("max_chars"),
            "e.too_long", "e.longest"))
    return _union(parts)


def rep_team_moves(clean: DataFrame) -> DataFrame:
    """Reps sold under more than one (manager, team): the warehouse keeps one
    rep member per combination, so these names repeat in the rep dimension.

    One row per such rep: the number of combinations, the teams in order of
    their first sale month, and the first and last month of each team span.
    """
    spans = clean.filter(F.col("sales_rep").isNotNull()).groupBy("sales_rep", "manager", "sales_team").agg(
        F.min("date").alias("first_month"), F.max("date").alias("last_month"))
    per_rep = spans.groupBy("sales_rep").agg(
        F.count(F.lit(1)).alias("combinations"),
        F.sort_array(F.collect_list(F.struct("first_month", "last_month", "sales_team", "manager")))
        .alias("spans"))
    return per_rep.filter(F.col("combinations") > 1).select(
        "sales_rep", F.col("combinations").cast("long"),
        F.transform("spans", lambda s: s["sales_team"]).alias("teams"),
        F.transform("spans", lambda s: s["first_month"]).alias("first_months"),
        F.transform("spans", lambda s: s["last_month"]).alias("last_months"),
    ).orderBy("sales_rep")


def arrival_lag_profile(raw: DataFrame) -> DataFrame:
    """How many whole months after its sale month each landed line arrived.

    One row per lag in months (null when the sale month is unknown): lines and
    distinct landing files with that lag. Late lines revise months the
    streaming totals already reported.
    """
    from salescope.functions.text import month_position
    month = month_position(strip_unicode("month"))
    sale = F.when(month > 0, F.make_date(F.col("year"), month, F.lit(1)))
    arrived = F.to_date(F.col("received_at"))
    lag = (F.year(arrived) * 12 + F.month(arrived)) - (F.year(sale) * 12 + F.month(sale))
    return raw.select(lag.cast("int").alias("lag_months"), "source_file").groupBy("lag_months").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("source_file").cast("long").alias("files"),
    ).orderBy(F.asc_nulls_last("lag_months"))
