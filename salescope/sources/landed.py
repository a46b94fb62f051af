"""Landed CSV extracts whose columns are found by the names in their headers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from salescope.functions.text import strip_unicode
from salescope.session import fresh_path
from salescope.sources.files import CSV_READ_OPTIONS

#: A field of a header line that has a comma put before it, quoted or not.
_FIELD = r',("(?:[^"]|"")*+"|[^",]*+)'


def _unquoted(text: Column) -> Column:
    """Without quotes and byte order mark. `replace` is far quicker than `translate` on text that holds neither."""
    return F.replace(F.replace(text, F.lit('"'), F.lit("")), F.lit("\ufeff"), F.lit(""))


def _spelled(text: Column) -> Column:
    """In lower case, with `_` for space and hyphen."""
    return F.replace(F.replace(F.lower(text), F.lit(" "), F.lit("_")), F.lit("-"), F.lit("_"))


def _named(header: Column) -> Column:
    """A header as a column name: outer white space, quotes and byte order mark off, `_` for space and hyphen."""
    return _spelled(strip_unicode(_unquoted(header)))


def _headers(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """(file, names, places) of each file's header, the line that holds all of `names`; `places` has their positions."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    # A line of data lacks the first of the names already, so most are never taken apart.
    likely = lines.where(reduce(Column.__and__, [_spelled(_unquoted(F.col("value"))).contains(n) for n in names]))
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(_FIELD), F.lit(1)), _named)
    found = likely.select("file", fields.alias("names")).where(F.size(F.array_except(F.lit(names), "names")) == 0)
    # Stored: one row a file, whose size the planner then knows when it joins them to all lines.
    target = fresh_path(spark, "landed", "headers")
    places = F.array(*[F.array_position("names", n).cast("int") for n in names])
    found.groupBy("file").agg(F.min("names").alias("names")).withColumn("places", places).write.parquet(target)
    return spark.read.parquet(target)


def read_landed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of `schema`, in its types, from header CSV files at `path`.

    Files may order their columns differently and hold others as well, but all need the same
    number. A file without one of the columns stops the job. An empty field is null; `""` is
    an empty text, and null in a column of numbers.
    """
    headers = _headers(spark, path, schema.fieldNames())
    width = headers.agg(F.max(F.size("names"))).first()[0]
    if width is None:
        raise ValueError(f"no header at {path} names all of {', '.join(schema.fieldNames())}")
    fields = [f"c{i}" for i in range(width)]
    lines = spark.read.options(**CSV_READ_OPTIONS | {"header": "false"}).schema(
        ", ".join(f"{c} string" for c in fields)).csv(path)
    values = lines.select(F.array(*fields).alias("values"), F.col("_metadata.file_path").alias("file"))
    missing = F.raise_error(F.concat(F.lit("a column is missing in the header of "), "file"))
    known = values.join(headers, "file", "left").withColumn("names", F.when(F.col("names").isNull(), missing).otherwise(F.col("names")))
    # Only a line that begins as its file's header does is compared with all of it.
    first = _named(F.element_at("values", 1)).eqNullSafe(F.element_at("names", 1))
    rows = known.where(~(first & (F.transform("values", _named) == F.col("names"))))

    def column(at: int, field) -> Column:
        value = F.element_at("values", F.element_at("places", at + 1))
        typed = value if isinstance(field.dataType, StringType) else F.when(value != "", value).cast(field.dataType)
        return typed.alias(field.name)
    return rows.select(*[column(i, f) for i, f in enumerate(schema.fields)])
