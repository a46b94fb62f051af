"""Parquet and header-CSV sinks and sources.

CSV follows the common desktop dialect: comma separated, one header line,
fields quoted with `"` when needed and inner quotes doubled, null as an empty
unquoted field and the empty string as `""`. Padding is kept on write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions whose files a task keeps open at once: five years of months.
MOST_OPEN = 64
#: Rows of a CSV file, at most: about 100 MB of sales lines.
ROWS_PER_CSV_FILE = 400_000

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# On read Spark maps a field equal to `nullValue` to null after unquoting, so
# `nullValue=""` would turn the quoted empty string into null too. The reader
# therefore names a character that never occurs as its null token: an empty
# unquoted field then still reads as null, and `""` reads as the empty string.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at `path`. A task of a partitioned write keeps the files of some
    partitions open at once, and sorts its rows only if they belong to more than these."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if not partition_by:
        return writer.parquet(path)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_KEY)
    conf.set(OPEN_FILES_KEY, max(int(before), MOST_OPEN))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(OPEN_FILES_KEY, before)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at `path`.

    A file whose fields may hold line breaks is read by one task, so a task that writes many
    rows deals them over several files.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed read of a header CSV folder written by `write_csv` or a desktop tool."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_raw_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Header CSV with inferred types, as an extract first lands (inference reads the data twice)."""
    df = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
    if null_tokens:
        df = df.select(*[F.when(F.col(c).cast("string").isin(list(null_tokens)), None)
                         .otherwise(F.col(c)).alias(c) for c in df.columns])
    return df


def read_dated_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed CSV read that takes dates as text first, so that anything but yyyy-MM-dd stops the job."""
    dates = [f.name for f in schema if isinstance(f.dataType, DateType)]
    as_text = StructType([StructField(f.name, StringType()) if f.name in dates else f for f in schema])
    return read_csv(spark, path, as_text).withColumns({c: F.to_date(c, "yyyy-MM-dd") for c in dates})
