"""Streaming cleaning, monthly totals and landing-line deduplication.

Each job reads landed extract files as a stream and deduplicates lines across
every batch it has seen, restarts included. Nothing is dropped for arriving
late: there is no watermark, so every distinct line is remembered.

Seen lines are kept as a table in shared storage (`salescope.streaming.lines`):
each batch drops its own copies by hashes of lines and
reads only a hash column of the months it touches.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.copies import merged
from salescope.operators.cleaning import (business_lines, is_active, is_inactive, nan_to_null,
                                          trim_strings, type_clean_rows)
from salescope.schemas import CLEAN_SCHEMA, RAW_BUSINESS_COLUMNS, RAW_BUSINESS_SCHEMA, RAW_SCHEMA
from salescope.sources.paths import stream_source_path
from salescope.streaming.lines import LineLog, line_hash
from salescope.streaming.sinks import read_batches, write_batch


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
# Exact sum of clean sales (decimal(12,2)) over any number of lines in a month.
MONTHLY_SUM_TYPE = T.DecimalType(22, 2)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (executor disk, incremental checkpoints)
    unless the session already names a state store. Deduplication without a
    watermark keeps every distinct line, which outgrows executor memory.

    RocksDB state also commits by changelog unless the session says otherwise:
    a batch then uploads only its own changes, not a snapshot of all state.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    if spark.conf.get(CHANGELOG_KEY, None) is None:
        spark.conf.set(CHANGELOG_KEY, "true")


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed extract files (Parquet, raw schema) as a stream, oldest files first."""
    use_disk_state(spark)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, source))


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_clean_ingest(spark: SparkSession, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep `out_dir/clean_sales` and `out_dir/quarantine` current from arriving lines.

    A line equal to any line of an earlier batch, or to another line of its
    own batch, is dropped (see `salescope.streaming.lines`); an unknown month
    name in an active line stops the query. Each batch writes its own
    `batch_id` partitions, so a replayed batch replaces exactly its output.
    """
    clean_path = posixpath.join(out_dir, "clean_sales")
    quarantine_path = posixpath.join(out_dir, "quarantine")
    log = LineLog(spark, posixpath.join(out_dir, "_lines"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = log.first_seen(business_lines(batch), batch_id)
        try:
            new.record()
            write_batch(type_clean_rows(new.lines.filter(is_active())), clean_path, batch_id)
            write_batch(new.lines.filter(is_inactive()).select(*RAW_BUSINESS_COLUMNS),
                        quarantine_path, batch_id)
        finally:
            new.release()

    writer = raw_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(sink)
    return _run(writer, posixpath.join(out_dir, "_checkpoint"), once)


def read_clean_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, posixpath.join(out_dir, "clean_sales"), CLEAN_SCHEMA) \
        .select(*CLEAN_SCHEMA.fieldNames())


MONTHLY_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month_num", T.IntegerType()),
    T.StructField("num_transactions", T.LongType()), T.StructField("total_sales", MONTHLY_SUM_TYPE),
])


def start_monthly_sales(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Running clean-sales totals per sale month; a late line revises its own month.

    Each batch records, per sale month, the count and exact decimal sum of the
    clean lines it saw first; a month's total is the sum over batches, so a
    late line adds to the month it was sold in, however late it lands.
    """
    path = posixpath.join(out_dir, "monthly_changes")
    log = LineLog(spark, posixpath.join(out_dir, "_lines"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = log.first_seen(business_lines(batch), batch_id)
        try:
            new.record()
            clean = type_clean_rows(new.lines.filter(is_active()))
            deltas = clean.groupBy("year", "month_num").agg(
                F.count(F.lit(1)).cast("long").alias("num_transactions"),
                F.sum("sales").cast(MONTHLY_SUM_TYPE).alias("total_sales"))
            write_batch(deltas, path, batch_id)
        finally:
            new.release()

    writer = raw_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(sink)
    return _run(writer, posixpath.join(out_dir, "_checkpoint"), once)


def read_monthly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals per sale month: the sum of every batch's additions."""
    log = read_batches(spark, posixpath.join(out_dir, "monthly_changes"), MONTHLY_SCHEMA)
    return (log.groupBy("year", "month_num")
            .agg(F.sum("num_transactions").cast("long").alias("num_transactions"),
                 F.sum("total_sales").cast("double").alias("total_sales"))
            .orderBy("year", "month_num"))


LANDING_SCHEMA = T.StructType(list(RAW_BUSINESS_SCHEMA.fields) + [
    T.StructField("first_received_at", T.TimestampType()), T.StructField("copies", T.LongType())])


def start_dedup_landing(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """One entry per distinct trimmed line with its first arrival and number of copies.

    A line is written to `out_dir/lines` by the first batch that holds it, and only there.
    Batches that bring it again add their arrivals and copies to `out_dir/resent`.
    """
    log = LineLog(spark, posixpath.join(out_dir, "lines"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = log.split(_merged_arrivals(_lines_with_arrival(batch).select(
            *RAW_BUSINESS_COLUMNS, F.col("received_at").alias("first_received_at"),
            F.lit(1).cast("long").alias("copies"))), batch_id)
        try:
            new.record()
            resent = new.lines.limit(0) if new.resent is None else new.resent
            write_batch(resent.select(*LANDING_SCHEMA.fieldNames()), posixpath.join(out_dir, "resent"), batch_id)
        finally:
            new.release()

    writer = raw_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(sink)
    return _run(writer, posixpath.join(out_dir, "_checkpoint"), once)


def _merged_arrivals(lines: DataFrame) -> DataFrame:
    """Each distinct line once, with the earliest arrival and all copies of those equal to it."""
    return merged(lines, line_hash(), RAW_BUSINESS_COLUMNS,
                  {"first_received_at": F.min("first_received_at"), "copies": F.sum("copies")})


def _lines_with_arrival(raw: DataFrame) -> DataFrame:
    """Trimmed business columns (NaN as null) plus the arrival time."""
    return trim_strings(nan_to_null(raw.select(*RAW_BUSINESS_COLUMNS, "received_at")))


def read_dedup_landing(spark: SparkSession, out_dir: str) -> DataFrame:
    lines, resent = (read_batches(spark, posixpath.join(out_dir, t), LANDING_SCHEMA).select(*LANDING_SCHEMA.fieldNames())
                     for t in ("lines", "resent"))
    return lines if resent.isEmpty() else _merged_arrivals(lines.unionByName(resent))
