"""Incremental merge of landed files into the star.

Each micro-batch of whole landing files is cleaned, deduplicated against every
line merged before, and upserted: new dimension tuples get ids above the
table's current maximum, existing ids never change, and each new clean line
adds one fact row. All tables are stored as `merge_batch=N` partitions, and
the list of merged landing files is written last as the batch's commit mark.
State is always read from committed batches other than the current one, so a
batch replayed after a failure recomputes and replaces exactly its own
partitions. A landing file may arrive in parts and in several batches: only the
comparison with lines merged before decides what is new.

Per-batch work follows the batch, not the history: seen lines are kept by sale
month and only the batch's months are read, and new ids start from small
per-batch high-water marks rather than from a scan of each table. Within those
months a line is first looked up by a stored 64-bit hash, so the usual batch
reads one narrow column of the history; whole lines are read only to settle
hash matches exactly.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.copies import without_copies
from salescope.functions.ids import with_dense_id
from salescope.operators import star as star_ops
from salescope.operators.cleaning import business_lines, is_active, type_clean_rows
from salescope.operators.star import DIMENSION_SPECS
from salescope.schemas import CLEAN_SCHEMA, DIMENSIONS, STAR_SCHEMAS
from salescope.session import stored
from salescope.sources.paths import path_exists
from salescope.streaming.ingest import raw_stream
from salescope.streaming.lines import PERIOD, SEEN_SCHEMA, batch_periods, in_periods, unseen_lines, with_line_keys
from salescope.streaming.sinks import read_batch, read_batches, write_batch

MERGE_COL = "merge_batch"
FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])
MARKS_SCHEMA = T.StructType([T.StructField("tbl", T.StringType()), T.StructField("max_id", T.LongType())])


def _member_schema(table: str) -> T.StructType:
    spec = DIMENSION_SPECS[table]
    by_name = {f.name: f for f in CLEAN_SCHEMA.fields}
    return T.StructType([T.StructField(spec.id_col, T.LongType())]
                        + [by_name[k] for k in spec.natural_key])


class StarMerger:
    """Folders of a merged star: members per dimension, fact, seen lines, merged files."""

    def __init__(self, spark: SparkSession, star_dir: str):
        self.spark = spark
        self.star_dir = star_dir

    def path(self, name: str) -> str:
        return posixpath.join(self.star_dir, name)

    def committed(self, other_than: int | None = None) -> DataFrame:
        """Merged files of committed batches, leaving out batch `other_than` (the one being redone)."""
        files = read_batches(self.spark, self.path("merged_files"), FILES_SCHEMA, MERGE_COL)
        if other_than is not None:
            files = files.filter(F.col(MERGE_COL) != other_than)
        return files

    def _state(self, name: str, schema: T.StructType, other_than: int | None = None) -> DataFrame:
        batches = self.committed(other_than).select(MERGE_COL).distinct()
        rows = read_batches(self.spark, self.path(name), schema, MERGE_COL)
        return rows.join(batches, MERGE_COL, "left_semi")

    def members(self, table: str, other_than: int | None = None) -> DataFrame:
        return self._state(table, _member_schema(table), other_than).drop(MERGE_COL)

    def fact(self, other_than: int | None = None) -> DataFrame:
        return self._state("fact_sales", STAR_SCHEMAS["fact_sales"], other_than).drop(MERGE_COL)

    def seen_lines(self, other_than: int | None = None,
                   periods: list[str] | None = None) -> DataFrame:
        """Lines merged before; with `periods`, only those of the given sale
        periods (see `salescope.streaming.lines`), read from their partitions alone."""
        rows = self._state("seen_lines", SEEN_SCHEMA, other_than)
        if periods is not None:
            rows = rows.filter(in_periods(periods))
        return rows.drop(MERGE_COL)

    def next_id(self, table: str, other_than: int) -> Column:
        """1 + the highest id of `table` over committed batches, from the per-batch
        high-water marks (one small row per batch and table, not the table itself)."""
        marks = self._state("id_marks", MARKS_SCHEMA, other_than).filter(F.col("tbl") == table)
        return marks.agg(F.coalesce(F.max("max_id"), F.lit(0)) + 1).scalar()

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one batch of landed rows; `batch_id` must be the same when the batch is redone."""
        spark = self.spark
        files = batch.select("source_file").distinct()
        candidates = with_line_keys(without_copies(business_lines(batch))[0])
        # Equal lines share their sale year and month, so only those months of the
        # history are read.
        seen = (self.seen_lines(batch_id, batch_periods(candidates))
                if path_exists(spark, self.path("seen_lines")) else None)
        new_lines, _, held = unseen_lines(candidates, seen)
        try:
            # Stored first and read back, so that they are found once. Nobody reads them before the commit mark.
            write_batch(new_lines, self.path("seen_lines"), batch_id, MERGE_COL, inner_partitions=(PERIOD,))
            new_lines = read_batch(spark, self.path("seen_lines"), SEEN_SCHEMA, batch_id, MERGE_COL)
            clean = stored(type_clean_rows(new_lines.filter(is_active())), "merge")
            members_all = {}
            for table in DIMENSIONS:
                spec = DIMENSION_SPECS[table]
                old = self.members(table, batch_id)
                start = self.next_id(table, batch_id)
                keys = clean.select(*spec.natural_key).distinct()
                kcond = [keys[k].eqNullSafe(old[k]) for k in spec.natural_key]
                added = with_dense_id(keys.join(old, kcond, "left_anti"), spec.id_col, start)
                added = added.select(spec.id_col, *spec.natural_key)
                write_batch(added, self.path(table), batch_id, MERGE_COL)
                members_all[table] = star_ops.sent_if_few(old.unionByName(
                    read_batches(spark, self.path(table), _member_schema(table), MERGE_COL)
                    .filter(F.col(MERGE_COL) == batch_id).drop(MERGE_COL)))
            fact_start = self.next_id("fact_sales", batch_id)
            write_batch(star_ops.fact_rows(clean, members_all, fact_start, clean_is_stored=True),
                        self.path("fact_sales"), batch_id, MERGE_COL)
            self._write_marks(batch_id)
            write_batch(files, self.path("merged_files"), batch_id, MERGE_COL)
        finally:
            for df in held:
                df.unpersist()

    def _write_marks(self, batch_id: int) -> None:
        """Record the highest id this batch wrote in each table (only its own partitions are read)."""
        sources = {t: (_member_schema(t), DIMENSION_SPECS[t].id_col) for t in DIMENSIONS}
        sources["fact_sales"] = (STAR_SCHEMAS["fact_sales"], "sale_id")
        marks = None
        for table, (schema, id_col) in sources.items():
            rows = read_batches(self.spark, self.path(table), schema, MERGE_COL)
            mark = (rows.filter(F.col(MERGE_COL) == batch_id).agg(F.max(id_col).alias("max_id"))
                    .select(F.lit(table).alias("tbl"), "max_id"))
            marks = mark if marks is None else marks.unionByName(mark)
        write_batch(marks.filter(F.col("max_id").isNotNull()), self.path("id_marks"), batch_id, MERGE_COL)

    def tables(self) -> dict[str, DataFrame]:
        """The committed star in warehouse form."""
        out = {t: star_ops.dimension_table(self.members(t), DIMENSION_SPECS[t]) for t in DIMENSIONS}
        out["fact_sales"] = self.fact()
        return out

    def row_counts(self) -> DataFrame:
        return star_ops.table_row_counts(self.tables())

    def batch_base(self, checkpoint: str) -> int:
        """Offset of a streaming query's batch ids in this star's merge numbering.

        Every checkpoint gets its own range, so two queries feeding one star
        never share a merge number.
        """
        path = self.path("feeds")
        schema = T.StructType([T.StructField("checkpoint", T.StringType()),
                               T.StructField("base", T.LongType())])
        known = (self.spark.read.schema(schema).parquet(path).collect()
                 if path_exists(self.spark, path) else [])
        for row in known:
            if row.checkpoint == checkpoint:
                return int(row.base)
        base = (len(known) + 1) << 40
        self.spark.createDataFrame([(checkpoint, base)], schema).coalesce(1) \
            .write.mode("append").parquet(path)
        return base


def start_star_merge(spark: SparkSession, source: str, star_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Merge landed files into the star at `star_dir` as they arrive."""
    merger = StarMerger(spark, star_dir)
    base = merger.batch_base(checkpoint)
    writer = (raw_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, batch_id: merger.merge_batch(df, base + batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 minutes")
    return writer.start()
