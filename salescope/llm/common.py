"""Shared pieces: table access, stored intermediate results, Arrow text batches."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from salescope.session import ensure_checkpoint_dir
from salescope.sources.tables import read_table

#: A word: a run of characters other than the space and the ASCII controls tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files, under the cluster's shared checkpoint folder."""
    return posixpath.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` once to shared storage and read it back.

    Later steps then neither repeat the work nor depend on any executor that did it, and
    the planner knows the table's true size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The UTF-8 bytes of a text column, without decoding them."""
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        return column.cast(pa.large_binary()).to_pylist()
    return column.cast(pa.binary()).to_pylist()


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each batch with the number of its first row; no two rows of a job share a number.

    A task run again numbers its rows as before.
    """
    row = TaskContext.get().partitionId() << 36
    for batch in batches:
        yield row, batch
        row += batch.num_rows


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a step makes of one stays small.

    A Python worker outlives its task, so at the end it gives back what Arrow still holds.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first `keys` columns, as tables that end where a group does.

    With each table come the positions at which its groups start, and its length at the end.
    The keys are numbers without nulls.
    """
    def starts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        columns = [rows.column(k).to_numpy() for k in range(keys)]
        return np.flatnonzero(np.r_[True, np.any([np.diff(c) != 0 for c in columns], axis=0)])

    def first(rows: pa.RecordBatch) -> list:
        return [rows.column(k)[0] for k in range(keys)]

    held: list[pa.RecordBatch] = []  # rows of the group that may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(starts(pa.table(batch.columns[:keys], names=batch.schema.names[:keys]))[-1])
        if held and not last and first(held[0]) == first(batch):
            held.append(batch)
            continue
        done = pa.Table.from_batches([*held, batch.slice(0, last)])
        if done.num_rows:
            yield done, np.r_[starts(done), done.num_rows]
        held = [batch.slice(last)]
    if held:
        done = pa.Table.from_batches(held)
        yield done, np.r_[starts(done), done.num_rows]
