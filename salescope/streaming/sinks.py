"""Idempotent micro-batch sinks and their readers."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from salescope.sources.files import write_parquet
from salescope.sources.paths import path_exists

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, batch_col: str = BATCH_COL,
                inner_partitions: Sequence[str] = ()) -> None:
    """Replace the whole `batch_col=batch_id` folder of the table at `path` with `df`.

    A replayed batch leaves nothing of its first try, even if it now has no rows.
    `inner_partitions` adds partition columns inside the batch (for example the
    sale month), so readers can prune by them.
    """
    write_parquet(df, posixpath.join(path, f"{batch_col}={batch_id}"), list(inner_partitions))


def read_batches(spark: SparkSession, path: str, schema: StructType,
                 batch_col: str = BATCH_COL) -> DataFrame:
    """All batch partitions of a sink table (empty when nothing was written yet)."""
    full = StructType(list(schema.fields) + [StructField(batch_col, LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int, batch_col: str = BATCH_COL) -> DataFrame:
    """One batch of a sink table; only its own files are listed."""
    return spark.read.schema(schema).parquet(posixpath.join(path, f"{batch_col}={batch_id}"))
