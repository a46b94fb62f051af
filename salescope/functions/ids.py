"""Dense numbering and ranking without funnelling rows through one task.

A global `row_number()` or `rank()` window moves every row into a single
partition. These helpers number and rank in parallel instead: rows are frozen
into partitions with a reliable checkpoint, each partition is counted (one
small row per partition), and running offsets of those counts turn
per-partition positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import checkpoint

_PID = "__pid"
_POS = "__pos"


def with_dense_id(df: DataFrame, id_col: str, start: Column | int = 1) -> DataFrame:
    """Add `id_col` holding start, start+1, ..., start+N-1, each used once, in no set order.

    `start` may be a literal or a scalar-subquery column (for appending to an
    existing table). Positions are taken per input partition, so rows are checkpointed
    first; `with_file_row_number` numbers stored files without that.
    """
    positioned = df.select("*", F.spark_partition_id().alias(_PID),
                           F.monotonically_increasing_id().alias(_POS))
    frozen = checkpoint(positioned)
    # monotonically_increasing_id = partition index << 33 | position in partition
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    counts = frozen.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the partition count bounds this window's input.
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    start_col = F.lit(start) if isinstance(start, int) else start
    out = frozen.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (start_col + F.col("__off") + local).cast("long"))
    return out.drop(_PID, _POS, "__off")


def with_file_row_number(scan: DataFrame, id_col: str, start: Column | int = 1) -> DataFrame:
    """Add `id_col` holding start, start+1, ... to a plain scan of stored Parquet files.

    Rows are numbered by file and position in it, which stay the same however a scan is
    split into tasks, so a scan that is repeated after losing executors numbers alike.
    """
    at = scan.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias(_POS))
    files = at.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    # One row per file: their number bounds this window's input and the table sent to all tasks.
    before = F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("__file", F.coalesce(before, F.lit(0)).alias("__off"))
    first = F.lit(start) if isinstance(start, int) else start
    return at.join(F.broadcast(offsets), "__file").withColumn(
        id_col, (first + F.col("__off") + F.col(_POS)).cast("long")).drop("__file", _POS, "__off")


def rank_desc(df: DataFrame, value: str, out: str, partition_by: Sequence[str] = (),
              descending: bool = True) -> DataFrame:
    """SQL RANK(): 1 + the rows of the same group with a strictly better value.

    Ties share a rank and the next rank is skipped; a null value gets a null
    rank. Groups given by `partition_by` compare null equal to null. Rows are
    range-partitioned on (group, value), so equal keys share a partition and a large
    group spreads over many tasks, and per-partition offsets make the local ranks global.
    """
    keys = list(partition_by)
    spark = df.sparkSession
    val = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()

    def rank_if_valued(r: Column) -> Column:
        return F.when(F.col(value).isNotNull(), r.cast("int"))

    frozen = checkpoint(df)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [val]
    ranged = checkpoint(frozen.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()))
    counts = ranged.groupBy(_PID, *keys).agg(F.count(value).alias("__n"))
    # Rows of this table: at most partitions + groups; per group at most the partitions it spans.
    grp = Window.partitionBy(*keys).orderBy(_PID) if keys else Window.orderBy(_PID)
    offsets = counts.select(
        _PID, *keys,
        F.coalesce(F.sum("__n").over(grp.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    local = ranged.withColumn(
        "__r", F.rank().over(Window.partitionBy(_PID, *keys).orderBy(val)))
    cond = [local[_PID] == offsets[_PID]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    joined = local.join(offsets, cond, "inner").select(local["*"], offsets["__off"])
    return joined.withColumn(out, rank_if_valued(F.col("__r") + F.col("__off"))).drop(_PID, "__r", "__off")
