"""Exact deduplication of landed lines across micro-batches.

A line is new when no earlier batch held an equal line (null equal to null).
Earlier lines are kept as a table in shared storage, partitioned by sale
period (year and month) and batch, so a batch reads only its own months, and within them
first only a stored 64-bit hash of each line. Whole lines are read only to
settle hash matches exactly. Each batch drops its own copies first, and only lines that
share a hash are shuffled for that (see `salescope.functions.copies`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.copies import without_copies
from salescope.schemas import RAW_BUSINESS_COLUMNS, RAW_BUSINESS_SCHEMA
from salescope.sources.paths import path_exists
from salescope.streaming.sinks import BATCH_COL, read_batch, read_batches, write_batch

LINE_HASH = "line_hash"
# Partition key of stored lines: the sale (year, month) as text that keeps null
# and the empty string apart (Spark stores an empty partition value as null).
PERIOD = "sale_period"
SEEN_SCHEMA = T.StructType(list(RAW_BUSINESS_SCHEMA.fields) + [
    T.StructField(LINE_HASH, T.LongType()), T.StructField(PERIOD, T.StringType())])


def line_hash() -> Column:
    """64-bit hash of a line's 18 business columns.

    Lines equal under null-safe equality hash equal (0.0 and -0.0 are made one
    value first). Different lines may collide, so a hash match is only a
    candidate for equality, never a proof of it.
    """
    parts = []
    for field in RAW_BUSINESS_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        parts.append(c)
    return F.xxhash64(*parts)


def sale_period() -> Column:
    """`<year>_m<month>`, with `~` for a null year or month: one value per
    (year, month) pair, never empty, so it survives as a partition value."""
    year = F.coalesce(F.col("year").cast("string"), F.lit("~"))
    month = F.coalesce(F.concat(F.lit("m"), F.col("month")), F.lit("~"))
    return F.concat(year, F.lit("_"), month)


def with_line_keys(lines: DataFrame) -> DataFrame:
    """Lines with their hash and sale period, the keys the line log stores them by."""
    return lines.withColumns({LINE_HASH: line_hash(), PERIOD: sale_period()})


def batch_periods(lines: DataFrame) -> list[str]:
    """Distinct sale periods of a batch's keyed lines: a short list, bounded by the calendar."""
    return [r[0] for r in lines.select(PERIOD).distinct().collect()]


def in_periods(periods: list[str]) -> Column:
    """Rows of the given sale periods; a partition filter on stored lines."""
    return F.col(PERIOD).isin(periods) if periods else F.lit(False)


def unseen_lines(candidates: DataFrame, seen: DataFrame | None) -> tuple[DataFrame, DataFrame | None, list[DataFrame]]:
    """Candidates equal to no seen line (null equal to null), those equal to one (None if there are
    none), and the persisted intermediates the caller unpersists when done.

    Both inputs carry the line keys; `seen` is None when nothing was stored yet.
    Candidates whose hash no seen line has are new without further reading;
    only this column of the history is scanned. The few whose hash matches
    (re-sent lines, or collisions) are compared column by column against the
    seen lines of the same hash.
    """
    if seen is None:
        return candidates, None, []
    hashes = seen.select(LINE_HASH).distinct().withColumn("__hit", F.lit(True))
    flagged = candidates.join(hashes, LINE_HASH, "left").persist()
    new = flagged.filter(F.col("__hit").isNull()).drop("__hit")
    matched = flagged.filter(F.col("__hit")).drop("__hit")
    if matched.isEmpty():
        return new, None, [flagged]
    cond = [F.col(f"n.{LINE_HASH}") == F.col(f"s.{LINE_HASH}")] + [
        F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in RAW_BUSINESS_COLUMNS]
    collided, resent = (matched.alias("n").join(seen.alias("s"), cond, how) for how in ("left_anti", "left_semi"))
    return new.unionByName(collided), resent, [flagged]


class LineLog:
    """Lines kept by earlier batches of one streaming query, at `path`.

    Batch ids are the query's own, which only grow and are replayed unchanged
    after a failure; the lines of batch n are those of batches before n, so a
    replayed batch recomputes the same new lines and rewrites its own partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def before(self, batch_id: int, periods: list[str]) -> DataFrame | None:
        """Stored lines of earlier batches in the given sale periods; None before the first store."""
        if not path_exists(self.spark, self.path):
            return None
        rows = read_batches(self.spark, self.path, SEEN_SCHEMA)
        return rows.filter((F.col(BATCH_COL) < batch_id) & in_periods(periods)).drop(BATCH_COL)

    def first_seen(self, lines: DataFrame, batch_id: int) -> "NewLines":
        """Lines of this batch (18 trimmed business columns) that no earlier batch held."""
        return self.split(without_copies(lines)[0], batch_id)

    def split(self, lines: DataFrame, batch_id: int) -> "NewLines":
        """As `first_seen`, for lines without copies, which may have further columns."""
        keyed = with_line_keys(lines)
        new, resent, held = unseen_lines(keyed, self.before(batch_id, batch_periods(keyed)))
        return NewLines(self, batch_id, new, resent, held)


class NewLines:
    """A batch's new lines (with their line keys), and those that earlier batches held, if any.

    Record them first: from then on `lines` reads what was stored instead of finding them anew.
    """

    def __init__(self, log: LineLog, batch_id: int, lines: DataFrame, resent: DataFrame | None, held: list[DataFrame]):
        self.log = log
        self.batch_id = batch_id
        self.lines = lines
        self.resent = resent
        self.held = held

    def record(self) -> None:
        """Store the new lines as this batch's part of the log."""
        schema = self.lines.schema
        write_batch(self.lines, self.log.path, self.batch_id, inner_partitions=(PERIOD,))
        self.lines = read_batch(self.log.spark, self.log.path, schema, self.batch_id)

    def release(self) -> None:
        for df in self.held:
            df.unpersist()
