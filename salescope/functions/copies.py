"""Copies of equal rows, counted without moving the rows that have none.

Grouping a wide table by all its columns sends every row through a shuffle. Here only a
64-bit hash of each row crosses it. A row whose hash no other row has is the only one of its
kind; just the rows that share a hash are grouped by all columns, so results are exact
whatever hashes collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.session import stored

_HASH = "__hash"
#: Shared hashes that are sent to every task, at most. With more of them, all rows are grouped.
MOST_SHARED = 4_000_000


def signless(number: Column) -> Column:
    """-0.0 as 0.0, which Spark takes for equal when it groups but not when it hashes."""
    return F.when(number == 0, F.lit(0.0)).otherwise(number)


def shared_hashes(hashes: DataFrame) -> DataFrame | None:
    """Values of the only column that occur more than once; None if they are too many to send to every task."""
    name = hashes.columns[0]
    shared = stored(hashes.groupBy(name).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(name), "copies")
    return shared if shared.count() <= MOST_SHARED else None


def rows_with_hash(df: DataFrame, row_hash: Column, hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose hash is among `hashes`, or with `left_anti` the others."""
    name = hashes.columns[0]
    return df.withColumn(name, row_hash).join(F.broadcast(hashes), name, how).select(*df.columns)


def merged(rows: DataFrame, row_hash: Column, keys: list[str], values: dict[str, Column]) -> DataFrame:
    """`rows` with those equal in `keys` (null equal to null) made one, whose other columns are the aggregates `values`.

    `row_hash` is equal for equal keys. `rows` is read more than once.
    """
    shared = shared_hashes(rows.select(row_hash.alias(_HASH)))
    several = rows if shared is None else rows_with_hash(rows, row_hash, shared)
    one = stored(several.groupBy(*keys).agg(*[v.alias(c) for c, v in values.items()]), "copies").select(*rows.columns)
    return one if shared is None else one.unionByName(rows_with_hash(rows, row_hash, shared, "left_anti"))


def without_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct row once (null equal to null); and, stored, the rows that have copies, with their number in `copies`.

    `rows` is read more than once. With very many copies the second table holds rows of one copy too.
    """
    rows = rows.select(*[signless(F.col(f.name)).cast(f.dataType).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                         else F.col(f.name) for f in rows.schema.fields])
    row_hash = F.xxhash64(*rows.columns)
    shared = shared_hashes(rows.select(row_hash.alias(_HASH)))
    several = rows if shared is None else rows_with_hash(rows, row_hash, shared)
    counted = stored(several.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")), "copies")
    distinct = counted.drop("copies")
    if shared is not None:
        distinct = distinct.unionByName(rows_with_hash(rows, row_hash, shared, "left_anti"))
    return distinct, counted
