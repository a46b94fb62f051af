"""Exact deduplication by naming blocks instead of comparing or hashing texts.

Every text is cut into blocks of a fixed number of bytes. Sorting the blocks gives equal
blocks one integer name and different blocks different ones. Adjacent names are then paired
and the pairs named in the same way, which halves a text's names each round, until every
text has a single name. Two texts of as many blocks have the same last name exactly when
they are equal: no step relies on a hash being free of collisions.

A block or pair that millions of texts share does not meet in one task once for each text.
Every batch of rows sends each of its distinct symbols once, with a slot number, and gets
one name back for it; the texts themselves only ever meet the names of their own batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from salescope.llm.common import in_parts, numbered, stored, text_bytes

BLOCK_BYTES = 8192
#: Groups with more than one in so many rows count as large.
LARGE_SHARE = 10_000

# A row is either a symbol of a batch (slot, symbol) or a text of it (row, slots).
_STATE = ("batch long, slot int, symbol binary, row long, sha256 string, blocks int, "
          "slots array<int>")
_NAMED = ("batch long, slot int, name long, row long, sha256 string, blocks int, "
          "slots array<int>")
_STATE_ARROW = pa.schema([
    ("batch", pa.int64()), ("slot", pa.int32()), ("symbol", pa.binary()), ("row", pa.int64()),
    ("sha256", pa.string()), ("blocks", pa.int32()), ("slots", pa.list_(pa.int32()))])


def _emit(batch: int, symbols: dict[bytes, int], texts: list[tuple], id_field: pa.Field,
          ids: list) -> pa.RecordBatch:
    """Rows of one batch: its distinct symbols, then its texts."""
    n, m = len(symbols), len(texts)
    rows, shas, blocks, slots = (list(c) for c in zip(*texts)) if texts else ([], [], [], [])
    columns = [
        pa.array([batch] * (n + m), pa.int64()),
        pa.array([*range(n), *[None] * m], pa.int32()),
        pa.array([*symbols, *[None] * m], pa.binary()),
        pa.array([*[None] * n, *rows], pa.int64()),
        pa.array([*[None] * n, *shas], pa.string()),
        pa.array([*[None] * n, *blocks], pa.int32()),
        pa.array([*[None] * n, *slots], pa.list_(pa.int32())),
        pa.array([*[None] * n, *ids], id_field.type)]
    return pa.RecordBatch.from_arrays(columns, schema=_STATE_ARROW.append(id_field))


def _cut(block_bytes: int, id_field: pa.Field):
    """Texts into slots of their batch's distinct blocks; an empty text has one empty block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, batch in numbered(in_parts(batches, 2000)):
            symbols: dict[bytes, int] = {}
            texts = []
            for i, text in enumerate(text_bytes(batch.column(1))):
                text = text or b""
                slots = [symbols.setdefault(text[k:k + block_bytes], len(symbols))
                         for k in range(0, max(len(text), 1), block_bytes)]
                texts.append((first + i, hashlib.sha256(text).hexdigest(), len(slots), slots))
            yield _emit(first, symbols, texts, id_field, batch.column(0).to_pylist())
    return run


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted symbols of a partition; the partition's number keeps names apart."""
    name, last = TaskContext.get().partitionId() << 40, None
    for batch in batches:
        names = []
        for symbol in batch.column("symbol").to_pylist():
            if symbol is not None and symbol != last:
                name, last = name + 1, symbol
            names.append(None if symbol is None else name)
        at = batch.schema.get_field_index("symbol")
        yield batch.set_column(at, pa.field("name", pa.int64()), pa.array(names, pa.int64()))


def _by_batch(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Texts of one batch at a time, with their names in place of slots.

    Rows arrive by batch, its symbols before its texts.
    """
    current, names, texts = None, {}, []
    for part in parts:
        for batch, slot, name, row, sha, blocks, slots, own in zip(*(c.to_pylist() for c in part.columns)):
            if batch != current:
                if texts:
                    yield current, texts
                current, names, texts = batch, {}, []
            if slot is not None:
                names[slot] = name
            else:
                texts.append((row, sha, blocks, [names[s] for s in slots], own))
    if texts:
        yield current, texts


def _pair(id_field: pa.Field):
    """Make pairs of adjacent names the next symbols; an odd last name stands alone."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _by_batch(parts):
            symbols: dict[bytes, int] = {}
            paired = [(row, sha, blocks, [
                symbols.setdefault(b"".join(n.to_bytes(8, "big") for n in names[k:k + 2]), len(symbols))
                for k in range(0, len(names), 2)]) for row, sha, blocks, names, _ in texts]
            yield _emit(batch, symbols, paired, id_field, [t[-1] for t in texts])
    return run


def _finish(id_field: pa.Field):
    """One row per text with the single name it has left."""
    fields = pa.schema([("row", pa.int64()), ("sha256", pa.string()), ("blocks", pa.int32()),
                        ("name", pa.int64()), id_field])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _by_batch(parts):
            rows, shas, blocks, names, ids = zip(*texts)
            columns = [rows, shas, blocks, [n[0] for n in names], ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)
    return run


def text_names(docs: DataFrame, id_col: str, text_col: str,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of `docs`: row, sha256, blocks, name, id.

    Equal texts, and only those, have equal (blocks, name). A null text counts as empty.
    `row` numbers the rows, so that repeated rows stay apart.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType
    id_field = pa.field("id", to_arrow_type(kind))
    longest = docs.agg(F.max(F.octet_length(F.col(text_col)))).first()[0] or 0
    halvings = (max(1, -(-longest // block_bytes)) - 1).bit_length()
    state = source.mapInArrow(_cut(block_bytes, id_field), f"{_STATE}, id {kind.simpleString()}")
    by_symbol = F.when(F.col("slot").isNotNull(), F.xxhash64("symbol")).otherwise(F.xxhash64("row"))
    for left in range(halvings, -1, -1):
        named = (state.repartition(by_symbol).sortWithinPartitions("symbol")
                 .mapInArrow(_name, f"{_NAMED}, id {kind.simpleString()}"))
        together = named.repartition("batch").sortWithinPartitions(
            "batch", F.col("slot").asc_nulls_last())
        if left:
            state = together.mapInArrow(_pair(id_field), f"{_STATE}, id {kind.simpleString()}")
    return together.mapInArrow(_finish(id_field), "row long, sha256 string, blocks int, name long, "
                                                  f"id {kind.simpleString()}")


def _with_groups(names: DataFrame, groups: DataFrame) -> DataFrame:
    """Each text with its group's columns; the rows of a large group stay in the tasks they are in.

    At most LARGE_SHARE groups hold more than one in LARGE_SHARE of all rows, so these can be
    sent to every task. All other groups are too small to weigh on one.
    """
    keys = ["blocks", "name"]
    groups = stored(groups, "text-groups")
    total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.broadcast(groups.where(F.col("n") * LARGE_SHARE > total))
    rest = names.join(large.select(*keys), keys, "left_anti")
    return names.join(large, keys).unionByName(rest.join(groups, keys))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of `docs`: id_col, keep_id, group_size, kept, text_sha256.

    Of equal texts, the row with the largest id stays; of rows that repeat that id, one. A
    null text equals an empty one; a null id sorts below all others. No rows give no rows.
    """
    names = stored(text_names(docs, id_col, text_col, block_bytes), "text-names")
    best = F.max(F.struct("id", "row"))
    groups = names.groupBy("blocks", "name").agg(best.alias("best"), F.count(F.lit(1)).alias("n"))
    return _with_groups(names, groups).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha256").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps, one for each distinct text."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("__id"), F.col("text_sha256").alias("__sha"))
    sha = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    marked = docs.withColumn("__sha", sha)
    same = marked[id_col].eqNullSafe(kept["__id"]) & (marked["__sha"] == kept["__sha"])
    return (marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__sha"]).drop("__sha"))
