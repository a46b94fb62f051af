"""Near-duplicate detection by the share of word shingles that two texts have in common.

A text's signature holds, for each of SIZE hash functions, one byte of the smallest hash
among its shingles; two signatures agree at a place about as often as their texts share
shingles. Texts that link differ in at most MAX_DIFFERENT places, but for about six links in
a million at the lowest similarity that counts.

All signatures that close are found by an index. Cut into chunks, a signature that differs
from another in few places has a chunk with at most one difference, or else the differences
would add up to more. So signatures meet on what is left of each chunk when one place is
taken out, for every place. What met forms groups, and within these the full sets of
shingles decide; only the texts of such groups are read again for that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salescope.llm.common import in_parts, numbered, stored, text_bytes, whole_groups
from salescope.llm.components import connected_components

SIZE = 40
MAX_DIFFERENT = 17
#: With this many chunks, one of them has a difference at most.
CHUNKS = np.array_split(np.arange(SIZE), (MAX_DIFFERENT + 2) // 2)
#: Signatures, and shingles, that one task compares at once; larger groups are compared in pairs of parts.
PART_SIGNATURES = 20_000
PART_SHINGLES = 4_000_000
_SKETCH = "row long, id {}, text_hash long, n_shingles long, name binary, signature binary"
_ODD = np.random.default_rng(11).integers(0, 1 << 64, (SIZE, 2), np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None, shingle_words: int = 3) -> np.ndarray:
    """The sorted distinct shingles of a whole text, each as its 64-bit hash; A-Z count as lower case."""
    words = (text or b"").lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    return np.unique(np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles)), np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of SIZE bytes for each set; no set may be empty."""
    hashes = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), SIZE), np.uint8)
    for k, (flip, times) in enumerate(_ODD):
        found[:, k] = np.minimum.reduceat((hashes ^ flip) * times, starts) >> np.uint64(20) & np.uint64(255)
    return found


def _sketches(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, batch in numbered(in_parts(batches)):
            sets = [shingle_set(t, shingle_words) for t in text_bytes(batch.column(2))]
            full = [s for s in sets if len(s)]
            signed = iter(signatures(full) if full else ())
            yield pa.RecordBatch.from_arrays([
                pa.array(range(first, first + len(sets)), pa.int64()), batch.column(0), batch.column(1),
                pa.array(map(len, sets), pa.int64()),
                pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["row", "id", "text_hash", "n_shingles", "name", "signature"])
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every way a signature can meet another: a chunk without one of its places, as one number."""
    for batch in in_parts(batches, 5000):
        found = _bytes(batch.column(1), SIZE).astype(np.int64)
        keys, way = [], 0
        for chunk in CHUNKS:
            for left_out in chunk:
                key = np.full(len(found), way)
                for place in chunk[chunk != left_out]:
                    key = key << 8 | found[:, place]
                keys.append(key)
                way += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.tile(batch.column(0).to_numpy(), way))], ["key", "row"])


def _bytes(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _spread(members: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """Rows of groups with two or more, with `low` and `high`.

    Rows with equal group, low and high meet in one task. A group above `most` is cut into
    parts, and each two parts meet, so every two of its rows do.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("__n"), F.sum(weight).alias("__size")).where("__n > 1")
    parts = F.ceil(F.col("__size") / most).cast("int")
    own = F.pmod(F.xxhash64("row"), F.col("__parts")).cast("int")
    others = F.when(F.col("__parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("__parts") - 1), F.col("__own")))
    return members.join(sizes.select(group, parts.alias("__parts")), group).withColumn("__own", own).withColumn(
        "__other", F.explode(others)).withColumns(
        {"low": F.least("__own", "__other"), "high": F.greatest("__own", "__other")}).drop("__parts", "__own", "__other")


def _reached(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that connect what is linked, one fewer than a class has members.

    Members leave as they are reached, so a dense class takes few comparisons and never all
    its pairs. `near` picks those of the rest that link to one.
    """
    rest = np.arange(count)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            found = near(one, rest)
            yield from ((one, other) for other in found)
            reached.extend(found)
            rest = np.setdiff1d(rest, found, assume_unique=True)


def _close(signed: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    return lambda one, rest: rest[(signed[rest] != signed[one]).sum(axis=1) <= MAX_DIFFERENT]


def _similar(signed: np.ndarray, sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Those with intersection / union >= percent / 100, of those with close signatures."""
    close, sizes = _close(signed), np.array([len(s) for s in sets])

    def near(one: int, rest: np.ndarray) -> np.ndarray:
        rest = close(one, rest)
        rest = rest[100 * np.minimum(sizes[rest], sizes[one]) >= percent * np.maximum(sizes[rest], sizes[one])]
        if not len(rest):
            return rest
        shingles = np.concatenate([sets[r] for r in rest])
        at = np.minimum(np.searchsorted(sets[one], shingles), sizes[one] - 1)
        both = np.add.reduceat(sets[one][at] == shingles, np.cumsum([0, *sizes[rest[:-1]]]), dtype=np.int64)
        return rest[100 * both >= percent * (sizes[rest] + sizes[one] - both)]
    return near


def _edges(rows: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    found = rows[np.array(pairs, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links by signature alone among rows that share (key, low, high)."""
    for table, bounds in whole_groups(batches, 3):
        rows, signed = table.column("row").to_numpy(), _bytes(table.column("signature"), SIZE)
        starts, sizes = bounds[:-1], np.diff(bounds)
        two = starts[sizes == 2]
        two = two[(signed[two] != signed[two + 1]).sum(axis=1) <= MAX_DIFFERENT]
        pairs = [*zip(two, two + 1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            pairs += [(start + a, start + b) for a, b in _reached(size, _close(signed[start:start + size]))]
        yield _edges(rows, pairs)


def _similar_pairs(shingle_words: int, percent: int) -> Callable:
    """Links by full sets of shingles among rows that share (root, low, high)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(in_parts(batches), 3):
            rows, signed = table.column("row").to_numpy(), _bytes(table.column("signature"), SIZE)
            sets = [shingle_set(t, shingle_words) for t in text_bytes(table.column("text"))]
            yield _edges(rows, [(s + a, s + b) for s, e in zip(bounds, bounds[1:])
                                for a, b in _reached(e - s, _similar(signed[s:e], sets[s:e], percent))])
    return run


def similar_links(sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(a, b): edges between rows of `sets` that connect all sets as similar as `percent` %.

    `sets` has a row, signature and n_shingles for each distinct set, with the id and
    text_hash by which `texts` holds a text of these shingles.
    """
    keyed = sets.select("row", "signature").mapInArrow(_keys, "key long, row long")
    met = _spread(keyed, "key", F.lit(1), PART_SIGNATURES).join(sets.select("row", "signature"), "row")
    close = (met.select("key", "low", "high", "row", "signature").repartition("key", "low", "high")
             .sortWithinPartitions("key", "low", "high").mapInArrow(_close_pairs, "a long, b long"))
    groups = connected_components(close).withColumnRenamed("node", "row").join(sets, "row")
    # Stored, so that the planner knows how few these are when it brings their texts.
    grouped = stored(_spread(groups, "root", F.col("n_shingles"), PART_SHINGLES).select(
        "root", "low", "high", "row", "signature", F.col("id").alias("__id"), F.col("text_hash").alias("__hash")),
        "similar-groups")
    same = texts["id"].eqNullSafe(grouped["__id"]) & (texts["text_hash"] == grouped["__hash"])
    return (texts.join(grouped, same).select("root", "low", "high", "row", "signature", "text")
            .repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
            .mapInArrow(_similar_pairs(shingle_words, percent), "a long, b long"))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                  percent: int = 85) -> DataFrame:
    """One row per row of `docs`: id_col, n_shingles, component_id, kept.

    Two texts link when their sets of distinct shingles have an intersection of at least
    `percent` % of their union; a text of fewer words is one shingle. component_id is the
    smallest id that links reach, the row's own included; `kept` marks the rows that bear it.
    A null text or one without words has no shingles and links with nothing. Null ids take
    part, but a class is named by one only if it has no other. No rows give no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    sketches = stored(source.mapInArrow(_sketches(shingle_words), _SKETCH.format(kind)), "shingle-sets")
    sets = stored(sketches.where("n_shingles > 0").groupBy("name", "signature", "n_shingles").agg(
        F.min(F.struct("row", "id", "text_hash")).alias("one"), F.min("id").alias("least")).select(
        "name", "signature", "n_shingles", "one.*", "least"), "distinct-sets")
    links = similar_links(sets, source, shingle_words, percent)
    rooted = sets.select("name", "row", "least").join(connected_components(links).withColumnRenamed("node", "row"), "row", "left").withColumn(
        "root", F.coalesce("root", "row"))
    classes = rooted.groupBy("root").agg(F.min("least").alias("class_id"))
    named = stored(rooted.join(classes, "root").select("name", "class_id"), "similar-classes")
    return sketches.join(named, "name", "left").withColumn("component_id", F.coalesce("class_id", "id")).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
