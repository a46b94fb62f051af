"""Near-duplicate detection with SimHash fingerprints.

A text's fingerprint has 64 bits, each the majority vote of its word shingles' hashes, so
that texts with most shingles in common differ in few bits. Texts link when their
fingerprints differ in at most `max_bits` bits, and linked texts form classes.

Candidates come from the pigeonring principle. Lay a fingerprint's `max_bits + 1` segments
in a ring. If two fingerprints differ in at most `max_bits` bits, there is a segment from
which every chain of l consecutive segments holds at most l * max_bits / segments
differences: none in the first, at most one in the first two, and so on. The bits outside
that first segment form a smaller ring in the same way. Fingerprints therefore meet by two
equal segments, one of each ring, and both chains must stay within their budgets before the
full distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salescope.llm.common import in_parts, stored, text_bytes
from salescope.llm.components import connected_components

HASH_SEED = 42
#: Buckets above this size are split by more segments when that divides them well.
SPLIT_ROWS = 4096
_VOTES = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a whole text: A-Z in lower case, words joined by one space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for k in range(0, count, _VOTES):
        bits = np.unpackbits(hashes[k:k + _VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])
    return run


def _rings(bits: list[int], max_bits: int) -> list[tuple[int, list[int]]]:
    """For each segment of `bits` laid in a ring: its mask, and the masks of the chains from it."""
    parts = np.array_split(bits, max_bits + 1)
    masks = [sum(1 << int(b) for b in part) for part in parts]
    found = []
    for i in range(len(masks)):
        chain, chains = 0, []
        for mask in masks[i:] + masks[:i]:
            chain |= mask
            chains.append(chain)
        found.append((masks[i], chains))
    return found


def _keys(max_bits: int) -> list[tuple[int, list[int]]]:
    """Each way to meet: the mask of the bits that must be equal, and the chains to check."""
    keys = []
    for first, outer in _rings(list(range(64)), max_bits):
        rest = [b for b in range(64) if not first >> b & 1]
        keys += [(first | second, [*outer, *inner]) for second, inner in _rings(rest, max_bits)]
    return keys


def _within(found: np.ndarray, one: np.uint64, chains: list[int], max_bits: int) -> np.ndarray:
    """Which of `found` differ from `one` by no more than every chain's budget and the limit."""
    near = np.arange(len(found))
    segments = max_bits + 1
    for k, chain in enumerate(chains):
        budget = (k % segments + 1) * max_bits // segments
        near = near[np.bitwise_count((found[near] ^ one) & np.uint64(chain)) <= budget]
    return near[np.bitwise_count(found[near] ^ one) <= max_bits]


def _split(found: np.ndarray, equal: int, max_bits: int) -> list[tuple[int, np.ndarray]] | None:
    """The bucket divided by the segments of its other bits, or None if a part stays large."""
    free = [b for b in range(64) if not equal >> b & 1]
    if len(found) <= SPLIT_ROWS or len(free) <= max_bits:
        return None
    parts = []
    for mask, _ in _rings(free, max_bits):
        key = found & np.uint64(mask)
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        own = np.split(found[order], cuts)
        if max(map(len, own)) > len(found) // 2:
            return None
        parts += [(equal | mask, p) for p in own if len(p) > 1]
    return parts


def _links(found: np.ndarray, equal: int, chains: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Edges that connect what is linked in one bucket, one fewer than a class has members.

    Members of a class leave the bucket as they are reached, so a dense class of n
    fingerprints takes about n comparisons and never all its pairs.
    """
    if (parts := _split(found, equal, max_bits)) is not None:
        for mask, part in parts:
            yield from _links(part, mask, [], max_bits)
        return
    while len(found) > 1:
        start, found = found[0], found[1:]
        reached = [start]
        while reached and len(found):
            near = _within(found, reached.pop(), chains, max_bits)
            for other in found[near]:
                yield int(start), int(other)
            reached.extend(found[near])
            found = np.delete(found, near)


def _bucket_links(max_bits: int):
    """Links of a partition sorted by bucket (way, key)."""
    keys = _keys(max_bits)

    def of(ways: np.ndarray, shared: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((np.diff(ways) != 0) | (np.diff(shared) != 0)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(ways)]
        large = ends - starts > 1
        edges = [e for s, t in zip(starts[large], ends[large])
                 for e in _links(prints[s:t], *keys[ways[s]], max_bits)]
        both = np.array(edges, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # rows of the bucket that may go on in the next batch
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(new[0]):
                continue
            if held and (held[0][0][0], held[0][1][0]) == (new[0][-1], new[1][-1]):
                held.append(new)
                continue
            rows = [np.concatenate(c) for c in zip(*held, new)]
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [[c[cut:] for c in rows]]
            if cut:
                yield of(rows[0][:cut], rows[1][:cut], rows[2][:cut].view(np.uint64))
        if held:
            rows = [np.concatenate(c) for c in zip(*held)]
            yield of(rows[0], rows[1], rows[2].view(np.uint64))
    return run


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_classes(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(print, root) for fingerprints that link to another, by the `print` column of `prints`."""
    ways = F.array(*[F.struct(F.lit(i).alias("way"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("shared"))
                     for i, (mask, _) in enumerate(_keys(max_bits))])
    met = (prints.select("print").distinct().select(F.explode(ways).alias("w"), "print")
           .select("w.way", "w.shared", "print"))
    edges = (met.repartition("way", "shared").sortWithinPartitions("way", "shared")
             .mapInArrow(_bucket_links(max_bits), "a long, b long"))
    return connected_components(edges).select(F.col("node").alias("print"), "root")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of `docs`: id_col, fingerprint (16 hex digits), component_id.

    component_id is the smallest id that links reach, the row's own included. A null or
    empty text has fingerprint zero and links like any other; equal texts always link. Null
    ids take part, but a class is named by one only if it has no other.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    prints = stored(source.mapInArrow(_fingerprints(shingle_words), f"id {kind}, print long"), "fingerprints")
    smallest = prints.groupBy("print").agg(F.min("id").alias("least"))
    rooted = smallest.join(fingerprint_classes(prints, max_bits), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    classes = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(rooted.join(classes, "root").select("print", "component_id"), "near-classes")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of `docs` for each class: that with the smallest id, then text hash.

    Texts that share an id, or have none, are told apart by their hash.
    """
    sha = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    marked = docs.withColumn("__row", F.struct(
        F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), sha.alias("sha")))
    found = near_duplicates(marked, "__row", text_col, shingle_words, max_bits)
    kept = found.where(F.col("__row") == F.col("component_id")).select("__row")
    return marked.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
