"""Mining fixed phrases: which words stand together far more often than their parts explain.

Counting is the costly part, as most three-word sequences of a corpus occur only once. Each
language's frequent words get numbers, and a sequence becomes one number of packed word
numbers. An invertible mix of its bits then cuts it into a quotient, which says where in a
filter it belongs, and a remainder, which is stored there in full with its count. So a
counter costs a few bytes, and no two sequences are ever confused. Every unit of text makes
its own sorted filter; filters merge by ranges of quotients, and what is frequent turns back
into words.

A sequence with a word that is itself too rare cannot be frequent and is never counted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.ids import with_file_row_number
from salescope.llm.common import in_parts, stored, text_bytes

BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Words of one unit of text, bytes of a text read at once, and sequences that one merging task holds, roughly.
UNIT_WORDS = 1 << 20
SLICE_BYTES = 1 << 22
MERGED_SEQUENCES = 1 << 21
_DOTS = bytes.maketrans(BREAKS, b"." * len(BREAKS))
_BREAK = re.compile(b"[" + re.escape(BREAKS) + b"]")
_UNIT = "unit long, tokens binary, words array<struct<lang: string, word: string, n: long>>"
_FILTER = "part int, quotients binary, lengths binary, remainders binary, counts binary"


def _packed(numbers: np.ndarray, kind: type = np.uint32) -> bytes:
    """Whole numbers by place value, so that compression takes their leading zeros away."""
    wide = np.dtype(kind).itemsize
    return np.ascontiguousarray(numbers.astype(kind).view(np.uint8).reshape(-1, wide).T).tobytes()


def _unpacked(packed: bytes, kind: type = np.uint32) -> np.ndarray:
    wide = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(wide, -1).T).view(kind).ravel()


class _Slots(dict):
    """Numbers for (language, word), given in the order of first sight from 1."""

    def __init__(self, taken: list[tuple[str, bytes]], lang: str):
        super().__init__({b".": 0})
        self._taken, self._lang = taken, lang

    def __missing__(self, word: bytes) -> int:
        self._taken.append((self._lang, word))
        self[word] = len(self._taken)
        return len(self._taken)


def _slices(text: bytes, size: int) -> Iterator[bytes]:
    """A text in bounded parts that end at a break, across which no phrase can run."""
    start = 0
    while start < len(text):
        found = _BREAK.search(text, start + size)
        end = found.end() if found else len(text)
        yield text[start:end]
        start = end


def _units(unit_words: int, slice_bytes: int) -> Callable:
    """Texts as units: their words as slots, 0 at every break, and each slot's word with its count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = TaskContext.get().partitionId() << 33

        def emit() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            counts = np.bincount(tokens, minlength=len(taken) + 1)[1:]
            words = pa.StructArray.from_arrays(
                [pa.array([t[0] for t in taken], pa.string()), pa.array([t[1] for t in taken], pa.binary()).cast(pa.string()),
                 pa.array(counts, pa.int64())], ["lang", "word", "n"])
            return pa.RecordBatch.from_arrays(
                [pa.array([unit]), pa.array([_packed(tokens)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(taken)], pa.int32()), words)], ["unit", "tokens", "words"])

        taken: list[tuple[str, bytes]] = []
        slots: dict[str, _Slots] = {}
        held, size = [], 0
        for batch in in_parts(batches):
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                if lang not in slots:
                    slots[lang] = _Slots(taken, lang)
                for part in _slices(text or b"", slice_bytes):
                    words = part.lower().translate(_DOTS).replace(b".", b" . ").split()
                    words.append(b".")
                    held.append(np.fromiter(map(slots[lang].__getitem__, words), np.int32, len(words)))
                    size += len(words)
                    if size >= unit_words:
                        yield emit()
                        unit, taken, slots, held, size = unit + 1, [], {}, [], 0
                        slots[lang] = _Slots(taken, lang)
        if held:
            yield emit()
    return run


def _stir(x: np.ndarray, turn: int, bits: int) -> np.ndarray:
    """A number of `bits` bits that depends on all of x."""
    x = (x + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x >> np.uint64(64 - bits)


def permuted(first: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(quotient, remainder) for sequences given as `bits` and 2 * `bits` bits; `restored` undoes it."""
    for turn in (1, 3):
        rest = rest ^ _stir(first, turn, 2 * bits)
        first = first ^ _stir(rest, turn + 1, bits)
    return first, rest


def restored(quotients: np.ndarray, remainders: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    for turn in (3, 1):
        quotients = quotients ^ _stir(remainders, turn + 1, bits)
        remainders = remainders ^ _stir(quotients, turn, 2 * bits)
    return quotients, remainders


def _summed(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """A sorted filter: each (quotient, remainder) once, with the sum of its counts."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.flatnonzero(np.r_[True, (np.diff(quotients) != 0) | (np.diff(remainders) != 0)][:len(order)])
    return quotients[new], remainders[new], np.add.reduceat(counts[order], new) if len(new) else counts


def _filters(bits: int, parts: int) -> Callable:
    """Each unit's filter of its two- and three-word sequences, cut into ranges of quotients."""
    shift = np.uint64(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            numbers = batch.column("numbers")[0].values
            slots = _unpacked(batch.column("tokens")[0].as_py())
            ids = np.zeros(int(slots.max()) + 1, np.uint64)
            ids[numbers.field("slot").to_numpy()] = numbers.field("id").to_numpy()
            ids = np.r_[ids[slots], np.zeros(2, np.uint64)]
            a, b, c = ids[:-2], ids[1:-1], ids[2:]
            two = (a > 0) & (b > 0)
            three = two & (c > 0)
            rest = b << shift
            quotients, remainders = permuted(
                np.r_[a[two], a[three]], np.r_[rest[two], rest[three] | c[three]], bits)
            quotients, remainders, counts = _summed(quotients, remainders, np.ones(len(quotients), np.int64))
            part = (quotients * np.uint64(parts)) >> shift
            cuts = np.flatnonzero(np.diff(part)) + 1
            rows = []
            for s, e in zip(np.r_[0, cuts], np.r_[cuts, len(part)]):
                if s < e:
                    held, lengths = np.unique(quotients[s:e], return_counts=True)
                    rows.append((int(part[s]), _packed(np.diff(held, prepend=np.uint64(0))), _packed(lengths),
                                 _packed(remainders[s:e], np.uint64), _packed(counts[s:e])))
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                    ["part", "quotients", "lengths", "remainders", "counts"])
    return run


def _merge(bits: int, min_count: int) -> Callable:
    """The frequent sequences of one range of quotients, from the filters of all units."""
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)

    def run(filters: pa.Table) -> pa.Table:
        def each(name: str, kind: type = np.uint32) -> list[np.ndarray]:
            return [_unpacked(packed, kind) for packed in filters.column(name).to_pylist()]
        quotients = [np.repeat(np.cumsum(steps, dtype=np.uint64), lengths)
                     for steps, lengths in zip(each("quotients"), each("lengths"))]
        quotients, remainders, counts = _summed(
            np.concatenate(quotients), np.concatenate(each("remainders", np.uint64)),
            np.concatenate(each("counts")).astype(np.int64))
        often = counts >= min_count
        first, rest = restored(quotients[often], remainders[often], bits)
        ids = [first, rest >> shift, rest & mask]
        return pa.table([*(pa.array(i.astype(np.int64)) for i in ids), pa.array(counts[often])], ["w1", "w2", "w3", "a"])
    return run


def frequent_sequences(units: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """(w1, w2, w3, a): sequences of two words (w3 = 0) and three that occur a >= min_count times.

    `words` (lang, word, f, id) are the numbered words that may take part.
    """
    most, total = words.agg(F.max("id"), F.sum("f")).first()
    bits = max(2, int(most or 0).bit_length())
    if bits > 32:
        raise ValueError(f"{most} frequent words; a sequence holds up to 2**32")
    parts = 1 + 2 * int(total or 0) // MERGED_SEQUENCES
    seen = units.select("unit", F.posexplode("words").alias("at", "w")).select(
        "unit", (F.col("at") + 1).alias("slot"), F.col("w.lang").alias("lang"), F.col("w.word").alias("word"))
    numbers = seen.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("unit").agg(
        F.collect_list(F.struct("slot", "id")).alias("numbers"))
    filters = units.select("unit", "tokens").join(numbers, "unit").mapInArrow(_filters(bits, parts), _FILTER)
    return filters.groupBy("part").applyInArrow(_merge(bits, min_count), "w1 long, w2 long, w3 long, a long")


def phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 10,
            contained_percent: int = 50, top: int = 2000) -> DataFrame:
    """The best phrases of two and three words: lang, rank, phrase, a, l, r, n, score.

    A-Z count as lower case; punctuation and line ends break phrases. Per language (null:
    `und`), n counts all words and a the phrase's occurrences, overlaps included. Cutting a
    phrase in two parts that occur l and r times gives floor(1,000,000 * a * a / (l * r));
    the cut with the lowest score counts, of equal ones the first. A phrase inside a longer
    one is left out if the longer one occurs at least `contained_percent` % as often. Ranks
    go by score, then a, then the phrase itself; each language has `top` at most. Null and
    empty texts have no words; without frequent phrases the result is empty.
    """
    source = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    units = stored(source.mapInArrow(_units(UNIT_WORDS, SLICE_BYTES), _UNIT), "phrase-units", compression="zstd")
    counts = stored(units.select(F.explode("words").alias("w")).groupBy("w.lang", "w.word").agg(
        F.sum("w.n").alias("f")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    words = stored(counts.where(F.col("f") >= min_count), "frequent-words")
    words = stored(with_file_row_number(words, "id"), "numbered-words")
    found = stored(frequent_sequences(units, words, min_count), "frequent-sequences")

    pairs, triples = found.where("w3 = 0").drop("w3"), found.where("w3 > 0")
    inside = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
                            .alias("p"), "a").groupBy("p.w1", "p.w2").agg(F.max("a").alias("longer"))
    alone = pairs.join(inside, ["w1", "w2"], "left").where(
        F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True)))
    heads = pairs.select("w1", "w2", F.col("a").alias("f12"))
    tails = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23"))
    cut = triples.join(heads, ["w1", "w2"]).join(tails, ["w2", "w3"]).select("w1", "w2", "w3", "a", "f12", "f23").unionByName(
        alone.select("w1", "w2", F.lit(None).cast("long").alias("w3"), "a",
                     F.lit(None).cast("long").alias("f12"), F.lit(None).cast("long").alias("f23")))
    for i in (1, 2, 3):
        own = words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("f").alias(f"f{i}"),
                           *(["lang"] if i == 1 else []))
        cut = cut.join(own, f"w{i}", "left")

    exact = "decimal(15,0)"
    square = F.col("a").cast(exact) * F.col("a").cast(exact) * F.lit(1_000_000).cast("decimal(7,0)")

    def way(k: int, left: str, right: str):
        score = F.call_function("div", square, F.col(left).cast(exact) * F.col(right).cast(exact))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    best = F.when(F.col("w3").isNull(), way(1, "f1", "f2")).otherwise(F.least(way(1, "f1", "f23"), way(2, "f12", "f3")))
    scored = cut.select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", best.alias("b")).select(
        "lang", "phrase", "a", "b.l", "b.r", "b.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its shares, so no task ranks a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    short = scored.withColumn("__at", F.row_number().over(share)).where(F.col("__at") <= top).drop("__at")
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
