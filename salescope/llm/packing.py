"""Pack token sequences of bounded length with as few of them as possible.

The plan needs only how many pieces there are of each length, which is a table of at most
`capacity` rows however large the corpus is. Pieces above a third of the capacity are large:
a sequence holds two of them at most. They are sorted into groups of equally many pieces and
every length is rounded up to the longest of its group (linear grouping). For these few
sizes the best configurations follow from pairing each size, longest first, with the longest
that fits beside it. The real lengths are then put in the places of the rounded ones, and
the small pieces go, longest first, where they leave the least room.

The plan is a list of runs: so many sequences in a row, each of which has a piece of one
length at one offset. Pieces of one length are numbered without sorting them together, and
every piece finds its run by that number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.common import in_parts, stored
from salescope.llm.tokens import MEMORY_WORDS, id_checksums, tokenizer_definition, word_tokenizer

CAPACITY = 2048
GROUPS = 256

#: A run of the plan: length, first number, how many, first sequence, offset.
Run = tuple[int, int, int, int, int]


def linear_groups(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Lengths with their counts, longest first, in groups of equally many pieces."""
    each = max(1, -(-sum(counts.values()) // groups))
    found, room = [[]], each
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                found.append([])
                room = each
            n = min(left, room)
            found[-1].append((length, n))
            left, room = left - n, room - n
    return [g for g in found if g]


def best_configurations(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int | None, int]]:
    """(group, partner group or None, sequences) for few sizes of which at most two fit together.

    `sizes` has (size, count), longest first. Pairing the longest with the longest that fits
    uses the fewest sequences there are for such sizes.
    """
    left, found = [n for _, n in sizes], []
    for i, (size, _) in enumerate(sizes):
        j = i
        while left[i]:
            while j < len(sizes) and (not left[j] or size + sizes[j][0] > capacity or (j == i and left[i] < 2)):
                j += 1
            if j == len(sizes):
                found.append((i, None, left[i]))
                left[i] = 0
            else:
                n = left[i] // 2 if i == j else min(left[i], left[j])
                left[i] -= n
                left[j] -= n
                found.append((i, j, n))
    return found


def _take(group: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """Remove n pieces from a group's real lengths, longest first."""
    taken = []
    while n:
        length, count = group.pop(0)
        some = min(n, count)
        taken.append((length, some))
        if some < count:
            group.insert(0, (length, count - some))
        n -= some
    return taken


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Run]:
    """Runs that place every piece, by the number of pieces of each length."""
    runs: list[Run] = []
    used: dict[int, int] = defaultdict(int)
    room_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
    rooms: list[int] = []

    def place(length: int, sequence: int, n: int, offset: int) -> None:
        runs.append((length, used[length], n, sequence, offset))
        used[length] += n
        room = capacity - offset - length
        if room:
            if not room_runs[room]:
                insort(rooms, room)
            room_runs[room].append((sequence, n))

    large = linear_groups({k: n for k, n in counts.items() if 3 * k > capacity and n}, groups)
    sizes = [(group[0][0], sum(n for _, n in group)) for group in large]
    next_sequence = 0
    for i, j, n in best_configurations(sizes, capacity):
        one, two = _take(large[i], n), _take(large[j], n) if j is not None else []
        # The longest of one group beside the shortest of the other evens out what is left.
        two.reverse()
        while one:
            length, count = one.pop(0)
            if two:
                partner, others = two.pop(0)
                some = min(count, others)
                if some < others:
                    two.insert(0, (partner, others - some))
                if some < count:
                    one.insert(0, (length, count - some))
                runs.append((length, used[length], some, next_sequence, 0))
                used[length] += some
                place(partner, next_sequence, some, length)
            else:
                some = count
                place(length, next_sequence, some, 0)
            next_sequence += some
    for length in sorted((k for k in counts if 3 * k <= capacity), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # no sequence has room: open as many as these pieces fill
                n = max(1, left // (capacity // length))
                place(length, next_sequence, n, 0)
                next_sequence += n
                left -= n
                continue
            room = rooms[at]
            sequence, n = room_runs[room].pop()
            if not room_runs[room]:
                rooms.pop(at)
            some = min(left, n)
            if some < n:
                if not room_runs[room]:
                    insort(rooms, room)
                room_runs[room].append((sequence + some, n - some))
            place(length, sequence, some, capacity - room)
            left -= some
    return runs


def _pieces(definition: str, end_id: int, capacity: int, memory_words: int):
    """Tokenize and cut; number the pieces of each length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(definition, memory_words).encode
        part, numbers = TaskContext.get().partitionId(), defaultdict(int)
        for batch in in_parts(batches):
            ids, rows = encode([t or "" for t in batch.column(1).to_pylist()], end_id), []
            for i, total in enumerate(np.diff(ids.offsets.to_numpy()).tolist()):
                # Pieces are full but for the first, which has what is left over.
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for k, (s, e) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append((i, k, s, e - s, numbers[e - s]))
                    numbers[e - s] += 1
            index, piece, start, length, number = np.array(rows, np.int64).reshape(-1, 5).T
            pieces = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)], pa.int32()), ids.values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(index)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(np.full(len(rows), part), pa.int32()), pa.array(number),
                 pieces], ["id", "piece", "start", "length", "part", "number", "tokens"])
    return run


def _place(runs: list[Run], with_tokens: bool):
    """Look up each piece's sequence and offset by its length and its number among equals."""
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    span = 1 + (int((table[:, 1] + table[:, 2]).max()) if len(table) else 0)
    firsts = table[:, 0] * span + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            own = table[np.searchsorted(firsts, length * span + number, side="right") - 1]
            sums = pa.array(id_checksums(batch.column("tokens")), pa.int64())
            yield ((batch if with_tokens else batch.drop_columns(["tokens"])).append_column("ids_crc32", sums)
                   .append_column("sequence_id", pa.array(own[:, 3] + number - own[:, 1]))
                   .append_column("offset", pa.array(own[:, 4])))
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text", with_tokens: bool = True,
                   memory_words: int = MEMORY_WORDS) -> DataFrame:
    """One row per piece: id_col, piece, start, length, tokens, ids_crc32, sequence_id, offset.

    Every whole text is encoded and ends with `end_id`. Documents above `capacity` tokens are
    cut into full pieces, of which only the first may be shorter. Pieces lie in their
    sequence without gaps. ids_crc32 is the CRC-32 of a piece's ids as stored; without
    `with_tokens` the ids themselves are left out. Workers remember the ids of about twice
    `memory_words` words, which trades memory for time and changes no result. A null text
    counts as empty and still has its end token. No rows give no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = f"id {kind}, piece int, start long, length long"
    pieces = stored(source.mapInArrow(_pieces(tokenizer_definition(tokenizer_file), end_id, capacity, memory_words),
                                      f"{columns}, part int, number long, tokens array<int>"),
                    "pieces", **{"parquet.enable.dictionary#tokens.list.element": "false"})
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(by_part.select("length", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                    "piece-counts")
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    numbered = pieces.join(before.drop("n"), ["length", "part"]).select(
        "id", "piece", "start", "length", (F.col("number") + F.col("before")).alias("number"), "tokens")
    return numbered.mapInArrow(
        _place(plan_packing(counts, capacity), with_tokens),
        f"{columns}, number long, {'tokens array<int>, ' if with_tokens else ''}ids_crc32 long, "
        "sequence_id long, offset long"
    ).drop("number").withColumnRenamed("id", id_col)
