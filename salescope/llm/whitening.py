"""Whitening of embedding vectors along their strongest directions.

The directions come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows X: from a
start v, products X v and Xᵀ u take turns, each made orthogonal to all before it, until the
small bidiagonal matrix they leave has the wanted singular values of X to double precision.
Spark computes the products, one pass over the rows for each pair. A left vector u has an
entry for every row, so it is never stored or moved: each lies in the span of X's columns and
is kept as the few coefficients that make it from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import in_parts, stored

#: Steps of an entry's grid: an entry c becomes floor(SCALE * c).
SCALE = 256
_BLOCK_NUMBERS = 1 << 19
_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """What whitening learned from n distinct vectors: their sums, and the components by falling variance."""
    n: int
    sums: list[int]
    components: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def gridded(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): vectors of finite numbers only, as whole numbers of 1 / SCALE."""
    def usable(c):
        return F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("v").isNotNull() & F.forall("v", usable)).select(
        "id", F.transform("v", lambda c: F.floor(c * SCALE).cast("long")).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(rows: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what `add` makes of a batch, gathered in two levels."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sums := [add(batch) for batch in batches if batch.num_rows]:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(sums, axis=0)])], ["part"])

    def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sums := [np.sum(batch.column(0).to_pylist(), axis=0) for batch in batches if batch.num_rows]:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(sums, axis=0)])], ["part"])

    schema = f"part array<{kind}>"
    few = isqrt(rows.rdd.getNumPartitions())
    parts = rows.mapInArrow(part, schema)
    if few > 4:
        parts = parts.repartition(few).mapInArrow(add_parts, schema)
    return np.sum([row.part for row in parts.collect()], axis=0)


def _centred(n: int, sums: list[int]) -> Callable:
    """Blocks of rows with the mean taken off, so that a pass is a few matrix products."""
    mean = np.array([s / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, max(1, _BLOCK_NUMBERS // len(sums))):
            block = _matrix(batch.column(0), len(sums)) - mean
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])
    return run


def _passes(blocks: DataFrame, width: int) -> Callable:
    """A function of weights for the columns of X: (Xᵀ q, Uᵀ q, q · q) for q = X g, in one pass."""
    def run(g: np.ndarray, lefts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        def add(batch: pa.RecordBatch) -> np.ndarray:
            total = 0
            for block in batch.column(0).to_pylist():
                x = np.frombuffer(block).reshape(-1, width)
                q = x @ g
                total = total + np.r_[x.T @ q, (x @ lefts).T @ q, q @ q]
            return total
        found = _total(blocks, add)
        return found[:width], found[width:-1], found[-1]
    return run


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def singular_directions(blocks: DataFrame, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of the centred rows and their right vectors, as columns."""
    one_pass = _passes(blocks, width)
    rights = np.zeros((width, 0))      # v_1, v_2, ...
    lefts = np.zeros((width, 0))       # u_k = X lefts[:, k]
    images = np.zeros((width, 0))      # Xᵀ u_k
    diagonal, above = [], []
    v = np.random.default_rng(7).standard_normal(width)
    v /= np.linalg.norm(v)
    while True:
        rights = np.c_[rights, v]
        g = v - above[-1] * lefts[:, -1] if above else v
        image, inner, square = one_pass(g, lefts)
        g, image = g - lefts @ inner, image - images @ inner
        alpha = np.sqrt(max(0.0, square - inner @ inner))
        if alpha <= _EPS * width * max(diagonal, default=0.0):
            diagonal.append(0.0)  # X has no further direction
            break
        diagonal.append(alpha)
        lefts, images = np.c_[lefts, g / alpha], np.c_[images, image / alpha]
        rest = _orthogonal(images[:, -1] - alpha * v, rights)
        beta = np.linalg.norm(rest)
        left, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        settled = beta * np.abs(left[-1, :wanted]) <= _EPS * values[0]
        if len(diagonal) == width or len(diagonal) > wanted and settled.all() or beta <= _EPS * values[0]:
            break
        above.append(beta)
        v = rest / beta
    _, values, right = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
    kept = values[:wanted] > _EPS * width * values[0]
    return values[:wanted][kept], (rights @ right.T)[:, :wanted][:, kept]


def learn_whitening(grid: DataFrame, components: int = 4) -> Whitening | None:
    """Learn from each distinct vector x of `grid` once; None if there is none.

    Vectors count if they are as long as most are (of equally common lengths, the larger).
    """
    fit = stored(grid.select("x").distinct(), "distinct-vectors")
    common = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None or not common["width"]:
        return None
    width, n = common["width"], common["count"]
    fit = fit.where(F.size("x") == width)
    sums = [int(s) for s in _total(fit, lambda b: _matrix(b.column(0), width).sum(axis=0), "long")]
    blocks = stored(fit.mapInArrow(_centred(n, sums), "block binary"), "centred-vectors")
    squares = _total(blocks, lambda b: np.array([sum(
        np.square(np.frombuffer(x)).sum() for x in b.column(0).to_pylist())]))[0]
    if not squares:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    values, found = singular_directions(blocks, width, components)
    found = found * np.sign(found[np.abs(found).argmax(axis=0), range(found.shape[1])])
    variances = values ** 2 / n
    scaled = found / np.sqrt(variances)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        white = [np.frombuffer(x).reshape(-1, width) @ scaled for x in batch.column(0).to_pylist()]
        return sum(w.T @ w for w in white).ravel()
    covariance = _total(blocks, products).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, found, variances, values ** 2 / squares, error)


def _whitened(learned: Whitening) -> Callable:
    n, sums = learned.n, learned.sums
    scaled = learned.components / np.sqrt(learned.variances)
    mean, count = np.array([s / n for s in sums]), scaled.shape[1]

    def deviations(x: np.ndarray) -> pa.Array:
        largest = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
        if largest ** 2 * len(sums) < 1 << 63:
            return pa.array(np.square(n * x - np.array(sums)).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = np.square(n * x.astype(object) - np.array(sums, object)).sum(axis=1)
        return pa.array([Decimal(e) for e in exact], pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, max(1, _BLOCK_NUMBERS // len(sums))):
            x = _matrix(batch.column(1), len(sums))
            each = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                deviations(x).take(each), pa.array(((x - mean) @ scaled).ravel())],
                ["id", "component", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 4) -> DataFrame:
    """One row per usable row of `vectors` and component: id_col, component, n, deviation, whitened,
    explained, identity_error.

    Components are the covariance's unit eigenvectors by falling eigenvalue, from 1; vectors
    are whole numbers of 1 / SCALE, and each distinct one counts once in every statistic.
    `deviation` is the exact sum over dimensions of (n * x - sum) squared, `explained` the
    component's share of all variance, and `identity_error` how far the whitened vectors'
    covariance is from the identity. Rows drop out if the vector is null, holds null or
    non-finite entries or is not as long as most are. Repeated and null ids keep their rows.
    Components without variance are left out, so equal vectors, or none, give no rows.
    """
    grid = gridded(vectors, id_col, vector_col)
    kind = grid.schema["id"].dataType.simpleString()
    learned = learn_whitening(grid, components)
    schema = f"id {kind}, component int, deviation decimal(38,0), whitened double"
    if learned is None or not len(learned.variances):
        rows, n, shares, error = vectors.sparkSession.createDataFrame([], schema), 0, [0.0], 0.0
    else:
        rows = grid.where(F.size("x") == len(learned.sums)).mapInArrow(_whitened(learned), schema)
        n, shares, error = learned.n, learned.explained.tolist(), learned.identity_error
    return rows.select(
        F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(shares), F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))
