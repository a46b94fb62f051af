"""Whitening against a full eigendecomposition, on made-up vectors."""

import math

import numpy as np
import pytest

from salescope.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, id string, x int, component int, n string"
COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "a", 1, 2, None) for i, v in vectors], SCHEMA).repartition(3)


def decomposed(vectors, count):
    """{(id, component): (n, deviation, whitened)}, with each component's share of the variance."""
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    fit = np.unique(list(x.values()), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    return {(i, k + 1): (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)),
                         (v - sums / n) @ components[:, k] / math.sqrt(values[k]))
            for i, v in x.items() for k in range(count)}, values / values.sum()


def check(rows, vectors, count):
    expected, shares = decomposed(vectors, count)
    assert {(r.vec_id, r.component) for r in rows} == set(expected)
    signs = {}
    for r in rows:
        n, deviation, whitened = expected[r.vec_id, r.component]
        assert (r.n, int(r.deviation)) == (n, deviation)
        if abs(whitened) > 1e-3:
            assert signs.setdefault(r.component, np.sign(whitened * r.whitened)) == np.sign(whitened * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(whitened), rel=1e-9, abs=1e-9)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    spread = rng.standard_normal((12, 12)) * np.linspace(0.2, 3, 12)
    return [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 12)) @ spread + 2)]


def test_equal_to_eigenvectors(spark, vectors):
    copies = [(1000 + i, vectors[0][1]) for i in range(200)]  # count once in all statistics
    odd = [(2000, None), (2001, [*vectors[0][1][:-1], None]), (2002, [float("nan"), *vectors[0][1][1:]]),
           (2003, [float("-inf"), *vectors[0][1][1:]]), (2004, []), (2005, [1.0, 2.0])]
    df = whiten(frame(spark, vectors + copies + odd))
    assert df.columns == COLUMNS
    check(df.collect(), vectors + copies, 4)


def test_repeated_and_null_ids_keep_their_rows(spark, vectors):
    rows = whiten(frame(spark, [*vectors, vectors[0], (None, vectors[1][1])]), components=1).collect()
    assert len(rows) == 302 and sum(r.vec_id == 0 for r in rows) == 2 and sum(r.vec_id is None for r in rows) == 1


def test_few_directions(spark):
    # These vectors lie on a plane, so there are two components.
    plane = [(i, [float(i), float(i * i % 7), 0.0, float(2 * i)]) for i in range(20)]
    check(whiten(frame(spark, plane)).collect(), plane, 2)


def test_large_numbers_stay_exact(spark):
    large = [(0, [2.0 ** 40, 1.0]), (1, [-(2.0 ** 40), 3.0]), (2, [5.0, 2.0 ** 39])]
    found = {r.vec_id: int(r.deviation) for r in whiten(frame(spark, large)).collect()}
    assert found == {i: d for (i, _), (_, d, _) in decomposed(large, 1)[0].items()}


def test_nothing_to_whiten(spark):
    for vectors in ([], [(1, None), (2, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        df = whiten(frame(spark, vectors))
        assert df.columns == COLUMNS and df.count() == 0
