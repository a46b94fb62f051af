"""Text similarity by shingles against comparing all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from salescope.llm import minhash
from salescope.llm.minhash import CHUNKS, MAX_DIFFERENT, SIZE, shingle_set, similar_texts

SCHEMA = "doc_id long, text string, row int, name string, root long, id string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "a", 2, None) for i, t in texts], SCHEMA).repartition(3)


def compared(texts, percent=85):
    """{id: (n_shingles, component_id, kept)} from all pairs."""
    words = {i: (t or "").encode().lower().split() for i, t in texts}
    sets = {i: set(zip(*(w[k:] for k in range(min(3, len(w)))))) if w else set() for i, w in words.items()}
    linked = {i: [j for j in sets if j == i or 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0]
              for i in sets}
    root = {i: i for i in sets}
    for _ in sets:
        root = {i: min(root[j] for j in linked[i]) for i in sets}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    found = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(1, 150))
        for changes in (0, 0, 1, 2, 3, 5, 9):  # some copies link to the original, some only to each other
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            found.append(" ".join(copy))
    long = " ".join(rng.choices(words, k=30_000))
    found += [None, "", " \n\t", "one", "ONE", "one two", "one  two", long, long + " x", "\x1c \x00 x", "a b c " * 50]
    return list(enumerate(found))


def found(df):
    assert df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def test_equal_to_comparing_all_pairs(spark, texts):
    assert found(similar_texts(frame(spark, texts))) == compared(texts)


def test_large_groups_are_compared_in_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(minhash, "PART_SIGNATURES", 2)
    monkeypatch.setattr(minhash, "PART_SHINGLES", 100)
    assert found(similar_texts(frame(spark, texts))) == compared(texts)


def test_odd_rows(spark):
    assert found(similar_texts(frame(spark, []))) == {}
    assert found(similar_texts(frame(spark, [(1, None), (2, "")]))) == {1: (0, 1, True), 2: (0, 2, True)}
    rows = similar_texts(frame(spark, [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (3, "other words are here")])).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in rows) == [
        ("3", 3, True), ("3", 3, True), ("3", 3, True), ("None", 3, False)]


def test_index_meets_all_close_signatures():
    """Any MAX_DIFFERENT places can differ: one chunk is left with at most one of them."""
    rng = np.random.default_rng(2)
    for _ in range(2000):
        different = set(rng.choice(SIZE, MAX_DIFFERENT, replace=False).tolist())
        assert min(len(different & set(c.tolist())) for c in CHUNKS) <= 1


def test_signatures_agree_as_often_as_sets_do():
    words = [str(i) for i in range(1100)]
    one, other = shingle_set(" ".join(words[:1000]).encode()), shingle_set(" ".join(words[100:]).encode())
    share = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
    agreed = [np.mean(np.equal(*minhash.signatures([one ^ np.uint64(k), other ^ np.uint64(k)]))) for k in range(0, 1 << 40, 1 << 34)]
    assert np.mean(agreed) == pytest.approx(share, abs=0.05)
