"""Phrase mining against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salescope.llm import phrases as mining
from salescope.llm.phrases import permuted, phrases, restored

SCHEMA = "doc_id long, text string, lang string, unit int, word string, n int, id string"


def counted(texts, min_count, contained_percent=50, top=2000):
    """What `phrases` returns, from counters in memory."""
    times, total = defaultdict(Counter), Counter()
    for text, lang in texts:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            times[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in times.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= contained_percent * f[q]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((10 ** 6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [*"abcdefg", "Élan", "élan", "ÉLAN", "New", "york", "😀", "x\x1cy", " "]
    found = []
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ", New York "])
                       for _ in range(rng.randint(0, 60)))
        found.append((text, rng.choice(["en", "de", None])))
    return [*found, *[(None, "en"), ("", None), (" .\n", "fr"), ("a b c " * 3000, "en"), ("a b. " * 200, "de")], found[0], found[0]]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, lang, 1, "x", 2, None) for i, (t, lang) in enumerate(texts)], SCHEMA).repartition(3)


def found(df):
    assert df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(tuple(r) for r in df.collect())


def test_equal_to_plain_counting(spark, texts):
    for top in (2000, 7):
        assert found(phrases(frame(spark, texts), min_count=4, top=top)) == counted(texts, 4, top=top)


def test_units_and_filters_of_any_size(spark, texts, monkeypatch):
    # The slices, units and ranges of a large corpus, on a small one.
    monkeypatch.setattr(mining, "MERGED_SEQUENCES", 300)
    monkeypatch.setattr(mining, "UNIT_WORDS", 500)
    monkeypatch.setattr(mining, "SLICE_BYTES", 64)
    assert found(phrases(frame(spark, texts), min_count=4)) == counted(texts, 4)


def test_nothing_to_find(spark):
    for rows in ([], [(None, None), ("", "en"), ("one two", "en")]):
        assert found(phrases(frame(spark, rows))) == []


@pytest.mark.parametrize("bits", [2, 7, 16, 21, 32])
def test_mixing_is_invertible(bits):
    rng = np.random.default_rng(bits)
    first = rng.integers(0, 1 << bits, 5000, np.uint64)
    rest = rng.integers(0, (1 << 2 * bits) - 1, 5000, np.uint64, endpoint=True)
    quotients, remainders = permuted(first, rest, bits)
    assert int(quotients.max()) < 1 << bits and int(remainders.max()) < 1 << 2 * bits
    back = restored(quotients, remainders, bits)
    assert (back[0] == first).all() and (back[1] == rest).all()
