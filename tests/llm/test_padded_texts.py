"""Texts that cost or mislead more than they should: long runs of spaces, and signs that look like letters."""

import time

from salescope.llm.language import UNKNOWN, identify_languages
from salescope.llm.private_data import find_private_data


def test_runs_of_spaces_take_linear_time(spark):
    # Made-up addresses around a million spaces.
    text = "write to a@example.org " + " " * 1_000_000 + " or b@example.org"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    (row,) = find_private_data(docs).collect()
    assert [s["kind"] for s in row.base] == ["email", "email"]
    assert time.monotonic() - start < 60


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² ①"), (2, "½ kilo"), (3, "12 _"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, {"en": b"a kilo of words"}).collect()}
    assert found == {1: UNKNOWN, 2: "en", 3: UNKNOWN, 4: UNKNOWN}
