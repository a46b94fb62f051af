from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.functions.text import MONTH_NAMES, month_position, normalize_column_name, strip_unicode

EDGE = st.sampled_from(["\t", "\n", "\x0b", "\x0c", "\r", "\x1c", " ", "\x85", "\xa0", "\u1680",
                        "\u2002", "\u2009", "\u200a", "\u2028", "\u202f", "\u205f", "\u3000",
                        "\u200b", "\ufeff", "a", "\u00df", "\u0142", "e\u0301", "x y"])
TEXT = st.lists(st.one_of(EDGE, st.text(max_size=3)), max_size=8).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = dict(df.select("i", strip_unicode("s").alias("t")).collect())
    assert got == {i: v.strip() for i, v in enumerate(values)}


def test_month_position(spark):
    df = spark.createDataFrame([(m,) for m in MONTH_NAMES + ["january", "Jan", None]], "m string")
    got = [r[0] for r in df.select(month_position("m")).collect()]
    assert got == list(range(1, 13)) + [0, 0, None]


def test_column_names():
    assert normalize_column_name(" Name of Sales Rep ") == "name_of_sales_rep"
    assert normalize_column_name("Sub-channel") == "sub_channel"
    assert normalize_column_name("A  B") == "a__b"
