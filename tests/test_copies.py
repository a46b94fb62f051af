"""Copies of equal rows. All rows are made up for these tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salescope.functions import copies
from salescope.operators import cleaning, quality
from salescope.plans import star
from salescope.schemas import RAW_SCHEMA

ROWS = [("a", 0.0), ("a", -0.0), ("a", 1.0), (None, 1.0), (None, 1.0), ("b", None), ("", None), ("b", 2.0)]


def _raw(spark, n: int = 40):
    """`n` different lines; the first comes again as it was, the second padded, the third with a new arrival time."""
    line = {f.name: F.lit("x") if f.dataType.simpleString() == "string" else F.lit(1) for f in RAW_SCHEMA}
    line |= {"month": F.lit("May"), "year": F.lit(2020), "customer_name": F.concat(F.lit("c"), "id"), "received_at": F.lit("2020-06-01")}
    rows = spark.range(n).select("id", *[c.cast(RAW_SCHEMA[k].dataType).alias(k) for k, c in line.items()])
    again = rows.where("id < 3").withColumns({
        "city": F.when(F.col("id") == 1, "\u00a0x ").otherwise(F.col("city")),
        "received_at": F.when(F.col("id") == 2, F.lit("2020-07-01").cast("timestamp")).otherwise(F.col("received_at"))})
    return rows.unionByName(again).drop("id")


@pytest.mark.parametrize("most_shared", [0, 100])
def test_rows_are_kept_once_however_many_have_copies(spark, monkeypatch, most_shared):
    monkeypatch.setattr(copies, "MOST_SHARED", most_shared)
    distinct, copied = copies.without_copies(spark.createDataFrame(ROWS, "s string, d double"))
    assert Counter(map(tuple, distinct.collect())) == Counter(set(ROWS))
    counts = {(r.s, r.d): r.copies for r in copied.collect()}
    assert {k: n for k, n in counts.items() if n > 1} == {("a", 0.0): 2, (None, 1.0): 2}


def test_rows_without_copies_are_not_shuffled(spark):
    distinct, copied = copies.without_copies(cleaning.business_lines(_raw(spark)))
    assert distinct.count() == 40 and copied.count() == 3
    assert "hashpartitioning" not in distinct._jdf.queryExecution().toString()


def test_only_rows_that_may_have_copies_are_compared(spark, monkeypatch):
    compared, plain = [], quality.surplus_copies
    monkeypatch.setattr(quality, "surplus_copies", lambda df, *a: compared.append(df.count()) or plain(df, *a))
    assert tuple(quality.duplicate_profile(_raw(spark)).first()) == (1, 2, 3)
    assert compared == [6, 6, 6]


def test_the_load_check_does_not_shuffle_lines_without_copies(spark, scratch_dir, monkeypatch):
    _raw(spark).write.parquet(f"{scratch_dir}/rx_sales_raw.parquet")
    plans, plain = [], star.stored
    monkeypatch.setattr(star, "stored", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or plain(df, name))
    star.warehouse_load_check(spark, scratch_dir, f"{scratch_dir}/out")
    assert len(plans) == 1 and "hashpartitioning" not in plans[0]
    assert sum(spark.read.parquet(f"{scratch_dir}/out/{t}").count() for t in ("accepted", "refused")) == 40
