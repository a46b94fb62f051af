import random

import pandas as pd
import pytest

from salescope.functions.ids import rank_desc, with_dense_id, with_file_row_number


def _made_up_rows(n=5000, seed=3):
    # Made-up values: one group holds a third of the rows, many ties, some nulls.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rnd.randint(1, 40)}")
        v = None if i % 53 == 0 else float(rnd.randint(0, 60))
        rows.append((i, g, v))
    return rows


def test_rank_matches_sql_rank(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(7)
    overall = rank_desc(df, "v", "overall")
    got = rank_desc(overall, "v", "in_group", partition_by=["g"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    pdf["overall"] = pdf["v"].rank(method="min", ascending=False)
    pdf["in_group"] = pdf.groupby(pdf["g"].fillna("<null>"))["v"].rank(method="min", ascending=False)
    merged = got.merge(pdf, on="id", suffixes=("", "_exp"))
    assert len(merged) == len(rows)
    for col in ["overall", "in_group"]:
        a, b = merged[col], merged[f"{col}_exp"]
        assert ((a.isna() & b.isna()) | (a == b)).all(), col


def test_rank_ascending(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 1.0), (3, 1.0), (4, None), (5, 2.0)], "id long, v double")
    got = {r.id: r.r for r in rank_desc(df, "v", "r", descending=False).collect()}
    assert got == {2: 1, 3: 1, 5: 3, 1: 4, 4: None}


def test_dense_ids_cover_one_to_n(spark):
    df = spark.range(0, 10_000, numPartitions=9).filter("id % 7 != 3")
    out = with_dense_id(df, "k", start=5).toPandas()
    assert sorted(out["k"]) == list(range(5, 5 + len(out)))
    assert out["id"].is_unique


def test_row_numbers_do_not_depend_on_how_files_are_split(spark, scratch_dir):
    path = scratch_dir + "/t"
    spark.range(0, 3000, numPartitions=4).write.option("parquet.block.size", 1024).parquet(path)
    first = dict(with_file_row_number(spark.read.parquet(path), "k").select("id", "k").collect())
    assert sorted(first.values()) == list(range(1, 3001))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        split = spark.read.parquet(path)
        assert split.rdd.getNumPartitions() > 4
        assert dict(with_file_row_number(split, "k").select("id", "k").collect()) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_dense_ids_of_empty_input(spark):
    df = spark.range(0)
    assert with_dense_id(df, "k").count() == 0
