"""Hand-worked cases of the cleaning and ranking rules on small made-up tables."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators import business, cleaning, quality
from salescope.schemas import RAW_SCHEMA, STAR_SCHEMAS


def _raw(spark, rows):
    # Made-up extract lines for the test: names, places and amounts are invented.
    base = dict(distributor="Acme", customer_name="Apteka 1", city="Kirchsee", country="Germany",
                latitude=48.9, longitude=13.3, channel="Pharmacy", sub_channel="Retail",
                product_name="Zenepril", product_class="Cardiology", quantity=1.0, price=10.0,
                sales=10.0, month="January", year=2020, name_of_sales_rep="Ann", manager="Max",
                sales_team="Alpine", received_at=datetime.datetime(2020, 2, 1), source_file="f1.csv")
    return spark.createDataFrame([tuple({**base, **r}[f.name] for f in RAW_SCHEMA.fields) for r in rows],
                                 RAW_SCHEMA)


NINE = [
    dict(quantity=4.0, price=10.0, sales=40.0),
    dict(distributor="Acme \t", quantity=4.0, price=10.0, sales=40.0),
    dict(quantity=0.0, price=10.0, sales=0.0),
    dict(quantity=-2.0, price=10.0, sales=-20.0),
    dict(quantity=3.0, price=0.0, sales=0.0),
    dict(quantity=2.0, price=10.0, sales=20.02),
    dict(quantity=2.5, price=10.0, sales=25.0),
    dict(quantity=None, price=10.0, sales=10.0),
    dict(distributor=None, quantity=1.0, price=10.0, sales=10.0),
]


def test_nine_row_cleaning_case(spark):
    raw = _raw(spark, NINE)
    a = cleaning.cleaning_audit(raw).first()
    assert (a.raw_rows, a.duplicates_dropped, a.quarantined_rows, a.unclassified_rows, a.clean_rows,
            a.amount_mismatches) == (9, 1, 3, 1, 4, 1)
    clean = cleaning.clean_rows(raw).collect()
    assert len(clean) == 4
    assert {r.quantity for r in clean} == {4, 2, 1}
    assert all(r.date == datetime.date(2020, 1, 1) and r.month_num == 1 for r in clean)
    assert sum(r.distributor is None for r in clean) == 1
    assert any(r.sales == decimal.Decimal("25.00") and r.quantity == 2 for r in clean)


def test_short_month_name_fails_active_row(spark):
    raw = _raw(spark, [dict(month="Jan")])
    with pytest.raises(Exception, match="unknown month name"):
        cleaning.clean_rows(raw).collect()
    # The same month on a quarantined line does not stop the job.
    assert cleaning.clean_rows(_raw(spark, [dict(month="Jan", quantity=0.0)])).count() == 0


def test_nan_is_null_and_no_break_space_is_trimmed(spark):
    raw = _raw(spark, [dict(quantity=float("nan")), dict(city=" Kirchsee　")])
    lines = cleaning.business_lines(raw).collect()
    assert lines[0].quantity is None
    assert lines[1].city == "Kirchsee"


def test_keep_first_by_order_column(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "k string, t int")
    assert sorted(cleaning.drop_exact_duplicates(df, "t").collect()) == [("a", 1), ("b", 2)]
    firsts = quality.distinct_values(df, "k", "t", n=1).collect()
    assert [r.k for r in firsts] == ["a"]


def _star(spark):
    reps = spark.createDataFrame([(1, "A", "M", "T1"), (2, "B", "M", "T1"), (3, "C", "M", "T2")],
                                 STAR_SCHEMAS["dim_sales_rep"])
    d = decimal.Decimal
    customers = spark.createDataFrame(
        [(1, "c1", "X", "DE", d("1.000000"), d("1.000000"), "Pharmacy", "Retail"),
         (2, "c2", "Y", "DE", d("1.000000"), d("1.000000"), "Pharmacy", "Retail")],
        STAR_SCHEMAS["dim_customer"])
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1, 1, d("100.00"), d("100.00")), (2, 1, 2, 1, 1, 1, 1, d("100.00"), d("100.00")),
         (3, 1, 1, 1, 2, 1, 1, d("200.00"), d("200.00")), (4, 1, 1, 1, 3, 1, 1, d("100.50"), d("100.50"))],
        STAR_SCHEMAS["fact_sales"])
    return fact, reps, customers


def test_ranking_and_rounding_case(spark):
    fact, reps, customers = _star(spark)
    board = {r.sales_rep: r for r in business.rep_leaderboard(fact, reps).collect()}
    assert {k: (v.total_sales, v.overall_rank, v.team_rank) for k, v in board.items()} == \
        {"A": (200.0, 1, 1), "B": (200.0, 1, 1), "C": (101.0, 3, 1)}
    eff = {r.sales_rep: r for r in business.rep_efficiency(fact, reps, customers).collect()}
    assert {k: (v.cities_covered, v.sales_per_city) for k, v in eff.items()} == \
        {"A": (2, 100.0), "B": (1, 200.0), "C": (1, 101.0)}


def test_growth_is_null_after_a_zero_month(spark):
    d = decimal.Decimal
    dates = spark.createDataFrame([(1, datetime.date(2020, 1, 1), "January", 1, 1, 2020),
                                   (2, datetime.date(2020, 2, 1), "February", 2, 1, 2020)],
                                  STAR_SCHEMAS["dim_date"])
    fact = spark.createDataFrame([(1, 1, 1, 1, 1, 1, 1, d("0.00"), d("0.00")),
                                  (2, 1, 1, 1, 1, 2, 1, d("5.00"), d("5.00"))], STAR_SCHEMAS["fact_sales"])
    rows = business.mom_growth(fact, dates).collect()
    assert [r.mom_growth_pct for r in rows] == [None, None]
    assert rows[1].prev_month_sales == 0.0
