"""Business questions on a small made-up star, with answers worked out by hand."""

import datetime
import decimal

import pytest

from salescope.operators import business
from salescope.plans import warehouse as jobs
from salescope.schemas import STAR_SCHEMAS
from tests.conftest import sf_dir

D = decimal.Decimal


@pytest.fixture(scope="module")
def star(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, STAR_SCHEMAS[name])

    place = (D("1.000000"), D("1.000000"))
    # Sales: (customer, product, rep, month, amount); Ann sells in two teams, one sale has no product.
    sales = [(1, 1, 1, 1, "100.00"), (2, 1, 1, 2, "50.50"), (3, 2, 2, 1, "100.00"), (1, 3, 2, 3, "49.50"),
             (4, None, 3, 3, "0.50"), (2, 2, 3, 2, "100.00")]
    return {
        "customer": table("dim_customer", [
            (1, "c1", "X", "DE", *place, "Pharmacy", "Retail"), (2, "c2", "Y", "DE", *place, "Hospital", "Private"),
            (3, "c3", "X", "PL", *place, "Pharmacy", "Retail"), (4, "c4", None, None, *place, "Pharmacy", "Retail")]),
        "product": table("dim_product", [(1, "P1", "K1"), (2, "P2", "K2"), (3, "P3", "K1")]),
        "rep": table("dim_sales_rep", [(1, "Ann", "M", "T1"), (2, "Ben", "M", "T1"), (3, "Ann", "M", "T2")]),
        "date": table("dim_date", [(1, datetime.date(2019, 12, 1), "December", 12, 4, 2019),
                                   (2, datetime.date(2020, 1, 1), "January", 1, 1, 2020),
                                   (3, datetime.date(2020, 3, 1), "March", 3, 1, 2020)]),
        "fact": table("fact_sales", [(i, 1, c, p, r, d, 1, D(s), D(s)) for i, (c, p, r, d, s) in enumerate(sales)]),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_country_overview(star):
    # DE 100 + 50.5 + 49.5 + 100 = 300; half of one rounds away from zero.
    assert rows(business.country_overview(star["fact"], star["customer"])) == [
        ("DE", 4, 300.0, 75.0), ("PL", 1, 100.0, 100.0), (None, 1, 1.0, 1.0)]


def test_leaderboard_splits_a_rep_by_team_and_shares_ranks(star):
    assert rows(business.rep_leaderboard(star["fact"], star["rep"])) == [
        ("Ann", "T1", 151.0, 1, 1), ("Ben", "T1", 150.0, 2, 2), ("Ann", "T2", 101.0, 3, 1)]


def test_team_performance(star):
    assert rows(business.team_performance(star["fact"], star["rep"])) == [("T1", 2, 300.0, 150.0), ("T2", 1, 101.0, 101.0)]


def test_efficiency_counts_a_city_once_for_a_rep(star):
    # Ann: X and Y, no city for the last sale; (100 + 50.5 + 0.5 + 100) / 2 = 125.5.
    assert rows(business.rep_efficiency(star["fact"], star["rep"], star["customer"])) == [
        ("Ben", 1, 150.0, 150.0), ("Ann", 2, 251.0, 126.0)]


def test_monthly_growth_follows_present_months(star):
    assert rows(business.mom_growth(star["fact"], star["date"])) == [
        (2019, 12, 200.0, None, None), (2020, 1, 150.5, 200.0, -24.75), (2020, 3, 50.0, 150.5, -66.78)]


def test_top_products_break_ties_by_name(star):
    top = business.top_products_per_country(star["fact"], star["customer"], star["product"], n=2)
    assert rows(top) == [("DE", "P1", 151.0), ("DE", "P2", 100.0), ("PL", "P2", 100.0)]


def test_class_share_is_of_all_sales(star):
    # All sales are 400.50; the sale without a product is in no class.
    assert rows(business.product_class_share(star["fact"], star["product"])) == [
        ("K1", 200.0, 49.94), ("K2", 200.0, 49.94)]


def test_channels(star):
    assert rows(business.channel_segmentation(star["fact"], star["customer"])) == [
        ("Pharmacy", "Retail", 4, 250.0), ("Hospital", "Private", 2, 151.0)]


def test_running_total_spans_years_and_teams(star):
    assert rows(business.rep_running_total(star["fact"], star["rep"], star["date"], "Ann")) == [
        ("Ann", 2019, 12, 100.0, 100.0), ("Ann", 2020, 1, 150.5, 250.5), ("Ann", 2020, 3, 0.5, 251.0)]


def test_yearly_growth_by_team(star):
    assert rows(business.team_yoy_growth(star["fact"], star["rep"], star["date"])) == [
        ("T1", 2019, 200.0, None, None), ("T1", 2020, 100.0, 200.0, -50.0), ("T2", 2020, 100.5, None, None)]


def test_estimates_stay_within_five_percent_for_thousands_of_reps(spark):
    n_reps, per_rep = 2000, 60
    fact = spark.range(n_reps * per_rep).selectExpr("id % 2000 as rep_id", "id as customer_id")
    reps = spark.range(n_reps).selectExpr("id as rep_id", "concat('r', id) as sales_rep")
    customers = fact.selectExpr("customer_id", "concat('c', customer_id) as city")
    found = business.approx_rep_reach(fact, reps, customers)
    assert found.count() == n_reps
    assert found.where(f"abs(approx_customers - {per_rep}) > 3 or abs(approx_cities - {per_rep}) > 3").count() == 0


def test_running_total_ends_at_rep_total(spark):
    found = jobs.rep_running_total(spark, sf_dir("sf0.01")).collect()
    assert found
    assert abs(found[-1]["running_total"] - sum(r["monthly_sales"] for r in found)) < 1e-6
