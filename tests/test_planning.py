"""Planning jobs against SQL over the same tables, and small made-up sales with answers worked out by hand."""

import decimal
import os

import pytest

from salescope.operators import planning
from salescope.plans import planning as jobs
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import sf_dir

D = decimal.Decimal


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", ["customer_deciles", "product_affinity", "sales_change_drivers"])
def test_jobs_equal_sql(spark, job, scale):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    assert_same_rows(getattr(jobs, job)(spark, folder), duckdb_over(folder), getattr(jobs, f"{job.upper()}_SQL"), rel=1e-6)


def _facts(spark, rows):
    return spark.createDataFrame([(*r[:-1], D(r[-1])) for r in rows],
                                 "customer_id long, product_id long, rep_id long, date_id long, quantity int, sales decimal(12,2)")


def test_deciles_share_ties_and_skip_what_is_not_positive(spark):
    fact = _facts(spark, [(1, 1, 1, 1, 1, "50"), (2, 1, 1, 1, 1, "20"), (3, 1, 1, 1, 1, "20"), (4, 1, 1, 1, 1, "10"),
                          (5, 1, 1, 1, 1, "-5"), (None, 1, 1, 1, 1, "900"), (99, 1, 1, 1, 1, "900")])
    customers = spark.range(1, 7).toDF("customer_id")
    found = {r.customer_id: r.decile for r in planning.customer_deciles(fact, customers).collect()}
    assert found == {1: 10, 2: 5, 3: 5, 4: 1, 5: 0, 6: 0}
    nothing = planning.customer_deciles(fact.where("false"), customers).collect()
    assert [(r.total_sales, r.decile) for r in nothing] == [(D("0.00"), 0)] * 6


def test_affinity_counts_a_basket_once(spark):
    fact = _facts(spark, [(1, 1, 1, 1, 1, "1"), (1, 1, 1, 1, 1, "1"), (1, 2, 1, 1, 1, "1"), (1, 3, 1, 1, 1, "1"),
                          (2, 1, 1, 1, 1, "1"), (2, 9, 1, 1, 1, "1"), (None, 2, 1, 1, 1, "1")])
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "product_id long, product_name string")
    assert [tuple(r) for r in planning.product_affinity(fact, products).collect()] == [("A", "B", 1, 0.5, 1.0, 1.0)]


def test_change_is_the_sum_of_its_drivers(spark):
    # Product 1 doubles in quantity at a price 1 higher; product 2 is lost, and sales without a product are gained.
    fact = _facts(spark, [(1, 1, 1, 1, 10, "100"), (1, 2, 1, 1, 1, "7"), (1, 1, 1, 2, 20, "220"), (1, None, 1, 2, 1, "5")])
    reps = spark.createDataFrame([(1, "T")], "rep_id long, sales_team string")
    dates = spark.createDataFrame([(1, 2018), (2, 2020)], "date_id long, year int")
    assert [tuple(r) for r in planning.sales_change_drivers(fact, reps, dates).collect()] == [
        ("T", 2020, 118.0, 100.0, 20.0, 0.0, 5.0, 7.0)]
