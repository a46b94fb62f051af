import pytest

from salescope.plans import reports as jobs
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import sf_dir

CLEAN_CASES = [
    (n, getattr(jobs, n), getattr(jobs, n.upper() + "_SQL")) for n in [
        "sales_by_country", "sales_by_channel", "sales_by_rep", "team_stats",
        "sales_by_product_class", "monthly_trend", "top_cities", "rep_coverage",
        "performance_spread", "kpi_cards", "rep_efficiency_view", "country_share",
        "product_class_ordered", "product_mix", "channel_mix", "product_sales_by_country",
        "sales_by_team", "rep_year_matrix", "geo_drilldown",
    ]
]
LOG_CASES = [(n, getattr(jobs, n), getattr(jobs, n.upper() + "_SQL"))
             for n in ["actual_vs_predicted", "forecast_error_by_rep"]]


@pytest.mark.parametrize("name,job,sql", CLEAN_CASES, ids=[c[0] for c in CLEAN_CASES])
def test_clean_reports_match_sql(spark, name, job, sql):
    root = sf_dir("sf0.01")
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", LOG_CASES, ids=[c[0] for c in LOG_CASES])
def test_log_reports_match_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


def test_flat_table_matches_sql(spark, scratch_dir):
    root = sf_dir("sf0.01")
    flat = jobs.flat_reporting_table(spark, root, out_dir=scratch_dir)
    assert_same_rows(flat, duckdb_over(root), jobs.FLAT_REPORTING_TABLE_SQL)


def test_country_shares_add_to_one(spark):
    shares = [r.share for r in jobs.country_share(spark, sf_dir("sf0.01")).collect()]
    assert abs(sum(shares) - 1) < 1e-12
