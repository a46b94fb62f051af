import pytest

from salescope.plans import warehouse
from salescope.plans.cleaning import CLEAN_RAW_SALES_SQL, QUARANTINE_INACTIVE_SQL, clean_sales_of
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rep_scorecard_matches_sql(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(warehouse.rep_scorecard(spark, root), duckdb_over(root), warehouse.REP_SCORECARD_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (warehouse.approx_rep_reach, warehouse.APPROX_REP_REACH_EXACT_SQL),
    (warehouse.approx_kpi_distincts, warehouse.APPROX_KPI_DISTINCTS_EXACT_SQL),
], ids=["approx_rep_reach", "approx_kpi_distincts"])
def test_approx_within_five_percent(spark, folder, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), duckdb_over(root), sql, rel=0.05)


def test_csv_keeps_nulls_empties_quotes_and_padding(spark, scratch_dir):
    from salescope.sources.files import read_csv, write_csv
    rows = [(1, None), (2, ""), (3, "  pad  "), (4, 'say "hi"'), (5, "a,b"), (6, "two\nlines"), (7, "\ttab")]
    df = spark.createDataFrame(rows, "id int, s string")
    write_csv(df, scratch_dir + "/t")
    assert sorted(read_csv(spark, scratch_dir + "/t", df.schema).collect()) == sorted(df.collect())


def test_landed_csv_with_desktop_headers_cleans_like_parquet(spark, scratch_dir):
    from salescope.operators import cleaning
    from salescope.sources.files import read_raw_csv
    from salescope.sources.tables import read_raw_sales
    root = sf_dir("sf0.001")
    raw = read_raw_sales(spark, root)
    headers = {"sub_channel": "Sub-channel", "name_of_sales_rep": "Name of Sales Rep",
               "product_class": " Product Class", "customer_name": "Customer Name"}
    raw.toDF(*[headers.get(c, c.title()) for c in raw.columns]).write.option("header", "true") \
        .option("escape", '"').csv(scratch_dir + "/landed")
    landed = cleaning.normalize_columns(read_raw_csv(spark, scratch_dir + "/landed"))
    assert landed.columns == raw.columns
    assert cleaning.clean_rows(landed).count() == cleaning.clean_rows(raw).count()
