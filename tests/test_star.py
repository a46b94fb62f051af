import pytest
from pyspark.sql import functions as F

from salescope.plans import cleaning, star
from tests.compare import assert_same_rows, duckdb_over, rows_of_duck, rows_of_spark
from tests.conftest import sf_dir

CHECK_CASES = [
    (n, getattr(star, n), getattr(star, n.upper() + "_SQL"))
    for n in ["star_join", "star_unique_violations", "star_not_null_violations",
              "star_orphan_keys", "star_type_bound_violations"]
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CHECK_CASES, ids=[c[0] for c in CHECK_CASES])
def test_star_checks_match_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


def test_planted_violations_found(spark):
    root = sf_dir("odd")
    assert star.star_orphan_keys(spark, root).agg(F.sum("orphan_rows")).first()[0] > 0
    assert star.star_unique_violations(spark, root).count() > 0


def _dims_match(spark, root, table, job, natural):
    dim = job(spark, root)
    ids = [r[0] for r in dim.select(dim.columns[0]).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    clean = cleaning.clean_sales_of(spark, root)
    distinct = clean.select(*natural).distinct().count()
    assert len(ids) == distinct


DIM_CASES = [
    ("dim_distributor", star.dim_distributor_build, ["distributor"]),
    ("dim_customer", star.dim_customer_build,
     ["customer_name", "city", "country", "latitude", "longitude", "channel", "sub_channel"]),
    ("dim_product", star.dim_product_build, ["product_name", "product_class"]),
    ("dim_sales_rep", star.dim_sales_rep_build, ["sales_rep", "manager", "sales_team"]),
    ("dim_date", star.dim_date_build, ["date"]),
]


@pytest.mark.parametrize("table,job,natural", DIM_CASES, ids=[c[0] for c in DIM_CASES])
def test_dimensions_are_dense_and_distinct(spark, table, job, natural):
    _dims_match(spark, sf_dir("sf0.01"), table, job, natural)


def test_build_star_schema_counts(spark, scratch_dir):
    root = sf_dir("sf0.01")
    counts = {r.tbl: r.row_count for r in star.build_star_schema(spark, root, scratch_dir).collect()}
    clean = cleaning.clean_sales_of(spark, root)
    assert counts["fact_sales"] == clean.count()
    assert counts["dim_product"] == clean.select("product_name", "product_class").distinct().count()
    assert set(counts) == {"dim_distributor", "dim_customer", "dim_product", "dim_sales_rep",
                           "dim_date", "fact_sales"}


def test_load_star_catalog_refreshes(spark):
    root = sf_dir("sf0.01")
    first = star.load_star_catalog(spark, root, database="sales_test")
    assert_same_rows(first, duckdb_over(root), star.LOAD_STAR_CATALOG_SQL)
    again = star.load_star_catalog(spark, root, database="sales_test")
    assert_same_rows(again, duckdb_over(root), star.LOAD_STAR_CATALOG_SQL)
    assert dict(spark.table("sales_test.fact_sales").dtypes)["price"] == "decimal(10,2)"


def test_fact_build_numbers_stored_clean_rows_densely(spark):
    root = sf_dir("sf0.01")
    fact = star.fact_sales_build(spark, root)
    ids = sorted(r[0] for r in fact.select("sale_id").collect())
    assert ids == list(range(1, cleaning.clean_sales_of(spark, root).count() + 1))
    assert fact.filter("distributor_id IS NULL OR customer_id IS NULL OR product_id IS NULL "
                       "OR rep_id IS NULL OR date_id IS NULL").count() == 0


@pytest.mark.parametrize("table,job,natural", DIM_CASES, ids=[c[0] for c in DIM_CASES])
def test_dimension_members_match_sql(spark, table, job, natural):
    root = sf_dir("sf0.01")
    dim = job(spark, root)
    members = dim.drop(dim.columns[0])
    assert_same_rows(members, duckdb_over(root), star.DIMENSION_MEMBERS_SQL[table])
