"""Landed CSV extracts, checks before the warehouse load, spellings, reconciliation and hand-over files."""

import datetime
from decimal import Decimal

import pytest

from salescope.operators import explore, loading
from salescope.operators.spelling import spelling_map
from salescope.plans import cleaning, reports, star
from salescope.schemas import CLEAN_SCHEMA, RAW_BUSINESS_COLUMNS, RAW_BUSINESS_SCHEMA
from salescope.sources import files
from salescope.sources.files import read_dated_csv, write_csv
from salescope.sources.landed import read_landed_csv
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import sf_dir

SQL_CASES = [(reports.territory_exclusivity, reports.TERRITORY_EXCLUSIVITY_SQL),
             (star.extract_vs_warehouse, star.EXTRACT_VS_WAREHOUSE_SQL), (cleaning.spelling_map, cleaning.SPELLING_MAP_SQL)]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_jobs_match_sql(spark, job, sql):
    root = sf_dir("sf0.01")
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


# Made-up lines of an extract in the order of RAW_BUSINESS_COLUMNS, as fields of a CSV file.
LINE = ['" Nord  "', '"Apo ""Löwe""\nam Markt"', '""', "", "52.5", "13.25", "Pharmacy", "Retail", "Ab, cd"[:2], "Class",
        "2.5", "10.0", "25.0", "March", "2020", "Rep", "Boss", "Team"]


def landed(folder, name, order, fields=LINE, headers=str.title, extra=()):
    by_name = dict(zip(RAW_BUSINESS_COLUMNS, fields))
    header = ",".join([*(f'"  {headers(c.replace("_", " "))} "' for c in order), *extra])
    (folder / name).write_text(f"﻿{header}\n" + ",".join([*(by_name[c] for c in order), *("x" for _ in extra)]) + "\n", "utf-8")


def test_columns_of_landed_files_are_found_by_name(spark, tmp_path):
    landed(tmp_path, "a.csv", RAW_BUSINESS_COLUMNS)
    landed(tmp_path, "b.csv", RAW_BUSINESS_COLUMNS[::-1], headers=lambda c: c.upper().replace("SUB CHANNEL", "Sub-Channel"))
    rows = read_landed_csv(spark, str(tmp_path), RAW_BUSINESS_SCHEMA)
    assert rows.schema == RAW_BUSINESS_SCHEMA
    assert [tuple(r) for r in rows.collect()] == 2 * [(
        " Nord  ", 'Apo "Löwe"\nam Markt', "", None, 52.5, 13.25, "Pharmacy", "Retail", "Ab", "Class",
        2.5, 10.0, 25.0, "March", 2020, "Rep", "Boss", "Team")]
    clean = cleaning.clean_landed_csv(spark, str(tmp_path)).collect()  # the two lines are copies
    assert [(r.distributor, r.quantity, r.sales, r.date) for r in clean] == [
        ("Nord", 2, Decimal("25.00"), datetime.date(2020, 3, 1))]


def test_a_missing_column_stops_the_job(spark, tmp_path):
    landed(tmp_path, "b.csv", [c for c in RAW_BUSINESS_COLUMNS if c != "manager"], extra=["other"])
    with pytest.raises(ValueError, match="manager"):
        read_landed_csv(spark, str(tmp_path), RAW_BUSINESS_SCHEMA)
    landed(tmp_path, "a.csv", RAW_BUSINESS_COLUMNS)
    with pytest.raises(Exception, match="b.csv"):
        read_landed_csv(spark, str(tmp_path), RAW_BUSINESS_SCHEMA).collect()


def test_names_are_looked_up_once_a_file(spark, tmp_path):
    landed(tmp_path, "a.csv", RAW_BUSINESS_COLUMNS)
    plan = read_landed_csv(spark, str(tmp_path), RAW_BUSINESS_SCHEMA)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" not in plan and "translate" not in plan


def test_large_csv_exports_are_dealt_over_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_CSV_FILE", 10)
    rows = spark.range(0, 35, 1, 1).selectExpr("id", "concat('line\n', id) AS text")
    write_csv(rows, f"{scratch_dir}/d")
    back = files.read_csv(spark, f"{scratch_dir}/d", rows.schema)
    assert len(back.inputFiles()) == 4 and sorted(back.collect()) == sorted(rows.collect())


def lines(spark, *changes):
    """Sales lines that any load takes, but for the given changes."""
    good = dict(distributor="D", customer_name="C", city="X", country=None, latitude=1.5, longitude=-179.5, channel="", sub_channel="S",
                product_name="P", product_class="K", quantity=1.0, price=2.25, sales=2.25, month="May", year=2020, sales_rep="R",
                manager=None, sales_team="T")
    schema = ", ".join(f"{c} {'double' if isinstance(v, float) else 'int' if isinstance(v, int) else 'string'}" for c, v in good.items())
    return spark.createDataFrame([tuple((good | c).values()) for c in changes], schema)


def test_load_check(spark):
    rows = lines(
        spark, {}, {"distributor": "é" * 100}, {"distributor": "é" * 101}, {"customer_name": None}, {"latitude": 1000.0},
        {"latitude": 999.9999995}, {"latitude": 1.12345678}, {"latitude": None}, {"quantity": 2147483648.0}, {"quantity": 2147483647.0},
        {"quantity": 0.5}, {"price": None}, {"price": 99999999.994}, {"price": 99999999.995}, {"sales": 1e300}, {"sales": 0.1 + 0.2})
    found = {(r.tbl, r.column_name): (r.declared_type, r.refused, r.altered) for r in loading.load_check(rows).collect()}
    assert len(found) == 17
    changed = {k: v for k, v in found.items() if v[1:] != (0, 0)}
    assert changed == {
        ("dim_distributor", "distributor_name"): ("varchar(100)", 1, 0), ("dim_customer", "customer_name"): ("varchar(150)", 1, 0),
        ("dim_customer", "latitude"): ("decimal(9,6)", 2, 1), ("fact_sales", "quantity"): ("int", 1, 1),
        ("fact_sales", "price"): ("decimal(10,2)", 2, 1), ("fact_sales", "sales"): ("decimal(12,2)", 1, 1)}
    refused = loading.with_refusals(lines(spark, {}, {"price": None, "sales_rep": None})).select("refused_by").collect()
    assert [r[0] for r in refused] == [[], ["dim_sales_rep.sales_rep", "fact_sales.price"]]


def test_load_check_splits_the_lines(spark, scratch_dir):
    counts = star.warehouse_load_check(spark, sf_dir("sf0.001"), scratch_dir)
    accepted, refused = (spark.read.parquet(f"{scratch_dir}/{t}") for t in ("accepted", "refused"))
    assert accepted.count() + refused.count() == cleaning.clean_raw_sales(spark, sf_dir("sf0.001")).count()
    assert refused.selectExpr("explode(refused_by)").count() == sum(r.refused for r in counts.collect())


def test_spellings(spark):
    # The same made-up names in composed and decomposed characters, other case and other spaces.
    values = ["Köln", "Köln", "Köln", "KÖLN", "Koln", "a  b", "a b", "Straße", "Strasse", "", None]
    rows = spark.createDataFrame([(v, "x") for v in values], "city string, other string")
    found = spelling_map(rows, ["city", "other"])
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("city", "Köln", "Köln", 1), ("city", "KÖLN", "Köln", 1), ("city", "a b", "a  b", 1)])
    better = {r["value"]: r.preferred for r in found.collect()}
    again = spark.createDataFrame([(better.get(v, v),) for v in values], "city string")
    assert spelling_map(again, ["city"]).count() == 0


def clean(spark, rows):
    names = [f.name for f in CLEAN_SCHEMA]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CLEAN_SCHEMA)


def test_territories(spark):
    sold = [("X", "B", 5), ("X", "A", 3), ("X", "A", 2), ("X", None, 10), ("Y", None, 1), (None, "A", 4)]
    rows = clean(spark, [dict(city=c, country="PL", sales_rep=r, sales=Decimal(s)) for c, r, s in sold])
    assert {r.city: tuple(r)[2:] for r in explore.territory_exclusivity(rows).collect()} == {
        "X": (2, 20.0, "A", 0.25), "Y": (0, 1.0, None, None), None: (1, 4.0, "A", 1.0)}


def test_dates_read_back_strictly(spark, scratch_dir):
    rows = spark.createDataFrame([(datetime.date(2020, 2, 29), "a"), (None, "")], "day date, text string")
    write_csv(rows, f"{scratch_dir}/d")
    assert sorted(map(str, read_dated_csv(spark, f"{scratch_dir}/d", rows.schema).collect())) == sorted(map(str, rows.collect()))
    write_csv(spark.createDataFrame([("29.02.2020", "a")], "day string, text string"), f"{scratch_dir}/e")
    with pytest.raises(Exception, match="29.02.2020"):
        read_dated_csv(spark, f"{scratch_dir}/e", rows.schema).collect()
