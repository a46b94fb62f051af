import os

import pandas as pd
import pytest

from salescope.plans import cleaning as jobs
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import sf_dir

RAW_CASES = [
    ("cleaning_audit", jobs.cleaning_audit, jobs.CLEANING_AUDIT_SQL),
    ("quarantine_inactive", jobs.quarantine_inactive, jobs.QUARANTINE_INACTIVE_SQL),
    ("raw_table_profile", jobs.raw_table_profile, jobs.RAW_TABLE_PROFILE_SQL),
    ("raw_duplicate_profile", jobs.raw_duplicate_profile, jobs.RAW_DUPLICATE_PROFILE_SQL),
    ("nonpositive_counts", jobs.nonpositive_counts, jobs.NONPOSITIVE_COUNTS_SQL),
    ("distributor_first_seen", jobs.distributor_first_seen, jobs.DISTRIBUTOR_FIRST_SEEN_SQL),
]
CLEAN_CASES = [
    ("clean_null_counts", jobs.clean_null_counts, jobs.CLEAN_NULL_COUNTS_SQL),
    ("dataset_summary", jobs.dataset_summary, jobs.DATASET_SUMMARY_SQL),
    ("clean_sales", jobs.clean_sales_of, jobs.CLEAN_RAW_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", RAW_CASES, ids=[c[0] for c in RAW_CASES])
def test_raw_jobs_match_sql(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


@pytest.mark.parametrize("name,job,sql", CLEAN_CASES, ids=[c[0] for c in CLEAN_CASES])
def test_clean_jobs_match_sql(spark, name, job, sql):
    root = sf_dir("sf0.01")
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


def test_unknown_month_in_active_row_fails(spark):
    # The odd tables hold active rows whose month is missing.
    with pytest.raises(Exception, match="unknown month name"):
        jobs.clean_sales_of(spark, sf_dir("odd")).collect()


def test_trim_matches_python_strip(spark):
    root = sf_dir("sf0.01")
    raw = pd.read_parquet(f"{root}/rx_sales_raw.parquet").iloc[:, :18]
    for c in raw.columns:
        if raw[c].dtype == object:
            raw[c] = raw[c].map(lambda v: v.strip() if isinstance(v, str) else v)
    expected = int(raw.duplicated().sum())
    got = jobs.raw_duplicate_profile(spark, root).first()["trimmed_copies"]
    assert got == expected


def test_audit_laws(spark):
    root = sf_dir("sf0.01")
    a = jobs.cleaning_audit(spark, root).first()
    assert a.dedup_rows == a.quarantined_rows + a.unclassified_rows + a.clean_rows
    assert a.clean_rows == jobs.clean_sales_of(spark, root).count()
    d = jobs.raw_duplicate_profile(spark, root).first()
    assert d.exact_copies <= d.business_copies <= d.trimmed_copies == a.duplicates_dropped


def test_clean_job_writes_tables(spark, scratch_dir):
    root = sf_dir("sf0.01")
    first = jobs.clean_raw_sales(spark, root, out_dir=scratch_dir).count()
    out = jobs.clean_raw_sales(spark, root, out_dir=scratch_dir)
    assert first == out.count() == jobs.clean_sales_of(spark, root).count()
    run = sorted(os.listdir(f"{scratch_dir}/runs"))[-1]
    q = spark.read.parquet(f"{scratch_dir}/runs/{run}/quarantine")
    assert q.count() == jobs.quarantine_inactive(spark, root).count()
    audit = spark.read.parquet(f"{scratch_dir}/runs/{run}/cleaning_audit").first()
    assert audit.clean_rows == out.count()


def test_rep_team_moves_match_sql(spark):
    root = sf_dir("sf0.01")
    out = jobs.rep_team_moves(spark, root)
    assert out.count() > 0
    assert_same_rows(out, duckdb_over(root), jobs.REP_TEAM_MOVES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_arrival_lag_profile_matches_sql(spark, folder):
    root = sf_dir(folder)
    out = jobs.arrival_lag_profile(spark, root)
    assert_same_rows(out, duckdb_over(root), jobs.ARRIVAL_LAG_PROFILE_SQL)
    total = sum(r.lines for r in out.collect())
    assert total == spark.read.parquet(f"{root}/rx_sales_raw.parquet").count()


def test_a_held_table_survives_another_run_and_a_failed_one(spark, scratch_dir, monkeypatch):
    root = sf_dir("sf0.01")
    held = jobs.clean_raw_sales(spark, root)
    n = held.count()
    jobs.clean_raw_sales(spark, root)
    assert held.count() == n
    monkeypatch.setattr(jobs, "finish_run", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        jobs.clean_raw_sales(spark, root)
    assert jobs.clean_sales_of(spark, root).count() == n


def test_an_extract_without_active_rows_gives_an_empty_clean_table(spark, scratch_dir):
    raw = spark.read.parquet(f"{sf_dir('sf0.01')}/rx_sales_raw.parquet").where("quantity < 0")
    raw.write.parquet(f"{scratch_dir}/rx_sales_raw.parquet")
    assert jobs.clean_sales_of(spark, scratch_dir).count() == 0
    assert jobs.dataset_summary(spark, scratch_dir).count() == 1
    assert jobs.quarantine_of(spark, scratch_dir).count() > 0
