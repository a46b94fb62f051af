import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salescope.plans import streams as jobs
from salescope.plans.cleaning import CLEAN_RAW_SALES_SQL
from salescope.schemas import RAW_SCHEMA
from salescope.operators.cleaning import business_lines
from salescope.streaming import ingest, merge
from salescope.streaming.lines import LineLog, NewLines, line_hash
from salescope.streaming.merge import StarMerger, start_star_merge
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import sf_dir

CASES = [(n, getattr(jobs, n), getattr(jobs, n.upper() + "_SQL"))
         for n in ["stream_clean_ingest", "stream_monthly_sales", "stream_dedup_landing",
                   "incremental_star_merge"]]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_jobs_match_batch_sql(spark, name, job, sql):
    root = sf_dir("sf0.001")
    assert_same_rows(job(spark, root), duckdb_over(root), sql)


def test_dedup_landing_on_odd_rows(spark):
    root = sf_dir("odd")
    assert_same_rows(jobs.stream_dedup_landing(spark, root), duckdb_over(root),
                     jobs.STREAM_DEDUP_LANDING_SQL)


def _land(root: str, landing: str, parts: int) -> list[str]:
    """Split the raw table into landing files by source file, in arrival order."""
    table = pq.read_table(os.path.join(root, "rx_sales_raw.parquet")).sort_by("received_at")
    files = sorted(set(table.column("source_file").to_pylist()),
                   key=lambda f: min(t for t, s in zip(table.column("received_at").to_pylist(),
                                                       table.column("source_file").to_pylist()) if s == f))
    chunk = max(1, len(files) // parts)
    groups = [files[i:i + chunk] for i in range(0, len(files), chunk)]
    paths = []
    for i, group in enumerate(groups):
        mask = [s in set(group) for s in table.column("source_file").to_pylist()]
        part = table.filter(mask)
        path = os.path.join(landing, f"part-{i:04d}.parquet")
        pq.write_table(part, path + ".tmp")
        paths.append(path)
    return paths


def _arrive(paths):
    for p in paths:
        os.rename(p + ".tmp", p)


def test_clean_ingest_restarts_without_loss_or_repeats(spark, scratch_dir):
    root = sf_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = _land(root, landing, 6)
    out = os.path.join(scratch_dir, "out")
    half = len(paths) // 2
    _arrive(paths[:half])
    ingest.start_clean_ingest(spark, landing, out, max_files_per_trigger=1).awaitTermination()
    _arrive(paths[half:])
    ingest.start_clean_ingest(spark, landing, out, max_files_per_trigger=2).awaitTermination()
    assert_same_rows(ingest.read_clean_ingest(spark, out), duckdb_over(root), CLEAN_RAW_SALES_SQL)
    batches = spark.read.parquet(os.path.join(out, "clean_sales")).select("batch_id").distinct().count()
    assert batches > 2


def test_monthly_sales_revised_across_batches(spark, scratch_dir):
    root = sf_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = _land(root, landing, 5)
    _arrive(paths)
    out = os.path.join(scratch_dir, "out")
    ingest.start_monthly_sales(spark, landing, out, max_files_per_trigger=1).awaitTermination()
    assert_same_rows(ingest.read_monthly_sales(spark, out), duckdb_over(root), jobs.STREAM_MONTHLY_SALES_SQL)


def test_star_merge_batches_replays_and_resumes(spark, scratch_dir):
    root = sf_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = _land(root, landing, 4)
    _arrive(paths)
    star_dir = os.path.join(scratch_dir, "star")
    start_star_merge(spark, landing, star_dir, os.path.join(scratch_dir, "ck1"),
                     max_files_per_trigger=1).awaitTermination()
    merger = StarMerger(spark, star_dir)
    assert_same_rows(merger.row_counts(), duckdb_over(root), jobs.INCREMENTAL_STAR_MERGE_SQL)
    ids = [r[0] for r in merger.fact().select("sale_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    before = {r.tbl: r.row_count for r in merger.row_counts().collect()}
    # The same files fed again through a new query change nothing.
    start_star_merge(spark, landing, star_dir, os.path.join(scratch_dir, "ck2")).awaitTermination()
    assert {r.tbl: r.row_count for r in merger.row_counts().collect()} == before
    # Replaying an uncommitted batch id recomputes and replaces only its own partitions.
    raw = spark.read.parquet(paths[0])
    merger.merge_batch(raw, 10_000)
    merger.merge_batch(raw, 10_000)
    assert {r.tbl: r.row_count for r in merger.row_counts().collect()} == before


def test_unknown_month_stops_the_stream(spark, scratch_dir):
    with pytest.raises(Exception, match="unknown month name"):
        ingest.start_clean_ingest(spark, os.path.join(sf_dir("odd"), "rx_sales_raw.parquet"),
                                  os.path.join(scratch_dir, "out")).awaitTermination()


def _made_up_line(distributor, customer, latitude=0.0, source="a.csv"):
    """A made-up extract line for merge tests; only the named fields vary."""
    return (distributor, customer, "Halle", "Germany", latitude, 11.97, "Hospital", "Private",
            "Ionclotide", "Cardiology", 1.0, 2.5, 2.5, "January", 2018, "Ada Lin", "Bo Kay", "Alfa",
            datetime.datetime(2018, 2, 3), source)


def test_star_merge_settles_hash_matches_exactly(spark, scratch_dir):
    merger = StarMerger(spark, os.path.join(scratch_dir, "star"))
    merger.merge_batch(spark.createDataFrame(
        [_made_up_line("Nord", None), _made_up_line("Sud", "Apo")], RAW_SCHEMA), 1)
    # Moving a value to the neighbouring null column keeps the hash (nulls are
    # skipped) but makes a different line; -0.0 equals 0.0, so that line is a re-send.
    resent = [_made_up_line(None, "Nord", source="b.csv"),
              _made_up_line("Sud", "Apo", latitude=-0.0, source="b.csv"),
              _made_up_line("West", "Apo", source="b.csv")]
    rows = spark.createDataFrame(resent, RAW_SCHEMA)
    hashes = [r[0] for r in rows.select(line_hash()).collect()]
    assert hashes[0] == spark.createDataFrame([_made_up_line("Nord", None)], RAW_SCHEMA) \
        .select(line_hash()).first()[0]
    merger.merge_batch(rows, 2)
    counts = {r.tbl: r.row_count for r in merger.row_counts().collect()}
    assert counts["fact_sales"] == 4
    assert counts["dim_distributor"] == 4
    assert counts["dim_customer"] == 3
    seen = merger.seen_lines(None, ["2018_mJanuary"]).select("line_hash")
    assert "struct<line_hash:bigint>" in seen._jdf.queryExecution().executedPlan().toString()


def test_line_log_keeps_first_arrivals_and_replays(spark, scratch_dir):
    log = LineLog(spark, os.path.join(scratch_dir, "lines"))

    def batch(rows):
        return business_lines(spark.createDataFrame(rows, RAW_SCHEMA))

    def first_seen(rows, batch_id):
        new = log.first_seen(batch(rows), batch_id)
        try:
            got = sorted((r.distributor, r.customer_name) for r in new.lines.collect())
            new.record()
        finally:
            new.release()
        return got

    # One line copied many times in its batch counts once; padding is trimmed first.
    hot = [_made_up_line("Nord", "Apo")] * 500 + [_made_up_line(" Nord\t", "Apo")]
    assert first_seen(hot, 0) == [("Nord", "Apo")]
    later = [_made_up_line("Nord", "Apo", source="b.csv"), _made_up_line("Sud", None, source="b.csv")]
    assert first_seen(later, 1) == [("Sud", None)]
    # A replayed batch id sees only earlier batches, so it yields the same lines again.
    assert first_seen(later, 1) == [("Sud", None)]
    assert first_seen(later, 2) == []


def test_line_log_keeps_empty_and_null_months_apart(spark, scratch_dir):
    log = LineLog(spark, os.path.join(scratch_dir, "lines"))

    def month_of(line, month):
        return line[:13] + (month,) + line[14:]

    # Made-up quarantined lines (zero quantity): one sold in a blank month, one in no month.
    blank = month_of(_made_up_line("Ost", "Apo")[:10] + (0.0,) + _made_up_line("Ost", "Apo")[11:], " ")
    missing = month_of(blank, None)

    def first_seen(rows, batch_id):
        new = log.first_seen(business_lines(spark.createDataFrame(rows, RAW_SCHEMA)), batch_id)
        try:
            got = sorted((r.month is None, r.month) for r in new.lines.collect())
            new.record()
        finally:
            new.release()
        return got

    assert first_seen([blank], 0) == [(False, "")]
    assert first_seen([blank, missing], 1) == [(True, None)]
    assert first_seen([blank, missing], 2) == []


def test_a_landing_file_split_over_two_batches_is_merged_whole(spark, scratch_dir):
    merger = StarMerger(spark, os.path.join(scratch_dir, "star"))
    merger.merge_batch(spark.createDataFrame([_made_up_line("Nord", "Apo")], RAW_SCHEMA), 1)
    merger.merge_batch(spark.createDataFrame([_made_up_line("Sud", "Apo")], RAW_SCHEMA), 2)
    assert merger.fact().count() == 2


def test_a_redone_batch_that_has_nothing_new_leaves_no_rows_behind(spark, scratch_dir, monkeypatch):
    merger = StarMerger(spark, os.path.join(scratch_dir, "star"))
    lines = spark.createDataFrame([_made_up_line("Nord", "Apo")], RAW_SCHEMA)

    def stop(*_):
        raise OSError("stopped")

    # The first try of batch 1 writes its members and facts but stops before its commit mark.
    with monkeypatch.context() as m:
        m.setattr(StarMerger, "_write_marks", stop)
        with pytest.raises(OSError):
            merger.merge_batch(lines, 1)
    merger.merge_batch(lines, 2)  # another feed commits the same line meanwhile
    merger.merge_batch(lines, 1)
    counts = {r.tbl: r.row_count for r in merger.row_counts().collect()}
    assert counts["fact_sales"] == counts["dim_distributor"] == counts["dim_customer"] == 1


def test_merged_facts_are_not_shuffled_for_dimensions_the_planner_finds_large(spark, scratch_dir, monkeypatch):
    plans, plain = {}, merge.write_batch

    def write(df, path, *args, **kwargs):
        plans[os.path.basename(path)] = df._jdf.queryExecution().executedPlan().toString()
        plain(df, path, *args, **kwargs)

    monkeypatch.setattr(merge, "write_batch", write)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10b")
    try:
        merger = StarMerger(spark, os.path.join(scratch_dir, "star"))
        merger.merge_batch(spark.createDataFrame([_made_up_line("Nord", "Apo")], RAW_SCHEMA), 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans["fact_sales"].count("BroadcastHashJoin [coalesce(") == 5
    assert merger.fact().count() == 1


def test_a_batch_without_copies_is_not_shuffled_whole(spark, scratch_dir):
    log = LineLog(spark, os.path.join(scratch_dir, "lines"))
    rows = [_made_up_line("Nord", "Apo"), _made_up_line("Sud", "Apo")]
    new = log.first_seen(business_lines(spark.createDataFrame(rows, RAW_SCHEMA)), 0)
    assert "hashpartitioning" not in new.lines._jdf.queryExecution().toString()
    new.record()
    assert new.lines.count() == 2 and all("batch_id=0" in f for f in new.lines.inputFiles())


def test_monthly_totals_are_taken_from_recorded_lines(spark, scratch_dir, monkeypatch):
    spark.createDataFrame([_made_up_line("Nord", "Apo")], RAW_SCHEMA).write.parquet(f"{scratch_dir}/in")
    steps, record, write = [], NewLines.record, ingest.write_batch
    monkeypatch.setattr(NewLines, "record", lambda self: steps.append("record") or record(self))
    monkeypatch.setattr(ingest, "write_batch", lambda *a: steps.append("write") or write(*a))
    ingest.start_monthly_sales(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").awaitTermination()
    assert steps == ["record", "write"]


def test_landed_lines_are_passed_on_once_over_batches(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    for names in (["Nord", "Nord", "Sud"], [" Nord", "West"]):
        spark.createDataFrame([_made_up_line(n, None) for n in names], RAW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        ingest.start_dedup_landing(spark, source, out).awaitTermination()
    assert sorted(r.distributor for r in spark.read.parquet(f"{out}/lines").collect()) == ["Nord", "Sud", "West"]
    assert {r.distributor: r.copies for r in ingest.read_dedup_landing(spark, out).collect()} == {"Nord": 3, "Sud": 1, "West": 1}
