import os

from salescope.__main__ import main
from tests.conftest import sf_dir


def test_run_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "eff")
    assert main(["run", "rep_efficiency", "--tables", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
