"""The command line lists jobs and runs one."""

import os

from tally.__main__ import jobs, main
from tests.conftest import data_root


def test_runs_a_job_to_parquet(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "balances")
    assert main(["account_balance", d, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
