"""The command line runs one job into Parquet and lists the jobs."""

from __future__ import annotations

import os
import tempfile

from marketlens.__main__ import job_names, main


def test_job_writes_its_result(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sellers")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["job", "dim_sellers", folder, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(folder, "sellers.parquet")).count()
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "mart_executive_summary" in listed and listed == job_names()
