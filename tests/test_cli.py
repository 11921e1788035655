"""The command-line runner."""

import os
import tempfile

from bizreport.__main__ import JOBS, main
from tests.conftest import data_dir


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_job_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "stock")
    assert main(["stock_alerts", data_dir("sf0.001"), "--out", out]) == 0
    from bizreport.plans import billing

    assert spark.read.parquet(out).count() == billing.stock_alerts_job(spark, data_dir("sf0.001")).count()
