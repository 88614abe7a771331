"""The command line runs jobs and publishes reports."""

from __future__ import annotations

from storepulse.__main__ import main
from storepulse import jobs
from tests.compare import multiset


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_daily_turnover_report" in names and "report_suite_run" in names


def test_run_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "most_viewed")
    assert main(["run", "most_viewed_shops", "--lake", sf001, "--out", out]) == 0
    assert multiset(spark.read.parquet(out).collect()) == multiset(jobs.most_viewed_shops(spark, sf001).collect())


def test_publish_one_report(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    assert main(["reports", "--lake", sf001, "--parquet-out", out, "--only", "top10avgpay"]) == 0
    assert spark.read.parquet(f"{out}/top10avgpay").count() == 10
