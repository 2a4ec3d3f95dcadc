"""The command-line entry point."""

from __future__ import annotations

from tillroll.__main__ import _job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "units_by_product" in names and "sales_report" in names
    assert names == _job_names()


def test_runs_a_job(spark, sf001, tmp_path):
    out = tmp_path / "weekly"
    assert main(["weekly_profit", sf001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
