import os

from cardwatch.__main__ import JOBS, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_runs_a_job_to_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "route-counts")
    assert main(["route_counts", small_dir, "--out", out]) == 0
    result = spark.read.parquet(out)
    assert result.columns == ["day", "route", "n_messages"]
    total = result.agg({"n_messages": "sum"}).first()[0]
    assert total == spark.read.parquet(os.path.join(small_dir, "tx_messages.parquet")).count()
