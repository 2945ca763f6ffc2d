"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from loanlake.__main__ import available_jobs, main


def test_every_plans_job_is_listed(capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert "full_refresh" in listed and "seller_share_by_year" in listed
    assert sorted(listed) == sorted(available_jobs())


def test_job_writes_its_result(spark, sf_dir, scratch):
    out = f"{scratch}/cli_job"
    main(["job", "avg_rate_by_year", "--data", sf_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["originate_year", "avg_interest_rate", "loan_count"]
    assert written.count() == spark.read.parquet(out).select("originate_year").distinct().count()
