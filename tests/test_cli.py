"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

from ledgerlake.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in lines}
    assert {"discount_report", "kit_detection", "forum_listings", "erp_transactions_stream"} <= names
    assert len(lines) == len(jobs()) and all(len(line.split()) > 1 for line in lines)


def test_a_job_writes_parquet(spark, sf_small, tmp_path):
    out = str(tmp_path / "catalog")
    assert main(["kit_catalog", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
