"""The command line lists jobs, runs one, and fails the copy verdict with exit status 1."""

import os

from feedline.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    listed = [line.split()[0] for line in lines]
    assert listed == sorted(JOBS) and "orders_silver" in listed
    assert all(len(line.split()) > 1 for line in lines)


def test_run_writes_output_and_verdict_fails(spark, tables_dir, scratch):
    out = os.path.join(scratch, "gold")
    assert main(["run", "revenue_by_customer", tables_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "copy_verdict", tables_dir, "--rows", "1"]) == 1
    assert main(["run", "verify_landing", tables_dir, "--rows", "1"]) == 1
