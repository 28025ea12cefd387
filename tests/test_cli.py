"""The command line runs a named job and writes or prints its result."""

import os

import pytest

from hexagone.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == job_names()
    assert any(line.startswith("refresh_warehouse") and "publish" in line for line in lines)


def test_writes_the_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "total")
    assert main(["total_deaths", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).collect()[0].total >= 0


def test_rejects_an_unknown_job(small_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", small_dir])
