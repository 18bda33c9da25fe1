"""The command-line runner lists the jobs and runs one."""

import os
import tempfile

from shoplens.__main__ import available_jobs, main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available_jobs()) > 90
    assert all("\t" in line and line.split("\t")[1] for line in out)


def test_run_writes_the_result(spark, data_root, capsys):
    target = os.path.join(tempfile.mkdtemp(prefix="shoplens-cli-"), "out")
    assert main(["run", "user_activity", f"{data_root}/sf0.001", "--output", target]) == 0
    assert spark.read.parquet(target).columns == ["event_type", "users"]
    assert main(["run", "top_purchased_brands", f"{data_root}/sf0.001"]) == 0
    assert "top_purchased_brands:" in capsys.readouterr().out
