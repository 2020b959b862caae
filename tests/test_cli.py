"""The command-line entry point lists the jobs and writes a job's result to a new folder."""

import os

from estate_analytics.__main__ import available_jobs, main


def test_list_and_write(spark, data_dir, tmp_path, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "count_by_floor" in listed and "stream_bonuses" in listed
    assert set(listed) == set(available_jobs())
    out = str(tmp_path / "floors")
    assert main(["count_by_floor", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["floor", "n_listings"] and written.count() > 0
