"""Tests for running corpus jobs from the command line."""

import runpy

import pytest


def test_job_parses_options_and_writes_output(spark, small_dir, tmp_path, monkeypatch):
    output = str(tmp_path / "neighbours")
    options = ["--k", "2", "--query-every", "1000000", "--output", output]
    monkeypatch.setattr("sys.argv", ["llm", "nearest_neighbours", small_dir, *options])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("laborfisc.llm", run_name="__main__")
    assert [
        row["rank"] for row in spark.read.parquet(output).orderBy("rank").collect()
    ] == [1, 2]
