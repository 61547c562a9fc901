"""The command-line runner finds jobs by name and saves their result."""

from __future__ import annotations

import sys

import pytest

from pairscore import __main__ as cli


def test_finds_jobs_by_name():
    assert cli.find_job("top_pairs").__name__ == "top_pairs"
    assert cli.find_job("streaming_tagged_counts").__name__ == "streaming_tagged_counts"
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_saves_a_result(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "stop")
    monkeypatch.setattr(sys, "argv", ["pairscore", "stopword_table", "--data", small_dir, "--out", out])
    cli.main()
    saved = spark.read.parquet(out)
    assert set(saved.columns) == {"lang", "word"}
    assert saved.count() > 0
