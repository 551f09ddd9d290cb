"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from keytally import cli


def test_runs_a_job_into_a_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "growth")
    cli.main(["year_on_year_by_state", small_dir, "--out", out])
    assert spark.read.parquet(out).columns == ["state", "growth"]
