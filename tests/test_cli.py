"""The command-line entry lists jobs and runs one into Parquet."""

from __future__ import annotations

from zonecast.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"zone_imbalance_cells", "trips_to_labelled_splits", "train_model",
            "stream_zone_cells", "cells_upsert", "scenario_surge_report"} <= names
    assert len(names) >= 75


def test_runs_a_job_into_parquet(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "levels")
    assert main(["surge_level_counts", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
    assert main(["--list"]) == 0
    assert "zone_imbalance_cells:" in capsys.readouterr().out
