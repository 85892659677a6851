"""Tests for the outputs of a storage study run."""

import json

import pytest

from sparkmarts.study import run
from sparkmarts.study.duckdb_sql import STEP_TOTALS
from tests.comparing import assert_matches_sql


def test_study_stops_on_failure_and_reruns_without_duplicates(
    spark, awkward_data, database, tmp_path, monkeypatch
):
    def fail_step(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(run, "recluster", fail_step)
        run.run_study(spark, awkward_data, str(tmp_path), database.name)
    [failed_run_dir] = tmp_path.iterdir()
    assert (failed_run_dir / "cohorts_base").exists() and not (
        failed_run_dir / "cohorts_opt"
    ).exists()

    steps_df = run.run_study(spark, awkward_data, str(tmp_path), database.name)
    assert_matches_sql(steps_df, STEP_TOTALS, awkward_data)
    [rerun_dir] = set(tmp_path.iterdir()) - {failed_run_dir}
    assert {path.name for path in rerun_dir.iterdir()} == {
        "parameters",
        *(row.step for row in steps_df.collect()),
    }
    steps_with_sizes = {
        sizes_dir.parent.name for sizes_dir in rerun_dir.glob("*/sizes")
    }
    assert steps_with_sizes == {
        "metrics",
        "ingest",
        "persons",
        "recluster",
        "recompress",
    }
    [parameters_file] = rerun_dir.glob("parameters/*.json")
    assert json.loads(parameters_file.read_text())["data_dir"] == awkward_data
