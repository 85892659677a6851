"""Tests for the shared working directory and per-job session settings."""

from types import SimpleNamespace

import pytest

from sparkmarts.operators.centrality import membership_rank
from sparkmarts.session import build_session, fallback_settings, build_tuned_session
from sparkmarts.sources.layout import Compression, Layout
from sparkmarts.sources.maintenance import recompress
from sparkmarts.workspace import Intermediates, materialize, get_shared_root
from tests.files import list_input_files, local_path

PARTITIONS = "spark.sql.shuffle.partitions"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    root = local_path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        file.is_relative_to(root)
        for file in list_input_files(materialize(spark.range(3), "test"))
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_local_session_creates_and_reuses_default_checkpoint_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert local_path(get_shared_root(local_session)).is_dir()
    assert get_shared_root(local_session) == dirs[1] == dirs[-1]


def test_intermediates_are_deleted_on_context_exit(spark):
    with Intermediates(spark, "test") as intermediates:
        intermediate_df = intermediates.materialize(spark.range(3))
        result_df = materialize(intermediate_df, "test")
    assert not any(file.exists() for file in list_input_files(intermediate_df))
    assert result_df.count() == 3


def test_tuned_session_inherits_settings_without_modifying_parent(spark, configure):
    configure(BATCH_ROWS, 77)
    tuned_session = build_tuned_session(spark, {PARTITIONS: "3"})
    assert (tuned_session.conf.get(BATCH_ROWS), tuned_session.conf.get(PARTITIONS)) == (
        "77",
        "3",
    )
    assert spark.conf.get(PARTITIONS) == "8"


def test_tuned_jobs_run_in_reused_session_with_different_checkpoint_dir(
    spark, database, tmp_path
):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    session = build_session(
        settings={
            "spark.checkpoint.dir": str(tmp_path),
            TIME_ZONE_KEY: spark.conf.get(TIME_ZONE_KEY),
        }
    )
    try:
        assert get_shared_root(build_tuned_session(session, {})) == str(tmp_path)
        source = database.table("plain")
        target = database.table("packed", Layout(compression=Compression("zstd")))
        source.overwrite(session.range(10))
        recompress(source, target)
        assert target.read().count() == 10
        assert (
            membership_rank(
                session.range(6).selectExpr("id AS member", "id % 2 AS group"), 2
            ).count()
            == 6
        )
    finally:
        build_session(
            settings={
                "spark.checkpoint.dir": original_dir,
                TIME_ZONE_KEY: spark.conf.get(TIME_ZONE_KEY),
            }
        )


def test_fallback_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    with fallback_settings(spark, {PARTITIONS: "3", BATCH_ROWS: "77"}):
        assert (spark.conf.get(PARTITIONS), spark.conf.get(BATCH_ROWS)) == ("8", "77")
    assert spark.conf.get(BATCH_ROWS, None) is None
