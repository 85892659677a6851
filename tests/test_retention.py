"""Tests for reporting and deleting superseded files, and for rolling up expired months into a history table."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from sparkmarts.plans.metrics import history, jobs
from sparkmarts.sources import retention, tables
from sparkmarts.sources.datasets import METRIC_SAMPLES
from sparkmarts.sources.tables import Database, Table
from sparkmarts.study import duckdb_sql, queries
from tests.building import make_df
from tests.comparing import assert_matches_sql, get_physical_plan, rows
from tests.files import list_input_files, local_path
from tests.test_tables import TENS_PARTITIONED_LAYOUT, ids


def list_stored_files(table):
    return set(local_path(table.database.folder()).glob(f"{table.name}-*/**/*.parquet"))


def get_file_stats(files):
    total_bytes = sum(file.stat().st_size for file in files)
    return (
        len(files),
        sum(pq.read_metadata(file).num_rows for file in files),
        total_bytes,
    )


def interrupt(*_):
    raise InterruptedError


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_builtin_report_row_counts_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    report_df = queries.superseded_files_report(spark, data_dir).select(
        "table_name", "active_rows", "inactive_rows"
    )
    assert_matches_sql(report_df, duckdb_sql.LIVE_AND_SUPERSEDED_ROWS, data_dir)
    cleanup_df = queries.superseded_files_cleanup(spark, data_dir).drop(
        "deleted_files", "deleted_bytes", "retained_files"
    )
    assert_matches_sql(cleanup_df, duckdb_sql.ROWS_AFTER_CLEANUP, data_dir)


def test_reports_match_stored_files_and_cleanup_is_idempotent(spark, sample_data):
    rewritten_tables = queries.create_rewritten_tables(spark, sample_data)
    active_files = {
        table: set(list_input_files(table.read())) for table in rewritten_tables
    }
    superseded_stats = {
        table: get_file_stats(list_stored_files(table) - active_files[table])
        for table in rewritten_tables
    }
    states_df = retention.summarize_file_states(rewritten_tables)
    assert set(rows(states_df)) == {
        (table.name, *get_file_stats(active_files[table]), *superseded_stats[table])
        for table in rewritten_tables
    }
    assert "content" not in get_physical_plan(states_df)

    for deleted_stats in (superseded_stats, dict.fromkeys(superseded_stats, (0, 0, 0))):
        report_df = retention.delete_superseded(rewritten_tables, datetime.now(UTC))
        assert set(rows(report_df)) == {
            (table.name, table.read().count(), *deleted_stats[table], 0, 0)
            for table in rewritten_tables
        }
        assert all(
            list_stored_files(table) == active_files[table]
            for table in rewritten_tables
        )


def test_cleanup_skips_recently_superseded_uncommitted_and_other_table_files(
    spark, database, tmp_path, monkeypatch
):
    database = Database(spark, database.name, str(tmp_path / "it's 100% here"))
    table = database.table("t", TENS_PARTITIONED_LAYOUT)
    other_table = database.table("t_2")
    for target_table in (table, other_table, other_table):
        target_table.overwrite(spark.range(30))
    expired_files = {
        file for file in list_input_files(table.read()) if file.parent.name == "tens=0"
    }
    table.overwrite(spark.range(1), [0])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_partition_spec", interrupt)
        table.overwrite(spark.range(10, 30), [1, 2])
    cutoff = datetime.now(UTC)
    table.drop_partitions([1])

    files_before = list_stored_files(table) | list_stored_files(other_table)
    retention.delete_superseded([database.table(table.name)], cutoff)
    assert (
        list_stored_files(table) | list_stored_files(other_table)
        == files_before - expired_files
    )
    table.append_row(id=11)
    assert ids(table) == [0, 11, *range(20, 30)]


def test_files_from_previous_process_are_listed_but_not_deleted(spark, database):
    table = database.table("t")
    table.overwrite(spark.range(3))
    previous_files = set(list_input_files(table.read()))
    del tables.PROCESS_OWNED_FOLDERS[local_path(table.location()).name]
    table.overwrite(spark.range(5))
    report = retention.delete_superseded([table], datetime.now(UTC)).first()
    assert (report.deleted_files, report.retained_rows) == (0, 3)
    assert {
        local_path(row.path) for row in retention.list_superseded_files(table).collect()
    } == previous_files


def test_expiry_recovers_from_interruption_and_merges_late_rows_exactly(
    spark, database, monkeypatch
):
    def make_metrics_df(*readings):
        records = [
            (value, "", datetime(2025, month, 1), "A") for month, value in readings
        ]
        return make_df(spark, METRIC_SAMPLES.columns, records)

    def collect_report():
        return sorted(
            (day.month, *rest)
            for day, _, *rest in rows(
                history.build_daily_report(raw_table, history_table)
            )
        )

    raw_table = jobs.get_metrics_table(database)
    history_table = history.get_history_table(database)
    jobs.load_metrics(
        make_metrics_df((10, 1), (10, 1), (10, 70_000), (11, 0), (12, 4)), raw_table
    )
    december_files = [
        file
        for file in list_input_files(raw_table.read())
        if file.parent.name == "month_key=202512"
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "drop_partitions", interrupt)
        history.expire_months(raw_table, history_table, 202511)
    assert collect_report() == [
        (10, "raw", 3, 70_002, 2),
        (11, "raw", 1, 0, 1),
        (12, "raw", 1, 4, 1),
    ]

    assert history.expire_months(raw_table, history_table, 202511) == [202510]
    raw_table.append(make_metrics_df((10, 1), (10, -2)))
    for expired_months in ([202510, 202511], []):
        assert history.expire_months(raw_table, history_table, 202512) == expired_months
        assert collect_report() == [
            (10, "history", 5, 70_001, 3),
            (11, "history", 1, 0, 1),
            (12, "raw", 1, 4, 1),
        ]
    assert list_input_files(raw_table.read()) == december_files
