"""Tests for catalog table write modes and their behavior on failure."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import assert_true, col

from sparkmarts.functions.dates import load_time_sql
from sparkmarts.sources.layout import Compression, Layout, Partitioning
from sparkmarts.sources.tables import Database, Table, build_ddl_with_defaults
from tests.comparing import rows
from tests.files import assert_fully_sorted, list_input_files

TENS_PARTITIONED_LAYOUT = Layout(
    sort_by=("id",), partitioning=Partitioning("tens", "cast(id div 10 AS int)")
)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def make_df_with_failing_partition(spark):
    """Return a DataFrame whose last partition raises an error when evaluated."""
    return spark.range(0, 40, numPartitions=4).filter(
        assert_true(col("id") < 39, "lost task").isNull()
    )


def test_overwrite_keeps_last_write_and_create_once_keeps_first(spark, database):
    overwritten_table = database.table("replaced")
    snapshot_table = database.table("snapshot")
    for row_count in (3, 2):
        overwritten_table.overwrite(spark.range(row_count))
        assert snapshot_table.create_once(spark.range(row_count)) == (row_count == 3)
    assert (ids(overwritten_table), ids(snapshot_table)) == ([0, 1], [0, 1, 2])
    assert [table.name for table in database.tables()] == ["replaced", "snapshot"]


@pytest.mark.parametrize(
    "layout",
    [Layout(), Layout(partitioning=TENS_PARTITIONED_LAYOUT.partitioning)],
    ids=["plain", "partitioned"],
)
def test_failed_overwrite_leaves_table_unchanged(spark, database, layout):
    table = database.table("t", layout)
    table.overwrite(spark.range(5, 15))
    with pytest.raises(Exception, match="lost task"):
        table.overwrite(make_df_with_failing_partition(spark))
    table.refresh()
    assert ids(table) == list(range(5, 15))


def test_failed_create_once_leaves_no_table_and_can_be_retried(spark, database):
    table = database.table("t")
    with pytest.raises(Exception, match="lost task"):
        table.create_once(make_df_with_failing_partition(spark))
    assert not table.exists()
    assert table.create_once(spark.range(1))


def test_existing_reader_keeps_snapshot_after_self_overwrite(spark, database):
    table = database.table("t")
    table.overwrite(spark.range(3))
    original_df = table.read()
    table.overwrite(original_df.select((col("id") + 10).alias("id")))
    assert ids(table) == [10, 11, 12]
    assert sorted(rows(original_df)) == [(0,), (1,), (2,)]


def test_partition_overwrite_affects_only_specified_partitions(spark, database):
    table = database.table("t", TENS_PARTITIONED_LAYOUT)
    table.overwrite(spark.range(30))
    unchanged_files = [
        file for file in list_input_files(table.read()) if file.parent.name == "tens=0"
    ]
    table.overwrite(spark.range(15, 45, 20), partitions=[1, 2, 3])
    assert ids(table) == [*range(10), 15, 35]
    assert table.partitions() == {0, 1, 3}
    assert unchanged_files and set(unchanged_files) < set(
        list_input_files(table.read())
    )


@pytest.mark.parametrize("partitions", [None, [0, 1]], ids=["whole", "partial"])
@pytest.mark.parametrize("fill", [Table.recreate_from, Table.overwrite])
def test_append_does_not_restore_overwritten_rows(spark, database, fill, partitions):
    table = database.table("t", TENS_PARTITIONED_LAYOUT)
    fill(table, spark.range(5, 25, 10))
    for appended_id in (7, 8):
        table.overwrite(spark.range(16, 17), partitions)
        table.append_row(id=appended_id)
        assert ids(table) == [appended_id, 16]


def test_overwrite_rejects_rows_outside_specified_partitions(spark, database):
    table = database.table("t", TENS_PARTITIONED_LAYOUT)
    table.overwrite(spark.range(20))
    with pytest.raises(ValueError, match="outside"):
        table.overwrite(spark.range(5, 15), partitions=[1])
    assert ids(table) == list(range(20))


def test_recreate_replaces_data_and_append_preserves_existing_files(spark, database):
    table = database.table("t", TENS_PARTITIONED_LAYOUT)
    table.recreate_from(spark.range(100, 105))
    table.recreate_from(spark.range(19, -1, -1))
    assert_fully_sorted(table.read(), "id")
    existing_files = list_input_files(table.read())
    table.append_row(id=3)
    assert ids(table) == sorted([*range(20), 3])
    assert set(existing_files) < set(list_input_files(table.read()))


def test_recreate_like_inherits_defaults_for_omitted_columns(database):
    source = database.table("original")
    target = database.table("copy", Layout(partitioning=Partitioning.by_month("at")))
    source.recreate(
        build_ddl_with_defaults(
            {"id": "int", "at": "timestamp_ntz"}, at=load_time_sql()
        )
    )
    target.recreate_like(source)
    target.append_row(id=1)
    [(_, load_time, month)] = rows(target.read())
    assert abs(load_time.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)
    assert month == load_time.year * 100 + load_time.month


def test_table_layout_is_persisted(spark, database):
    layout = Layout(
        ("id % 2", "concat(id, '\\\\')"),
        TENS_PARTITIONED_LAYOUT.partitioning,
        Compression("zstd", 5, ("id",)),
        100,
    )
    database.table("t", layout).overwrite(spark.range(20))
    assert Table.existing(spark, f"{database.name}.t").layout == layout


def test_table_location_supports_special_characters(spark, database, tmp_path):
    table = Database(spark, database.name, str(tmp_path / "it's 100% here")).table(
        "t", TENS_PARTITIONED_LAYOUT
    )
    table.overwrite(spark.range(5))
    table.overwrite(spark.range(12))
    table.append_row(id=12)
    assert ids(table) == list(range(13))
    assert all("it's 100% here" in str(file) for file in list_input_files(table.read()))


def test_rejects_invalid_arguments_without_dropping_data(spark, database):
    table = database.table("t")
    table.overwrite(spark.range(1))
    with pytest.raises(ValueError, match="itself"):
        table.recreate_like(database.table("T"))
    with pytest.raises(ValueError, match="valid name"):
        database.table("../t")
    with pytest.raises(ValueError, match="no table"):
        Table.existing(spark, f"{database.name}.missing")
    assert ids(table) == [0]
