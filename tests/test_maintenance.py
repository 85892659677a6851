"""Tests that reclustering, recompression and compaction preserve all rows and produce the expected file layout."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sparkmarts.plans.metrics.jobs import METRICS_LAYOUT
from sparkmarts.plans.persons import jobs
from sparkmarts.sources import maintenance, retention
from sparkmarts.sources.datasets import AS_OF, METRIC_SAMPLES, PERSONS
from sparkmarts.sources.layout import Compression, Layout
from sparkmarts.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.files import (
    assert_fully_sorted,
    get_column_chunks,
    list_input_files,
    local_path,
)

REGION_ORDER = ("region", "is_marital", "date_birth")


def count_files_per_partition(table):
    return Counter(file.parent.name for file in list_input_files(table.read()))


@pytest.fixture
def register(database):
    """Return the three persons tables, with `task_rows` lowered so the sample data spans multiple files."""
    tables = jobs.get_persons_tables(database).values()
    return [
        replace(table, layout=replace(table.layout, task_rows=1500)) for table in tables
    ]


@pytest.fixture
def fragmented(spark, sample_data, database):
    table = database.table("metrics", METRICS_LAYOUT)
    maintenance.write_uncompacted(METRIC_SAMPLES.read(spark, sample_data), table)
    return table


def test_rewrites_preserve_rows_and_leave_source_unchanged(
    spark, sample_data, register
):
    base, reclustered, recompressed = register
    base_stats = jobs.load_persons_and_report_size(
        PERSONS.read(spark, sample_data), base, AS_OF
    )
    base_files = list_input_files(base.read())
    assert (base_stats.rows_cnt, base_stats.files_cnt) == (
        base.read().count(),
        len(base_files),
    )
    assert_fully_sorted(base.read(), "date_birth")

    for _ in range(2):
        assert jobs.recluster_persons(base, reclustered).rows_cnt == base_stats.rows_cnt
        compression_stats, column_codecs = jobs.recompress_persons(
            reclustered, recompressed
        )
    assert (
        compression_stats.src_rows == compression_stats.tgt_rows == base_stats.rows_cnt
    )
    assert [column.codecs for column in column_codecs] == ["ZSTD"] * 6
    assert list_input_files(base.read()) == base_files
    for table in (reclustered, recompressed):
        assert (
            len(list_input_files(table.read()))
            > spark.sparkContext.defaultParallelism // 2
        )
        assert_fully_sorted(table.read(), *REGION_ORDER)
        assert_same_rows(table.read(), base.read())


def test_recompress_preserves_sort_order_of_partitioned_table(
    spark, sample_data, database
):
    source = database.table("source", METRICS_LAYOUT)
    target = database.table(
        "target",
        replace(METRICS_LAYOUT, compression=Compression("gzip", None, ("int_val",))),
    )
    source.overwrite(METRIC_SAMPLES.read(spark, sample_data))
    maintenance.recompress(source, target)
    assert_fully_sorted(target.read(), "str_val", "int_val")
    assert {chunk.compression for chunk in get_column_chunks(target.read())} == {"GZIP"}


def test_wide_decimals_are_readable_with_delta_encoding_and_page_skipping(
    spark, database
):
    table = database.table(
        "wide", Layout(compression=Compression("zstd", 1, ("number",)))
    )
    df = spark.range(0, 30_000, numPartitions=1)
    table.overwrite(
        df.selectExpr(
            "cast(id AS decimal(20,0)) AS number",
            "rpad(lpad(id, 5, '0'), 300, 'x') AS text",
        )
    )
    assert (
        table.read().filter("text > '25000'").agg(F.min("number")).first()[0] == 25_000
    )


def test_recompress_rejects_sort_order_change(register):
    source, _, target = register
    with pytest.raises(ValueError, match="recluster"):
        maintenance.recompress(source, target)


def test_compaction_writes_one_sorted_file_per_small_partition_and_retains_old_files(
    spark, sample_data, fragmented
):
    original_files = list_input_files(fragmented.read())
    partition_stats = maintenance.compact(fragmented)
    assert sum(stats.files for stats in partition_stats) == len(original_files) > 20
    assert set(count_files_per_partition(fragmented).values()) == {1}
    assert_fully_sorted(fragmented.read(), "str_val", "int_val")
    assert_same_rows(fragmented.read_data(), METRIC_SAMPLES.read(spark, sample_data))
    superseded_files = {
        local_path(row.path)
        for row in retention.list_superseded_files(fragmented).collect()
    }
    assert superseded_files == set(original_files) - set(
        list_input_files(fragmented.read())
    )
    assert all(file.exists() for file in original_files)


def test_large_partitions_are_compacted_to_target_file_size(
    spark, sample_data, fragmented
):
    partition_stats = maintenance.compact(fragmented, target_bytes=40_000)
    expected = {
        f"month_key={stats.partition}": -(-stats.size // 40_000)
        for stats in partition_stats
    }
    assert count_files_per_partition(fragmented) == expected
    assert max(expected.values()) > 2
    assert_fully_sorted(fragmented.read(), "str_val", "int_val")
    assert_same_rows(fragmented.read_data(), METRIC_SAMPLES.read(spark, sample_data))


def test_compaction_splits_highly_compressible_data_by_row_count(
    spark, database, monkeypatch
):
    monkeypatch.setattr(maintenance, "MAX_FILE_ROWS", 10_000)
    table = database.table("copies", Layout(("value",)))
    maintenance.write_uncompacted(
        spark.range(20_000).select(lit("same").alias("value")), table
    )
    maintenance.compact(table)
    assert (len(list_input_files(table.read())), table.read().count()) == (2, 20_000)


def test_interrupted_compaction_completes_on_rerun(
    spark, sample_data, fragmented, monkeypatch
):
    original_swap_in = Table.swap_in

    def fail_after_first_swap(*args):
        original_swap_in(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "swap_in", fail_after_first_swap)
        maintenance.compact(fragmented, target_bytes=40_000)
    assert_same_rows(fragmented.read_data(), METRIC_SAMPLES.read(spark, sample_data))
    maintenance.compact(fragmented)
    compacted_files = list_input_files(fragmented.read())
    maintenance.compact(fragmented)
    assert list_input_files(fragmented.read()) == compacted_files
    assert_same_rows(fragmented.read_data(), METRIC_SAMPLES.read(spark, sample_data))
