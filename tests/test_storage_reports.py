"""Tests that validate storage reports against the underlying Parquet files."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from sparkmarts.operators.filters import OneOf
from sparkmarts.plans.metrics.jobs import METRICS_LAYOUT
from sparkmarts.plans.persons.cohorts import COHORT_FILTERS
from sparkmarts.plans.storage import queries, reports
from sparkmarts.plans.storage.advice import (
    advise_layout,
    drop_rejected_candidates,
    write_candidates,
)
from sparkmarts.sources.datasets import CONTRACT_COPIES, METRIC_SAMPLES, PERSONS
from sparkmarts.sources.footers import MOUNTS_SETTING
from sparkmarts.sources.layout import Layout
from sparkmarts.sources.tables import import_dataset
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows, get_physical_plan, rows
from tests.files import get_column_chunks, list_input_files, local_path


def test_reported_sizes_match_parquet_footers(spark, sample_data):
    metrics_df = import_dataset(
        spark, sample_data, METRIC_SAMPLES, METRICS_LAYOUT
    ).read_data()
    files = list_input_files(metrics_df)
    chunks = get_column_chunks(metrics_df)
    size = reports.get_table_sizes({"metrics": metrics_df}).first()
    assert (size.rows_cnt, size.files_cnt) == (metrics_df.count(), len(files))
    assert size.compressed_bytes == sum(chunk.total_compressed_size for chunk in chunks)
    assert size.uncompressed_bytes == sum(
        chunk.total_uncompressed_size for chunk in chunks
    )
    assert size.index_bytes == sum(
        int.from_bytes(file.read_bytes()[-8:-4], "little") for file in files
    )
    assert size.compressed_bytes + size.index_bytes <= sum(
        file.stat().st_size for file in files
    )

    columns = reports.column_sizes(metrics_df).collect()
    assert columns == sorted(columns, key=lambda column: -column.compressed_bytes)
    for column in columns:
        column_chunks = [
            chunk for chunk in chunks if chunk.path_in_schema == column.column_name
        ]
        assert column.compressed_bytes == sum(
            chunk.total_compressed_size for chunk in column_chunks
        )
        assert column.compr_rate == pytest.approx(
            column.uncompressed_bytes / column.compressed_bytes, abs=0.005
        )


def test_spark_only_filesystem_requires_mount_mapping(spark, configure, tmp_path):
    configure("fs.viewfs.mounttable.reports.link./data", tmp_path.as_uri())
    spark.range(0, 1000, numPartitions=3).write.parquet(str(tmp_path / "a table"))

    def build_report(path):
        return reports.get_table_sizes(
            {"table": spark.read.parquet(path), "no files": spark.range(0)}
        )

    with pytest.raises(
        Exception, match=f"cannot open viewfs://reports/data/.*{MOUNTS_SETTING}"
    ):
        build_report("viewfs://reports/data/a table").collect()
    configure(MOUNTS_SETTING, json.dumps({"viewfs://reports/data": tmp_path.as_uri()}))
    mounted_df = build_report("viewfs://reports/data/a table")
    assert "content" not in get_physical_plan(
        mounted_df
    ) and "FileScan" not in get_physical_plan(mounted_df)
    assert_same_rows(mounted_df, build_report(str(tmp_path / "a table")))


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_every_table_and_column_is_reported(spark, request, data):
    data_dir = request.getfixturevalue(data)
    datasets = (METRIC_SAMPLES, CONTRACT_COPIES, PERSONS)
    row_counts = {
        dataset.name: dataset.read(spark, data_dir).count() for dataset in datasets
    }
    assert (
        dict(
            rows(
                queries.table_storage_stats(spark, data_dir).select(
                    "table_name", "rows_cnt"
                )
            )
        )
        == row_counts
    )
    value_counts_df = queries.column_compression_stats(spark, data_dir).select(
        "column_name", "values_cnt"
    )
    assert dict(rows(value_counts_df)) == dict.fromkeys(
        METRIC_SAMPLES.columns, row_counts["metric_samples"]
    )


def test_tuned_files_report_codec_and_delta_encoding(spark, sample_data):
    report = queries.column_codec_report(spark, sample_data).collect()
    row_count = PERSONS.read(spark, sample_data).count()
    expected = [
        (i, name, dtype, row_count, "ZSTD")
        for i, (name, dtype) in enumerate(PERSONS.columns.items(), start=1)
    ]
    assert [tuple(column)[:5] for column in report] == expected
    assert {c.column_name for c in report if "DELTA_BINARY_PACKED" in c.encodings} == {
        "date_birth",
        "dt_create",
    }


def test_storage_saving_is_computed_from_source_and_target_sizes(spark, sample_data):
    [saving] = queries.storage_saving(spark, sample_data).collect()
    assert (
        saving.src_rows == saving.tgt_rows == PERSONS.read(spark, sample_data).count()
    )
    assert saving.saved_pct == pytest.approx(
        100 * (1 - saving.tgt_bytes / saving.src_bytes), abs=0.005
    )
    assert saving.src_compressed == f"{saving.src_bytes / 1024:.2f} KiB"


def test_scan_report_prunes_row_groups_by_min_max_statistics(spark, sample_data):
    persons_df = import_dataset(
        spark, sample_data, PERSONS, Layout(("region", "date_birth"), block_rows=100)
    ).read()
    expected = 0
    for file in map(pq.ParquetFile, list_input_files(persons_df)):
        for row_group in (
            file.read_row_group(i).to_pydict() for i in range(file.num_row_groups)
        ):
            birth_dates, regions = row_group["date_birth"], row_group["region"]
            overlaps_january = min(birth_dates) <= date(2000, 1, 31) and max(
                birth_dates
            ) >= date(2000, 1, 1)
            overlaps_regions = any(
                min(regions) <= region <= max(regions)
                for region in ("20", "25", "43", "59")
            )
            expected += len(birth_dates) * (overlaps_january and overlaps_regions)
    cost = (
        reports.build_scan_report({"stored": persons_df}, COHORT_FILTERS)
        .filter("q = 'q1'")
        .first()
    )
    assert 0 < cost.rows_matching < cost.rows_to_read == expected < cost.rows_total / 10


def test_row_group_without_statistics_is_not_pruned(spark, tmp_path):
    file = tmp_path / "no statistics 100%.parquet"
    pq.write_table(
        make_arrow_table({"id": "int"}, [(1,), (2,)]), file, write_statistics=False
    )
    cost = reports.estimate_scan_costs(
        {"t": spark.read.parquet(str(file))}, {"q": [OneOf("id", (9,))]}
    ).first()
    assert cost.rows_to_read == 2


def test_reclustering_reduces_rows_scanned_for_married_cohort(spark, large_data):
    report = {
        (row.layout, row.q): row
        for row in queries.layout_scan_report(spark, large_data).collect()
    }
    assert len(report) == 4
    assert all(
        row.rows_matching <= row.rows_to_read <= row.rows_total
        for row in report.values()
    )
    assert (
        report["opt", "q2"].rows_to_read
        <= report["opt", "q2"].rows_matching + 4 * queries.SMALL_ROW_GROUP_ROWS
    )
    assert report["opt", "q2"].rows_to_read * 5 < report["base", "q2"].rows_to_read
    assert report["base", "q1"].rows_to_read < report["opt", "q1"].rows_to_read


def test_layout_advice_recommends_candidate_with_fewest_bytes_scanned(
    spark, large_data
):
    advice = queries.layout_advice(spark, large_data).collect()
    assert len({(row.sort_key, row.compression) for row in advice}) == len(advice) == 6
    [recommended] = [row for row in advice if row.recommended]
    assert recommended.bytes_to_read == min(row.bytes_to_read for row in advice)
    assert recommended.sort_key.startswith("region")
    assert recommended.q1_rows_to_read > min(row.q1_rows_to_read for row in advice)


def test_only_recommended_candidate_is_retained(spark, sample_data, database):
    layouts = [Layout(("region",)), Layout(("id",))]
    candidates = write_candidates(
        PERSONS.read(spark, sample_data),
        layouts,
        queries.CANDIDATE_COMPRESSIONS,
        database,
    )
    drop_rejected_candidates(
        candidates, advice_df := advise_layout(candidates, COHORT_FILTERS, ["region"])
    )
    [retained_table] = database.tables()
    assert retained_table.name == advice_df.first().table_name
    assert sorted(local_path(database.folder()).rglob("*.parquet")) == list_input_files(
        retained_table.read()
    )


def test_scan_cost_counts_only_projected_columns(spark, sample_data):
    persons_df = PERSONS.read(spark, sample_data)
    cost = reports.estimate_scan_costs(
        {"stored": persons_df}, {"everything": []}, ["region", "gender"]
    ).first()
    projected_chunks = [
        chunk
        for chunk in get_column_chunks(persons_df)
        if chunk.path_in_schema in ("region", "gender")
    ]
    assert (
        cost.bytes_to_read
        == sum(chunk.total_compressed_size for chunk in projected_chunks)
        < cost.bytes_total
    )


def test_compaction_leaves_one_active_file_per_month(spark, sample_data):
    month_count = (
        CONTRACT_COPIES.read(spark, sample_data)
        .selectExpr("trunc(ts, 'month')")
        .distinct()
        .count()
    )
    states = (
        queries.merged_file_states(spark, sample_data)
        .filter("table_name = 'contracts'")
        .first()
    )
    assert states.active_files == month_count < states.inactive_files
