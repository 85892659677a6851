"""Tests for streaming correctness after each micro-batch and after crash recovery."""

import itertools
import time
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparkmarts.filesystem import Folder
from sparkmarts.operators.repeats import distinct_by_digest, deduplicate_within_batches
from sparkmarts.plans.catalog.marts import count_releases
from sparkmarts.plans.catalog.staging import TITLE_CSV, type_titles
from sparkmarts.plans.metrics.summaries import summarize_by_hour
from sparkmarts.sources import datasets
from sparkmarts.sources.datasets import INGEST_ROWS
from sparkmarts.sources.maintenance import compact
from sparkmarts.sources.retention import list_superseded_folders
from sparkmarts.sources.synthetic import PAYLOAD_KINDS, with_random_columns
from sparkmarts.sources.tables import Table
from sparkmarts.streaming import duckdb_sql, ingest, marts, queries
from sparkmarts.streaming.sinks import AVAILABLE_NOW_TRIGGER, append_to_table, await_all
from sparkmarts.streaming.sources import Inbox, ReplayConfig, replay_dataset
from tests.awkward import DATASETS, make_query_log_row
from tests.building import make_arrow_table, make_df
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.files import assert_fully_sorted, list_input_files, local_path

FEED = DATASETS["ingest_rows"]


def unregister_tables(database):
    """Drop the tables from the catalog but keep their files, simulating a process exit."""
    for table in database.tables():
        is_view = database.spark.catalog.getTable(str(table)).tableType == "VIEW"
        database.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {table}")


def synthetic_feed(spark, rows_per_batch):
    """Return an unbounded stream of random ingest rows timestamped with the current time."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
    )
    return with_random_columns(
        rate_df.selectExpr("value AS row_no"), PAYLOAD_KINDS
    ).drop("row_no")


class StreamHarness:
    """Manage the input directory and checkpoint of a streaming query under test."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "inbox"
        self.folder.mkdir(parents=True)
        self.inbox = Inbox(spark, str(self.folder), files_per_batch=1)
        self.checkpoint = str(base_dir / "checkpoint")
        self._numbers = itertools.count()

    def add_rows(self, dataset, records):
        temp_file = self.folder / ".arriving"
        pq.write_table(make_arrow_table(dataset.columns, records), temp_file)
        temp_file.rename(self.folder / f"{next(self._numbers)}.parquet")

    def add_lines(self, *lines):
        (self.folder / f"{next(self._numbers)}.txt").write_text(
            "\n".join(lines), "utf-8"
        )

    def crash(self, forgetting=None):
        """Simulate a crash after a batch is written but before it is committed to the checkpoint.

        If a database is passed as ``forgetting``, also drop its tables from the catalog.
        """
        if forgetting:
            unregister_tables(forgetting)
        for commits_dir in local_path(self.checkpoint).glob("**/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                file.unlink()


@pytest.fixture
def deliveries(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def target(database):
    return ingest.ingest_table(database, "target")


@contextmanager
def stopping_after(monkeypatch, owner, method):
    """Inject a failure right after the first call to ``method`` and assert that the streaming query fails."""
    original = getattr(owner, method)

    def call_then_fail(*args):
        original(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(owner, method, call_then_fail)
        yield


def drain(harness, table, mode="direct"):
    await_all(
        ingest.ingest_inbox(harness.inbox, table, harness.checkpoint, mode, drain=True)
    )


@pytest.mark.parametrize("catalog_survives", [True, False])
@pytest.mark.parametrize("mode", ingest.MODES)
def test_ingest_resumes_after_crash(deliveries, target, mode, catalog_survives):
    deliveries.add_rows(INGEST_ROWS, FEED[:2])
    deliveries.add_rows(INGEST_ROWS, FEED[2:5])
    drain(deliveries, target, mode)
    assert target.read().count() == (3 if mode == "distinct" else 5)
    deliveries.crash(forgetting=None if catalog_survives else target.database)
    deliveries.add_rows(INGEST_ROWS, FEED[5:])
    drain(deliveries, target, mode)
    input_rows = [row[2:] for row in FEED]
    assert Counter(rows(target.read_data())) == Counter(
        set(input_rows) if mode == "distinct" else input_rows
    )


def test_duplicates_are_reduced_before_shuffle(deliveries, database):
    deliveries.add_lines(*["hot", "hot", "hot", "other"] * 5000)
    table = database.table("lines")
    table.recreate("line string")
    await_all(
        append_to_table(
            deduplicate_within_batches(deliveries.inbox.lines()),
            table,
            deliveries.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    assert Counter(rows(table.read())) == {("hot",): 2, ("other",): 2}


def test_distinct_by_digest_removes_only_exact_duplicates(spark):
    base_time = datetime(2025, 1, 1)
    text_pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ('a","y":"b', None),
    ]
    distinct_rows = [
        (*pair, base_time + timedelta(microseconds=offset))
        for pair in text_pairs
        for offset in (0, 1)
    ]
    df = make_df(
        spark, {"x": "string", "y": "string", "at": "timestamp_ntz"}, distinct_rows * 2
    )
    assert Counter(rows(distinct_by_digest(df))) == Counter(distinct_rows)


@pytest.mark.parametrize(("mode", "files"), [("direct", 4), ("buffered", 1)])
def test_buffering_writes_fewer_files(deliveries, target, mode, files):
    for _ in range(4):
        deliveries.add_rows(INGEST_ROWS, FEED[:1])
    drain(deliveries, target, mode)
    assert len(list_input_files(target.read())) == files


def test_writer_count_scales_with_buffer_size():
    writer_counts = [
        ingest.Buffer(size=size_mib * 2**20).writers(cores=8)
        for size_mib in (1, 10, 35, 500, 12_800)
    ]
    assert writer_counts == [1, 1, 3, 8, 100]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_uses_multiple_batches_and_copies_only_when_needed(
    spark, tmp_path, target, files
):
    dataset_dir = tmp_path / "ingest_rows.parquet"
    dataset_dir.mkdir()
    for i in range(files):
        pq.write_table(
            make_arrow_table(INGEST_ROWS.columns, FEED[i::files]),
            dataset_dir / f"{i}.parquet",
        )
    inbox = replay_dataset(spark, str(tmp_path), INGEST_ROWS)
    query = ingest.ingest_inbox(
        inbox, target, str(tmp_path / "checkpoint"), "direct", drain=True
    )
    await_all(query)
    assert (inbox.path == str(dataset_dir), len(list(dataset_dir.iterdir()))) == (
        files > 1,
        files,
    )
    assert (len(query.recentProgress), target.read().count()) == (3, len(FEED))


def test_buffered_ingest_flushes_on_trigger_interval(deliveries, target):
    query = ingest.ingest_inbox(
        deliveries.inbox, target, deliveries.checkpoint, "buffered"
    )
    try:
        deliveries.add_rows(INGEST_ROWS, FEED)
        wait_for_rows(target)
    finally:
        query.stop()
    assert target.read().count() == len(FEED)


def test_synthetic_feed_is_ingested_in_complete_batches(spark, deliveries, target):
    target.recreate(ingest.ingest_schema())
    query = ingest.ingest_direct(
        synthetic_feed(spark, rows_per_batch=50), target, deliveries.checkpoint
    )
    try:
        wait_for_rows(target)
    finally:
        query.stop()
    uuids = rows(target.read().select("uuid_1"))
    assert len(uuids) % 50 == 0 and len(set(uuids)) == len(uuids)


def wait_for_rows(table):
    deadline = time.monotonic() + 60
    while table.read().isEmpty():
        assert time.monotonic() < deadline
        time.sleep(0.2)
        table.refresh()


def test_ingest_rejects_mismatched_table_and_checkpoint(deliveries, target, tmp_path):
    deliveries.add_rows(INGEST_ROWS, FEED)
    drain(deliveries, target)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        ingest.ingest_inbox(deliveries.inbox, target, str(tmp_path / "other"), "direct")
    assert target.read().count() == len(FEED)
    target.recreate(ingest.ingest_schema())
    with pytest.raises(RuntimeError, match="cannot resume"):
        drain(deliveries, target)


def test_reads_and_compaction_ignore_uncommitted_files(deliveries, target, monkeypatch):
    deliveries.add_rows(INGEST_ROWS, FEED)
    with stopping_after(monkeypatch, Table, "write_files"):
        drain(deliveries, target)
    assert target.read().isEmpty()
    drain(deliveries, target)
    assert target.read().count() == len(FEED)
    compact(target)
    assert target.read().count() == len(FEED)


@pytest.mark.parametrize("mode", ingest.MODES)
def test_partially_published_batch_is_recovered_after_compaction(
    deliveries, target, monkeypatch, mode
):
    input_rows = list(dict.fromkeys(row[2:] for row in FEED))
    deliveries.add_rows(INGEST_ROWS, [(1, "big", *row) for row in input_rows])
    with stopping_after(monkeypatch, Folder, "move_data_files"):
        drain(deliveries, target, mode)
    target.refresh()
    assert 0 < sum(partition.rows for partition in compact(target)) < len(input_rows)
    drain(deliveries, target, mode)
    assert Counter(rows(target.read_data())) == Counter(input_rows)


@pytest.mark.parametrize("catalog_survives", [True, False])
def test_ingest_resumes_after_each_compaction(deliveries, target, catalog_survives):
    for run_count in (1, 2, 3):
        deliveries.add_rows(INGEST_ROWS, FEED)
        drain(deliveries, target, "buffered")
        assert Counter(rows(target.read_data())) == Counter(
            row[2:] for row in FEED * run_count
        )
        compact(target)
        assert_fully_sorted(target.read(), "dt_create", "int_1")
        assert len(list_input_files(target.read())) == len(target.partitions())
        deliveries.crash(
            forgetting=None if catalog_survives or run_count == 1 else target.database
        )


def test_batch_appends_to_streaming_table_are_preserved(spark, deliveries, target):
    for _ in range(2):
        deliveries.add_rows(INGEST_ROWS, FEED)
        drain(deliveries, target)
        target.append(
            make_df(spark, INGEST_ROWS.columns, FEED).select(*ingest.DATA_COLUMNS)
        )
        target.append_row(str_1="by hand")
    assert target.read().count() == 4 * len(FEED) + 2
    compact(target)
    assert target.read().count() == 4 * len(FEED) + 2


def test_backlog_is_flushed_in_buffer_sized_batches(deliveries, target):
    for _ in range(40):
        deliveries.add_rows(INGEST_ROWS, FEED[:1])
    buffer = ingest.Buffer(size=2 * (deliveries.folder / "0.parquet").stat().st_size)
    query = ingest.ingest_inbox(
        deliveries.inbox,
        target,
        deliveries.checkpoint,
        "buffered",
        drain=True,
        buffer=buffer,
    )
    await_all(query)
    assert (
        len(query.recentProgress),
        len(list_input_files(target.read())),
        target.read().count(),
    ) == (20, 20, 40)


def test_replay_respects_batch_size(spark, deliveries):
    for _ in range(40):
        deliveries.add_lines("ten bytes!")
    assert (
        ReplayConfig(size=20).of_folder(spark, deliveries.inbox.path).files_per_batch
        == 2
    )


@pytest.mark.parametrize("catalog_survives", [True, False])
def test_concurrent_ingest_resumes_after_failure_between_compactions(
    spark, sample_data, database, tmp_path, monkeypatch, catalog_survives
):
    def compact_then_fail(table):
        compact(table)
        raise InterruptedError

    inbox = replay_dataset(spark, sample_data, INGEST_ROWS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "compact", compact_then_fail)
        ingest.ingest_concurrently(inbox, database, str(tmp_path))
    if not catalog_survives:
        unregister_tables(database)
    report_df = ingest.ingest_concurrently(inbox, database, str(tmp_path))
    assert_matches_sql(
        report_df.select("table_name", "rows_cnt"),
        duckdb_sql.ROWS_PER_TARGET,
        sample_data,
    )
    for table_name, _, active_count, inactive_count in rows(report_df):
        table = ingest.ingest_table(database, table_name)
        batch_files = list(
            local_path(database.folder()).glob(f"{table_name}-*/*/batch-*.parquet")
        )
        assert (active_count, inactive_count) == (
            len(list_input_files(table.read())),
            len(batch_files),
        )
        assert_fully_sorted(table.read(), "dt_create", "int_1")


def test_concurrent_ingest_does_not_treat_stopped_streams_as_complete(
    spark, sample_data, database, tmp_path, monkeypatch
):
    def stop_immediately(*streams):
        for stream in streams:
            stream.stop()

    inbox = replay_dataset(spark, sample_data, INGEST_ROWS, ReplayConfig(at_least=8))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="run again"):
        patch.setattr(ingest, "await_all", stop_immediately)
        ingest.ingest_concurrently(inbox, database, str(tmp_path))
    report_df = ingest.ingest_concurrently(inbox, database, str(tmp_path))
    assert_matches_sql(
        report_df.select("table_name", "rows_cnt"),
        duckdb_sql.ROWS_PER_TARGET,
        sample_data,
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_compaction_preserves_monthly_control_totals(spark, request, data):
    data_dir = request.getfixturevalue(data)
    report_df = queries.ingest_table_compact(spark, data_dir)
    assert_matches_sql(
        report_df.drop("files_before", "files_after"),
        duckdb_sql.MONTHLY_CONTROL_TOTALS,
        data_dir,
    )
    assert all(
        before >= after == 1
        for before, after in rows(report_df.select("files_before", "files_after"))
    )


@pytest.mark.parametrize("fold_every", [1, 3])
def test_word_counts_recover_from_crash_and_clean_up_old_versions(
    deliveries, database, fold_every
):
    table = database.table("counts")

    def run_stream():
        lines_df = deliveries.inbox.lines()
        await_all(
            marts.follow_word_counts(
                lines_df,
                table,
                deliveries.checkpoint,
                AVAILABLE_NOW_TRIGGER,
                fold_every,
            )
        )
        return dict(rows(table.read()))

    for line in ("a b", "a", "", "b a"):
        deliveries.add_lines(line)
    assert run_stream() == {"a": 3, "b": 2}
    assert len(list_superseded_folders(database.table("counts_log"))) == 1
    deliveries.crash()
    deliveries.add_lines("c a")
    assert run_stream() == {"a": 4, "b": 2, "c": 1}
    deliveries.crash(forgetting=database)
    assert run_stream() == {"a": 4, "b": 2, "c": 1}
    with pytest.raises(RuntimeError, match="another checkpoint"):
        marts.follow_word_counts(
            deliveries.inbox.lines(), table, f"{deliveries.checkpoint}-new"
        )
    with pytest.raises(RuntimeError, match="is gone"):
        marts.follow_word_counts(
            deliveries.inbox.lines(),
            replace(table, name="other"),
            deliveries.checkpoint,
        )


LARGE_MARTS = {
    marts.follow_word_counts: (datasets.CORPUS_LINES, lambda i: (1, i, f"word{i}")),
    marts.follow_open_queries: (
        datasets.QUERY_LOG,
        lambda i: make_query_log_row(f"id{i}", "QueryStart"),
    ),
    marts.follow_price_peaks: (
        datasets.PRICE_CSV_LINES,
        lambda i: (1, i, f"2025-01-02,,,,1,5,company{i}"),
    ),
}


@pytest.mark.parametrize("follow", LARGE_MARTS)
def test_single_row_update_writes_at_most_two_rows(deliveries, database, follow):
    (dataset, make_row), table = LARGE_MARTS[follow], database.table("mart")

    def process_batch(row_ids):
        deliveries.add_rows(dataset, map(make_row, row_ids))
        await_all(
            follow(
                deliveries.inbox.rows(dataset.schema),
                table,
                deliveries.checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )
        return set(local_path(database.folder()).rglob("*.parquet"))

    before = process_batch(range(2000))
    after = process_batch([7])
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) <= 2
    )
    assert table.read().count() == 2000


def test_late_measurement_rewrites_only_its_month_partition(
    spark, deliveries, database
):
    table = database.table("hourly", marts.HOURLY_LAYOUT)
    measurements = DATASETS["metric_samples"]

    def process_batch(records):
        deliveries.add_rows(datasets.METRIC_SAMPLES, records)
        stream = deliveries.inbox.rows(datasets.METRIC_SAMPLES.schema)
        await_all(
            marts.stream_hourly_metrics(
                stream, table, deliveries.checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
        return set(list_input_files(table.read()))

    before = process_batch(measurements)
    after = process_batch(measurements[:1])
    assert {file.parent.name for file in before ^ after} == {"month_key=202511"}
    all_measurements_df = make_df(
        spark, datasets.METRIC_SAMPLES.columns, measurements + measurements[:1]
    )
    assert_same_rows(table.read_data(), summarize_by_hour(all_measurements_df))


@pytest.mark.parametrize("fold_every", [1, 100])
def test_open_queries_exclude_finished_query_and_keep_counts_when_reopened(
    deliveries, database, fold_every
):
    table = database.table("open")

    def process_batch(event_type):
        deliveries.add_rows(datasets.QUERY_LOG, [make_query_log_row("id", event_type)])
        stream = deliveries.inbox.rows(datasets.QUERY_LOG.schema)
        await_all(
            marts.follow_open_queries(
                stream, table, deliveries.checkpoint, AVAILABLE_NOW_TRIGGER, fold_every
            )
        )
        return rows(table.read().select("starts_cnt", "ends_cnt", "status"))

    assert process_batch("QueryFinish") == [(0, 1, "orphan")]
    assert process_batch("QueryStart") == []
    deliveries.crash()
    assert process_batch("QueryStart") == [(2, 1, "open")]


@pytest.mark.parametrize("fold_every", [1, 100])
def test_price_peaks_apply_corrections_and_ignore_stale_records(
    deliveries, database, fold_every
):
    table = database.table("peaks")

    def process_batch(*lines):
        deliveries.add_rows(datasets.PRICE_CSV_LINES, lines)
        stream = deliveries.inbox.rows(datasets.PRICE_CSV_LINES.schema)
        await_all(
            marts.follow_price_peaks(
                stream, table, deliveries.checkpoint, AVAILABLE_NOW_TRIGGER, fold_every
            )
        )
        return sorted(
            rows(table.read().select("name", "days_cnt", "peak_volume", "last_close"))
        )

    initial_lines = (
        (1, 1, "2024-12-31,,,,1,50,A"),
        (1, 2, "2025-01-02,,,,2,90,A"),
        (1, 3, "2025-01-02,,,,7,7,B"),
    )
    assert process_batch(*initial_lines) == [("A", 2, 90, 2), ("B", 1, 7, 7)]
    assert process_batch((3, 1, "2025-01-02,,,,,10,A")) == [
        ("A", 2, 50, 1),
        ("B", 1, 7, 7),
    ]
    deliveries.crash(forgetting=database)
    assert process_batch((2, 9, "2025-01-02,,,,3,99,A")) == [
        ("A", 2, 50, 1),
        ("B", 1, 7, 7),
    ]


def test_replica_lag_matches_late_arriving_events(spark, tmp_path, database):
    table = database.table("lag")
    event = DATASETS["contract_copies"][0]
    replica_a = StreamHarness(spark, tmp_path / "a")
    replica_b = StreamHarness(spark, tmp_path / "b")

    def process_batch(replica):
        replica.add_rows(datasets.CONTRACT_COPIES, [event, event])
        streams = [
            harness.inbox.rows(datasets.CONTRACT_COPIES.schema)
            for harness in (replica_a, replica_b)
        ]
        await_all(
            marts.stream_replica_lag(
                *streams, table, replica_a.checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
        return rows(table.read().drop("event_day"))

    assert process_batch(replica_b) == [(0, 0, 1)]
    replica_a.crash()
    assert process_batch(replica_a) == [(1, 0, 0)]


def test_titles_table_and_mart_recover_from_crash(spark, deliveries, database):
    typed_table = database.table("typed")
    mart_table = database.table("mart")
    lines = [line for _, _, line in DATASETS["title_csv_lines"]]
    for batch in (lines[:12], lines[12:]):
        deliveries.add_lines(*batch)
        await_all(
            marts.stream_titles(
                deliveries.inbox.lines(),
                typed_table,
                mart_table,
                deliveries.checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )
        deliveries.crash()
    titles_df = type_titles(
        TITLE_CSV.parse(make_df(spark, {"line": "string"}, zip(lines)))
    )
    assert_same_rows(typed_table.read(), titles_df)
    assert_same_rows(mart_table.read(), count_releases(titles_df))


def test_state_store_defaults_to_rocksdb_with_one_partition_per_core(
    spark, deliveries, database, configure
):
    configure("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.shuffle.partitions")
    deliveries.add_lines("a")
    table = database.table("counts")
    await_all(
        marts.follow_word_counts(
            deliveries.inbox.lines(),
            table,
            deliveries.checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    changelogs = list(local_path(deliveries.checkpoint).glob("state/0/*/1.changelog"))
    assert len(changelogs) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_await_all_stops_remaining_queries_on_failure(deliveries, tmp_path):
    deliveries.add_lines("a")
    lines_df = deliveries.inbox.lines()
    healthy_query, failing_query = (
        stream.writeStream.format("noop")
        .option("checkpointLocation", str(tmp_path / str(i)))
        .start()
        for i, stream in enumerate([lines_df, lines_df.selectExpr("raise_error(line)")])
    )
    with pytest.raises(StreamingQueryException):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive
