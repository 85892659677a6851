"""Tests for batch jobs: fail-fast validation, idempotent reruns and preservation of unaffected data."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from sparkmarts.plans.catalog import jobs as catalog
from sparkmarts.plans.catalog import marts
from sparkmarts.plans.catalog.staging import type_titles
from sparkmarts.plans.metrics import jobs as metrics
from sparkmarts.plans.prices import jobs as prices
from sparkmarts.plans.publishing import publish_marts
from sparkmarts.plans.replicas import comparison
from sparkmarts.plans.replicas import jobs as replicas
from sparkmarts.plans.words import jobs as words
from sparkmarts.sources import datasets
from sparkmarts.sources.tables import import_dataset
from tests.awkward import make_line_rows, title
from tests.building import make_df
from tests.comparing import assert_same_rows, rows
from tests.files import assert_fully_sorted, list_input_files, read_parquet_rows


def read_text_output(output_dir):
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


def outside(excluded_partition, table):
    return [
        file
        for file in list_input_files(table.read())
        if file.parent.name != excluded_partition
    ]


def test_word_count_and_lookup_from_files(spark, tmp_path):
    input_path = tmp_path / "story.txt"
    counts_dir = tmp_path / "counts"
    for text in ("an earlier story", "fog fog.  Fog\n\nfog\tfog"):
        input_path.write_text(text)
        words.publish_word_counts(spark, str(input_path), str(counts_dir))
    assert read_text_output(counts_dir) == "Fog\t1\nfog\t3\nfog.\t1\n"
    output_paths = {word: str(tmp_path / word) for word in ("fog", "fo")}
    assert words.publish_lookups(spark, str(counts_dir), output_paths) == {
        "fog": 3,
        "fo": 0,
    }
    assert (read_text_output(tmp_path / "fog"), read_text_output(tmp_path / "fo")) == (
        "3\n",
        "0\n",
    )


def test_rejects_output_path_that_would_overwrite_input(spark, tmp_path):
    (tmp_path / "story.txt").write_text("fog")
    with pytest.raises(ValueError, match="destroy"):
        words.publish_word_counts(
            spark, str(tmp_path / "story.txt"), f"file://{tmp_path}/"
        )
    assert (tmp_path / "story.txt").exists()


@pytest.mark.parametrize("publish", [catalog.publish_catalog, prices.publish_prices])
def test_missing_input_fails_before_creating_database(
    spark, database, tmp_path, publish
):
    for input_dir in (tmp_path / "missing", tmp_path):
        with pytest.raises(FileNotFoundError):
            publish(str(input_dir), database)
    assert not spark.catalog.databaseExists(database.name)


def test_republish_reloads_source_table_but_skips_existing_marts(database, tmp_path):
    (tmp_path / "1.csv").write_text("2025-01-02,1,1,1,1,5,AAA\n")
    initial_counts = dict(rows(prices.publish_prices(str(tmp_path), database)))
    (tmp_path / "2.csv").write_text("2025-01-02,1,1,1,1,5,BBB\n")
    assert len(initial_counts) == 7 and initial_counts["max_volume_day"] == 1
    assert dict(
        rows(prices.publish_prices(str(tmp_path), database))
    ) == initial_counts | {"prices_typed": 2}


def test_publish_stops_on_failure_and_resumes_on_rerun(spark, database):
    def first(df):
        return df

    def second(df):
        return df.filter("assert_true(id > 0, 'bad row') IS NULL")

    def third(df):
        return df

    source = database.table("source")
    source.overwrite(spark.range(3))
    with pytest.raises(Exception, match="bad row"):
        publish_marts(source, [first, second, third])
    assert [table.name for table in database.tables()] == ["first", "source"]
    source.overwrite(spark.range(1, 3))
    assert publish_marts(source, [first, second, third]) == ["second", "third"]


def test_first_year_per_type_counts_in_totals_but_is_excluded_from_output(spark):
    additions = [("Movie", 2018)] * 2 + [("Movie", 2020)] * 3 + [("TV Show", 2020)]
    staging_rows = [
        title("s1", type=title_type, date_added=f"May 1, {year}")
        for title_type, year in additions
    ]
    df = type_titles(make_df(spark, datasets.TITLES_STAGING.columns, staging_rows))
    assert rows(marts.yearly_additions_by_type_with_share_and_growth(df)) == [
        (2020, "Movie", 3, 4, 75.0, 2, 50.0)
    ]


def test_repeated_title_upsert_changes_only_origin_column(
    spark, awkward_data, database
):
    table = database.table("titles")
    lines_df = datasets.TITLE_CSV_LINES.read(spark, awkward_data)
    catalog.initialize_master_table(
        datasets.TITLES_STAGING.read(spark, awkward_data), table
    )
    catalog.upsert_titles(lines_df, table)
    first_run_df = table.read()
    catalog.upsert_titles(lines_df, table)
    assert_same_rows(
        table.read(), first_run_df.replace("inserted", "updated", "origin")
    )


def test_upsert_corrections_is_idempotent_and_rewrites_only_affected_partition(
    spark, awkward_data, database
):
    table = prices.get_history_table(database)
    prices.initialize_history(datasets.STOCK_PRICES.read(spark, awkward_data), table)
    row_count = table.read().count()
    other_year_files = outside("trade_year=2020", table)
    for _ in range(2):
        prices.upsert_corrections(
            make_df(
                spark, datasets.LINE_COLUMNS, make_line_rows(["2020-01-01,,,,,7,IDLE"])
            ),
            table,
        )
    corrected_df = table.read_data().filter("origin <> 'kept'")
    assert rows(corrected_df) == [
        (date(2020, 1, 1), None, None, None, None, 7, "IDLE", "updated")
    ]
    assert (table.read().count(), outside("trade_year=2020", table)) == (
        row_count,
        other_year_files,
    )


def test_deduplicate_month_is_idempotent_and_rewrites_only_affected_partition(
    spark, sample_data, database
):
    table = metrics.get_metrics_table(database)
    samples_df = datasets.METRIC_SAMPLES.read(spark, sample_data)
    for _ in range(2):
        metrics.load_metrics(samples_df, table)
    assert_same_rows(table.read_data(), samples_df)
    other_month_files = outside("month_key=202511", table)
    metrics.deduplicate_month(table, 202511)
    first_run_rows = Counter(rows(table.read()))
    metrics.deduplicate_month(table, 202511)
    assert Counter(rows(table.read())) == first_run_rows
    assert outside("month_key=202511", table) == other_month_files
    assert_fully_sorted(table.read(), "str_val", "int_val")


def test_contracts_sort_by_date_not_time_and_events_default_to_current_time(
    spark, database
):
    table = replicas.get_contracts_table(database)
    base_ts = datetime(2020, 5, 1, 8)
    events = [
        (1, 9, base_ts, "a"),
        (1, 2, base_ts + timedelta(hours=1), "a"),
        (1, 1, base_ts + timedelta(days=1), "a"),
    ]
    replicas.load_contracts(
        make_df(spark, datasets.CONTRACT_COPIES.columns, events), table
    )
    [initial_file] = list_input_files(table.read())
    assert read_parquet_rows(initial_file, "userid") == [(2,), (9,), (1,)]
    replicas.record_event(table, 5, 6)
    recorded_event = table.read().filter("contractid = 5").first()
    assert abs(recorded_event.ts.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )
    assert initial_file in list_input_files(table.read())


def test_repair_makes_replicas_consistent_and_is_idempotent(spark, awkward_data):
    table = import_dataset(
        spark, awkward_data, datasets.CONTRACT_COPIES, replicas.REPLICAS_LAYOUT
    )
    before = Counter(rows(table.read_data()))
    assert not comparison.replicas_match(table.read())
    replicas.repair_replicas(table)
    after = rows(table.read_data())
    rows_per_replica = [
        Counter(row[:3] for row in after if row[3] == host)
        for host in {row[3] for row in before}
    ]
    assert all(replica_rows == rows_per_replica[0] for replica_rows in rows_per_replica)
    assert before <= Counter(after)
    assert replicas.repair_replicas(table).isEmpty()
    assert table.read().count() == len(after)


def test_shortfalls_match_with_and_without_host_pivot(spark, awkward_data):
    replicas_df = datasets.CONTRACT_COPIES.read(spark, awkward_data)
    assert_same_rows(
        comparison.shortfalls(replicas_df),
        comparison.shortfalls(replicas_df, max_pivoted_hosts=1),
    )
