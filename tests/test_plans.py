"""Tests for the expected physical plans and sort orders of report queries."""

import re

import pytest

from sparkmarts.plans.catalog import extracts as catalog_extracts
from sparkmarts.plans.catalog import queries as catalog
from sparkmarts.plans.inventory import queries as inventory
from sparkmarts.plans.metrics import queries as metrics
from sparkmarts.plans.metrics.jobs import METRICS_LAYOUT
from sparkmarts.plans.persons import queries as persons
from sparkmarts.plans.persons.jobs import write_stratified_sample
from sparkmarts.plans.prices import queries as prices
from sparkmarts.plans.querylog import queries as querylog
from sparkmarts.plans.replicas import queries as replicas
from sparkmarts.plans.words import queries as words
from sparkmarts.sources.datasets import PERSONS
from sparkmarts.sources.synthetic import random_metrics
from sparkmarts.workspace import Intermediates
from tests.comparing import get_physical_plan

# Reports that scan their source table once, mapped to the columns they read.
SINGLE_SCAN_COLUMNS = {
    words.word_count: "line",
    catalog.top_countries_by_titles: "show_id title country",
    catalog.movie_duration_segments: "show_id type title duration",
    catalog.yearly_additions_by_type_with_share_and_growth: "show_id type title date_added",
    catalog.titles_quality_report: "show_id title country date_added release_year",
    prices.max_volume_day: "date volume name",
    prices.monthly_summary_with_avg: "date close name",
    prices.daily_returns_and_volatility: "date close name",
    persons.cohort_by_region: "region date_birth gender",
    metrics.metrics_summary: "int_val str_val",
    querylog.query_log_averages: "query_id type query_duration_ms memory_usage read_rows read_bytes",
    inventory.inventory_range_overlap: "db_name table_name active min_date max_date",
}

SORT_KEYS = {
    catalog.titles_by_type_and_release_year: lambda row: (
        row.release_year,
        -row.titles_cnt,
    ),
    catalog.top_countries_by_titles: lambda row: (-row.titles_cnt, row.country),
    catalog.top_directors_movies: lambda row: (-row.movies_cnt, row.director),
    catalog.newest_title_per_country: lambda row: (
        -row.date_added_dt.toordinal(),
        row.country,
    ),
    catalog.movie_duration_segments: lambda row: row.segment,
    catalog.yearly_additions_by_type_with_share_and_growth: lambda row: (
        row.year_added,
        row.type,
    ),
    catalog_extracts.titles_newest_first: lambda row: (
        -(row[0].toordinal() if row[0] else 0),
        row.title,
        row.show_id,
    ),
    prices.avg_close_per_company: lambda row: (-row.avg_close, row.name),
    prices.top_five_by_volume: lambda row: (-row.avg_volume, row.name),
    persons.cohort_by_region: lambda row: row.region,
    metrics.metrics_summary: lambda row: row.str_val,
    replicas.copy_row_counts: lambda row: row.host,
    querylog.query_log_recent: lambda row: row.event_time.max - row.event_time,
    querylog.log_latest_entries: lambda row: (
        row.event_time.max - row.event_time,
        row.query_id,
        row.type,
        row.query,
    ),
}


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


@pytest.mark.parametrize("query", SINGLE_SCAN_COLUMNS)
def test_single_pruned_scan_is_partially_aggregated_before_shuffle(
    spark, sample_data, query
):
    plan = get_physical_plan(query(spark, sample_data))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == SINGLE_SCAN_COLUMNS[query].split()
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|Arrow|Join|Cartesian", plan)


@pytest.mark.parametrize(
    "query",
    [
        catalog.newest_title_per_country,
        catalog.yearly_additions_by_type_with_share_and_growth,
    ],
)
def test_dates_are_parsed_once(spark, sample_data, query):
    assert (
        sum(
            "date_added#" in node
            for node in get_physical_plan(query(spark, sample_data)).splitlines()[:-1]
        )
        == 1
    )


def test_reclustering_read_saving_uses_single_scan(spark, sample_data):
    assert (
        get_physical_plan(querylog.reclustering_read_saving(spark, sample_data)).count(
            "FileScan"
        )
        == 1
    )


def test_generated_uuids_are_not_shuffled(spark):
    after, _, before = get_physical_plan(
        random_metrics(spark, 500_000, layout=METRICS_LAYOUT)
    ).partition("Exchange")
    assert "uuid_val" in after and before and "uuid_val" not in before


def test_sample_write_shuffles_only_counts_and_candidate_rows(
    spark, sample_data, database, monkeypatch
):
    plans, materialize = [], Intermediates.materialize
    monkeypatch.setattr(
        Intermediates,
        "materialize",
        lambda self, df: plans.append(get_physical_plan(df)) or materialize(self, df),
    )
    write_stratified_sample(PERSONS.read(spark, sample_data), database.table("sample"))
    [full_row_plan] = [
        plan for plan in plans if "persons.parquet" in plan and "date_birth" in plan
    ]
    assert "Exchange" not in full_row_plan.replace("BroadcastExchange", "")


def test_cohort_filters_are_pushed_down(spark, sample_data):
    region_filters = get_physical_plan(
        persons.cohort_by_region(spark, sample_data)
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(date_birth,2000-01-01)" in region_filters
        and "In(region, [20,25,43,59])" in region_filters
    )
    married_filters = get_physical_plan(
        persons.cohort_married(spark, sample_data)
    ).partition("PushedFilters")[2]
    assert (
        "EqualTo(is_marital,1)" in married_filters
        and "EqualTo(region,80)" in married_filters
    )


@pytest.mark.parametrize(
    "query", [querylog.query_log_recent, querylog.log_latest_entries]
)
def test_latest_entry_queries_avoid_shuffle(spark, sample_data, query):
    plan = get_physical_plan(query(spark, sample_data))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, sample_data):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(catalog.top_directors_per_country(spark, sample_data)),
    )


@pytest.mark.parametrize("query", SORT_KEYS)
def test_reports_are_sorted_by_expected_keys(spark, sample_data, query):
    keys = [SORT_KEYS[query](row) for row in query(spark, sample_data).collect()]
    assert len(keys) > 1 and keys == sorted(keys)
