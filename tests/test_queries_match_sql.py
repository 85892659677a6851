"""Check every SQL-expressible query against its reference SQL, on generated data and handwritten edge cases."""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql.functions import col, lower

from sparkmarts.plans.catalog import duckdb_sql as catalog_sql
from sparkmarts.plans.catalog import extracts as catalog_extracts
from sparkmarts.plans.catalog import queries as catalog
from sparkmarts.plans.deliveries import duckdb_sql as deliveries_sql
from sparkmarts.plans.deliveries import queries as deliveries
from sparkmarts.plans.inventory import duckdb_sql as inventory_sql
from sparkmarts.plans.inventory import queries as inventory
from sparkmarts.plans.metrics import duckdb_sql as metrics_sql
from sparkmarts.plans.metrics import extracts as metrics_extracts
from sparkmarts.plans.metrics import queries as metrics
from sparkmarts.plans.persons import duckdb_sql as persons_sql
from sparkmarts.plans.persons import extracts as persons_extracts
from sparkmarts.plans.persons import queries as persons
from sparkmarts.plans.prices import duckdb_sql as prices_sql
from sparkmarts.plans.prices import queries as prices
from sparkmarts.plans.querylog import duckdb_sql as querylog_sql
from sparkmarts.plans.querylog import extracts as querylog_extracts
from sparkmarts.plans.querylog import queries as querylog
from sparkmarts.plans.replicas import duckdb_sql as replicas_sql
from sparkmarts.plans.replicas import queries as replicas
from sparkmarts.plans.storage import duckdb_sql as storage_sql
from sparkmarts.plans.storage import queries as storage
from sparkmarts.plans.words import duckdb_sql as words_sql
from sparkmarts.plans.words import queries as words
from sparkmarts.streaming import duckdb_sql as streams_sql
from sparkmarts.streaming import queries as streams
from sparkmarts.study import duckdb_sql as study_sql
from sparkmarts.study import run as study
from tests.comparing import assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    words.word_count_job: words_sql.WORD_COUNT,
    words.word_lookup_job: words_sql.WORD_LOOKUP,
    words.word_count: words_sql.WORD_COUNT,
    words.word_lookup: words_sql.WORD_LOOKUP,
    words.word_frequency_ranks: words_sql.WORD_FREQUENCY_RANKS,
    words.unpacked_corpus: words_sql.UNPACKED_CORPUS,
    words.frequency_spectrum: words_sql.FREQUENCY_SPECTRUM,
    words.file_lengths_export: words_sql.FILE_LENGTHS_EXPORT,
    words.vocabulary_export: words_sql.VOCABULARY_EXPORT,
    catalog.catalog_marts_publish: catalog_sql.CSV_MARTS_LISTING,
    catalog.titles_csv_staging: catalog_sql.TITLES_CSV_STAGING,
    catalog.titles_typed_load: catalog_sql.TYPED_TITLES,
    catalog.titles_by_type_and_release_year: catalog_sql.TITLES_BY_TYPE_AND_RELEASE_YEAR,
    catalog.top_countries_by_titles: catalog_sql.TOP_COUNTRIES_BY_TITLES,
    catalog.top_directors_movies: catalog_sql.TOP_DIRECTORS_MOVIES,
    catalog.newest_title_per_country: catalog_sql.NEWEST_TITLE_PER_COUNTRY,
    catalog.movie_duration_segments: catalog_sql.MOVIE_DURATION_SEGMENTS,
    catalog.yearly_additions_by_type_with_share_and_growth: catalog_sql.YEARLY_ADDITIONS,
    catalog.title_list_items: catalog_sql.TITLE_LIST_ITEMS,
    catalog.titles_sorted_export: catalog_sql.TITLES_SORTED_EXPORT,
    catalog.titles_quality_report: catalog_sql.TITLES_QUALITY_REPORT,
    catalog.country_genre_trends: catalog_sql.COUNTRY_GENRE_TRENDS,
    catalog.top_directors_per_country: catalog_sql.TOP_DIRECTORS_PER_COUNTRY,
    catalog.country_coproduction_pairs: catalog_sql.COUNTRY_COPRODUCTION_PAIRS,
    catalog.titles_upsert_delivery: catalog_sql.TITLES_UPSERT_DELIVERY,
    catalog.stale_mart_audit: catalog_sql.STALE_MART_AUDIT,
    catalog.catalog_marts_refresh: catalog_sql.MART_CHANGES,
    deliveries.csv_delivery_quarantine: deliveries_sql.REJECTED_LINES,
    catalog.typed_titles: catalog_sql.TYPED_TITLES,
    catalog.staged_marts_publish: catalog_sql.STAGED_MARTS_LISTING,
    catalog.directors_snapshot: catalog_sql.TOP_DIRECTORS_MOVIES,
    catalog_extracts.staged_records: catalog_sql.STAGED_RECORDS,
    catalog_extracts.dated_titles: catalog_sql.DATED_TITLES,
    catalog_extracts.credited_titles: catalog_sql.CREDITED_TITLES,
    catalog_extracts.movie_running_times: catalog_sql.MOVIE_RUNNING_TIMES,
    catalog_extracts.rating_shares: catalog_sql.RATING_SHARES,
    catalog_extracts.running_time_summary: catalog_sql.RUNNING_TIME_SUMMARY,
    catalog_extracts.yearly_addition_totals: catalog_sql.YEARLY_ADDITION_TOTALS,
    catalog_extracts.release_growth: catalog_sql.RELEASE_GROWTH,
    catalog_extracts.titles_newest_first: catalog_sql.TITLES_NEWEST_FIRST,
    catalog_extracts.titles_preview: catalog_sql.TITLES_PREVIEW,
    catalog_extracts.normalized_labels: catalog_sql.NORMALIZED_LABELS,
    catalog_extracts.parsed_durations: catalog_sql.PARSED_DURATIONS,
    catalog_extracts.parsed_years: catalog_sql.PARSED_YEARS,
    catalog_extracts.country_list_shapes: catalog_sql.COUNTRY_LIST_SHAPES,
    catalog_extracts.parsed_dates: catalog_sql.PARSED_DATES,
    catalog_extracts.title_countries: catalog_sql.TITLE_COUNTRIES,
    prices.stock_marts_publish: prices_sql.DELIVERED_MARTS_LISTING,
    prices.prices_csv_load: prices_sql.PRICES_CSV_LOAD,
    prices.avg_close_per_company: prices_sql.AVG_CLOSE_PER_COMPANY,
    prices.max_volume_day: prices_sql.MAX_VOLUME_DAY,
    prices.quarterly_growth: prices_sql.QUARTERLY_GROWTH,
    prices.top_five_by_volume: prices_sql.TOP_FIVE_BY_VOLUME,
    prices.volatility_comparison: prices_sql.VOLATILITY_COMPARISON,
    prices.monthly_summary_with_avg: prices_sql.MONTHLY_SUMMARY_WITH_AVG,
    prices.daily_returns_and_volatility: prices_sql.DAILY_RETURNS_AND_VOLATILITY,
    prices.monthly_price_bars: prices_sql.MONTHLY_PRICE_BARS,
    prices.prices_quality_report: prices_sql.PRICES_QUALITY_REPORT,
    prices.prices_upsert_corrections: prices_sql.PRICES_UPSERT_CORRECTIONS,
    prices.prices_csv_staging: prices_sql.PRICES_CSV_STAGING,
    prices.prices_full_reload: prices_sql.ALL_PRICES,
    persons.cohort_by_region: persons_sql.COHORT_BY_REGION,
    persons.cohort_married: persons_sql.COHORT_MARRIED,
    persons.cohort_age_profile: persons_sql.COHORT_AGE_PROFILE,
    persons.cohorts_across_layouts: persons_sql.COHORTS_ACROSS_LAYOUTS,
    persons.persons_table_load: persons_sql.PERSONS_WITH_LOAD_TIME,
    persons.persons_recluster: persons_sql.ALL_PERSONS,
    persons.persons_recompress: persons_sql.ALL_PERSONS,
    persons.persons_latest_state: persons_sql.PERSONS_LATEST_STATE,
    persons_extracts.banded_ages: persons_sql.BANDED_AGES,
    persons_extracts.born_in_period: persons_sql.BORN_IN_PERIOD,
    persons_extracts.living_in_regions: persons_sql.LIVING_IN_REGIONS,
    persons_extracts.ages_at_load: persons_sql.AGES_AT_LOAD,
    metrics.metrics_summary: metrics_sql.METRICS_SUMMARY,
    metrics.metrics_table_load: metrics_sql.METRICS_BY_MONTH,
    metrics.metrics_month_reload: metrics_sql.METRICS_MONTH_RELOAD,
    metrics.metrics_retention_rollup: metrics_sql.DAYS_BY_TIER,
    metrics_extracts.calendar_periods: metrics_sql.CALENDAR_PERIODS,
    metrics_extracts.lifetimes: metrics_sql.LIFETIMES,
    metrics_extracts.value_levels: metrics_sql.VALUE_LEVELS,
    metrics_extracts.histogram_positions: metrics_sql.HISTOGRAM_POSITIONS,
    metrics_extracts.values_in_hundreds: metrics_sql.VALUES_IN_HUNDREDS,
    replicas.copy_row_counts: replicas_sql.REPLICA_ROW_COUNTS,
    replicas.copy_repair: replicas_sql.REPLICA_MISSING_ROWS,
    replicas.contracts_rebuilt: replicas_sql.CONTRACTS_REBUILT,
    replicas.stamped_copies: replicas_sql.REPLICAS_WITH_COLLECTION_TIME,
    querylog.query_log_recent: querylog_sql.RECENTLY_FINISHED,
    querylog.query_log_averages: querylog_sql.BENCHMARK_AVERAGES,
    querylog.log_latest_entries: querylog_sql.LOG_LATEST_ENTRIES,
    querylog.layout_benchmark_from_log: querylog_sql.LAYOUT_COMPARISON,
    querylog.query_shape_costs: querylog_sql.FINGERPRINT_COSTS,
    querylog.reclustering_read_saving: querylog_sql.RECLUSTERING_READ_SAVING,
    querylog.log_archive: querylog_sql.LOG_BY_MONTH,
    querylog_extracts.benchmark_entries: querylog_sql.BENCHMARK_ENTRIES,
    querylog_extracts.slowest_per_day: querylog_sql.SLOWEST_PER_DAY,
    querylog_extracts.latest_failures: querylog_sql.LATEST_FAILURES,
    querylog_extracts.time_buckets: querylog_sql.TIME_BUCKETS,
    querylog_extracts.read_efficiency: querylog_sql.READ_EFFICIENCY,
    querylog_extracts.readable_memory: querylog_sql.READABLE_MEMORY,
    querylog_extracts.readable_row_counts: querylog_sql.READABLE_ROW_COUNTS,
    inventory.inventory_storage_report: inventory_sql.STORAGE_REPORT,
    inventory.inventory_layout_savings: inventory_sql.LAYOUT_SAVINGS,
    inventory.inventory_compaction_plan: inventory_sql.COMPACTION_PLAN,
    inventory.inventory_range_overlap: inventory_sql.RANGE_OVERLAP,
    inventory.file_merge_lineage: inventory_sql.MERGE_LINEAGE,
    inventory.dataset_row_counts: inventory_sql.DATASET_ROW_COUNTS,
    storage.prices_reclustered: storage_sql.PRICES_RECLUSTERED,
    storage.metrics_recompressed: storage_sql.METRICS_RECOMPRESSED,
    storage.register_compacted: storage_sql.PERSONS_COMPACTED,
    study.run_study: study_sql.STEP_TOTALS,
    streams.stream_ingest_direct: streams_sql.INGESTED_ROWS,
    streams.stream_ingest_buffered: streams_sql.INGESTED_ROWS,
    streams.ingest_compact_resume: streams_sql.ROWS_WITH_COMPACTION_FLAG,
    streams.stream_ingest_without_retries: streams_sql.DISTINCT_INGESTED_ROWS,
    streams.ingest_bulk_load: streams_sql.BULK_LOADED_ROWS,
    streams.stream_word_count: streams_sql.FINAL_WORD_COUNTS,
    streams.stream_titles_mart: streams_sql.DELIVERED_TITLES_BY_YEAR,
    streams.stream_metrics_hourly: streams_sql.HOURLY_SUMMARY,
    streams.stream_open_queries: streams_sql.UNMATCHED_QUERY_EVENTS,
    streams.stream_max_volume_day: streams_sql.PEAKS_AND_LATEST,
    streams.stream_copy_lag: streams_sql.DAILY_LAG,
}

# Queries that return a fixed set of rows, iterate, or write output that must be readable even when empty.
SENSITIVE_TO_EMPTY_INPUT = (
    words.word_lookup_job,
    words.word_frequency_ranks,
    catalog.catalog_marts_publish,
    catalog.titles_quality_report,
    catalog.titles_sorted_export,
    prices.prices_upsert_corrections,
    metrics.metrics_month_reload,
    replicas.copy_repair,
    querylog.query_log_averages,
    inventory.file_merge_lineage,
    inventory.dataset_row_counts,
    catalog.catalog_marts_refresh,
    deliveries.csv_delivery_quarantine,
    metrics.metrics_retention_rollup,
    streams.ingest_compact_resume,
    streams.stream_max_volume_day,
    streams.stream_metrics_hourly,
    study.run_study,
)

CASES = [
    *product(REFERENCE_SQL, ["sample_data", "awkward_data"]),
    *product(SENSITIVE_TO_EMPTY_INPUT, ["empty_data"]),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, both for speed and to verify that queries can share a session."""

    def compare(query, data_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, REFERENCE_SQL[query], data_dir)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "data"), CASES)
def test_query_matches_reference_sql(comparisons, query, data):
    comparisons[query, data].result()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.limit(3),
        lambda df: df.withColumn("days_cnt", col("days_cnt").cast("int")),
        lambda df: df.withColumn("avg_close", col("avg_close") * 1.000001),
        lambda df: df.withColumn("name", lower("name")),
    ],
)
def test_comparison_detects_incorrect_result(spark, sample_data, spoil):
    corrupted_df = spoil(prices.avg_close_per_company(spark, sample_data))
    with pytest.raises(AssertionError):
        assert_matches_sql(corrupted_df, prices_sql.AVG_CLOSE_PER_COMPANY, sample_data)
