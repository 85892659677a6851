"""Tests for approximate query error bounds and model quality on held-out data."""

import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sparkmarts.plans.catalog import genres
from sparkmarts.plans.catalog import queries as catalog
from sparkmarts.plans.metrics import queries as metrics
from sparkmarts.plans.metrics.duckdb_sql import METRICS_BY_MONTH
from sparkmarts.plans.persons import cohorts
from sparkmarts.plans.persons import queries as persons
from sparkmarts.plans.prices import queries as prices
from sparkmarts.plans.prices.clusters import cluster_companies
from sparkmarts.plans.prices.duckdb_sql import TRADING_PROFILES
from sparkmarts.plans.querylog import queries as querylog
from sparkmarts.plans.querylog.durations import flag_slow_statements
from sparkmarts.plans.words import queries as words
from sparkmarts.plans.words.duckdb_sql import WORD_COUNT
from sparkmarts.sources.datasets import (
    AS_OF,
    PERSONS,
    QUERY_LOG,
    STOCK_PRICES,
    TITLES_STAGING,
)
from tests.awkward import make_query_log_row, make_price_row, title
from tests.building import make_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    arrow_to_rows,
    run_sql,
)

DECEMBER = datetime(2025, 12, 1)


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_frequent_words_within_error_bounds(spark, data_dir):
    exact = dict(arrow_to_rows(run_sql(WORD_COUNT, data_dir)))
    total = sum(exact.values())
    estimates = dict(rows(words.approx_frequent_words(spark, data_dir)))
    assert {word for word, count in exact.items() if count >= total / 1000} <= set(
        estimates
    )
    assert all(
        exact[word] >= total / 2000 >= abs(estimate - exact[word])
        for word, estimate in estimates.items()
    )


def test_approx_distinct_counts_within_error_bounds(spark, data_dir):
    sql = f"""
        SELECT str_val, coalesce(month_key, 0), count(*), count(DISTINCT uuid_val), count(DISTINCT int_val)
        FROM ({METRICS_BY_MONTH}) GROUP BY str_val, ROLLUP (month_key)
    """
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in arrow_to_rows(run_sql(sql, data_dir))
    }
    assert {
        row[:3]: row[3:]
        for row in rows(metrics.approx_metrics_summary(spark, data_dir))
    } == expected


def test_approx_latency_quantiles_within_error_bounds(spark, data_dir):
    sql = """
        SELECT event_time::DATE, list_sort(list(query_duration_ms)) FROM query_log WHERE type = 'QueryFinish' GROUP BY 1
    """
    durations_by_day = dict(arrow_to_rows(run_sql(sql, data_dir)))
    report = rows(querylog.approx_query_latency_quantiles(spark, data_dir))
    assert {day: runs for day, runs, *_ in report} == {
        day: len(values) for day, values in durations_by_day.items()
    }
    for day, runs, *estimates in report:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * runs))
            max_rank = math.ceil((quantile + 0.005) * runs)
            assert estimate in durations_by_day[day][min_rank - 1 : max_rank]


def test_sampled_cohort_estimates_within_error_bounds(spark, data_dir):
    persons_df = PERSONS.read(spark, data_dir)
    exact = {
        region: counts
        for region, *counts in rows(cohorts.count_cohorts(persons_df, [], AS_OF))
    }
    report = rows(persons.cohort_estimates_from_sample(spark, data_dir))
    assert {row[0]: row[1] for row in report} == dict(
        rows(persons_df.groupBy("region").count())
    )
    for region, population_size, sample_size, *estimates in report:
        assert sample_size == math.ceil(population_size / 10)
        for estimate, count in zip(estimates, exact[region]):
            assert abs(estimate - count) <= (10 + 18 * math.sqrt(count) if count else 0)


def test_companies_are_assigned_to_nearest_centroid(spark, data_dir):
    clusters_df = prices.company_volatility_clusters(spark, data_dir)
    assert_matches_sql(clusters_df.drop("cluster_no"), TRADING_PROFILES, data_dir)
    if companies := clusters_df.collect():
        features = np.array(
            [(company.range_pct, company.log_volume) for company in companies]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = np.array([company.cluster_no for company in companies])
        assert set(labels) == set(range(min(4, len(np.unique(features, axis=0)))))
        centroids = np.array(
            [
                features[labels == label].mean(axis=0)
                for label in range(labels.max() + 1)
            ]
        )
        distances = np.linalg.norm(features[:, None] - centroids, axis=2)
        assert (
            distances[np.arange(len(labels)), labels] - distances.min(axis=1)
        ).max() <= 0.05


@pytest.mark.parametrize(
    ("volumes", "sizes"), [([5] * 3, [3]), ([5] * 200 + [6, 7, 10**15], [1, 1, 1, 200])]
)
def test_identical_companies_share_a_cluster(spark, volumes, sizes):
    price_rows = [
        make_price_row(f"c{i}", date(2024, 1, day), day, volume)
        for i, volume in enumerate(volumes)
        for day in range(1, 22)
    ]
    clusters_df = cluster_companies(make_df(spark, STOCK_PRICES.columns, price_rows))
    assert (
        sorted(Counter(row.cluster_no for row in clusters_df.collect()).values())
        == sizes
    )


def test_genre_model_beats_majority_class_baseline_on_holdout(spark, sample_data):
    predictions = [
        row
        for row in catalog.genre_from_description(spark, sample_data).collect()
        if row.genre
    ]
    assert all(row.show_id.endswith(genres.HOLDOUT_ID_SUFFIXES) for row in predictions)
    correct_count = sum(row.genre == row.predicted_genre for row in predictions)
    assert correct_count - max(
        Counter(row.genre for row in predictions).values()
    ) >= 0.3 * len(predictions)


def test_holdout_genres_do_not_leak_into_training(spark):
    train = [title("s1", listed_in="Sea, Odd", description="Waves, ships!")] * 2
    train += [
        title("s2", listed_in=" Sky", description="clouds"),
        title("s3", listed_in="Never", description=" "),
    ]
    for label in ("Sea", "Unseen"):
        holdout = [title("s5", listed_in=label, description="CLOUDS clouds")] * 9
        holdout += [
            title("s6", listed_in=",Sky", description="..."),
            title("s7", listed_in=None, description="ships"),
        ]
        predictions = genres.suggest_genres(
            make_df(spark, TITLES_STAGING.columns, train + holdout)
        )
        assert Counter(rows(predictions)) == {
            ("s5", label, "Sky"): 9,
            ("s6", None, "Sea"): 1,
            ("s7", None, "Sea"): 1,
        }


def test_genre_model_handles_high_cardinality_labels(spark, no_broadcast):
    titles = [
        title(
            f"s{i}{id_suffix}",
            listed_in=f"Genre {i}",
            description=f"a story of word{i}",
        )
        for i in range(300)
        for id_suffix in (1, 5)
    ]
    predictions = rows(
        genres.suggest_genres(make_df(spark, TITLES_STAGING.columns, titles))
    )
    assert (
        sum(genre == predicted for _, genre, predicted in predictions)
        == len(predictions)
        == 300
    )


@pytest.mark.parametrize("examples", [0, 1])
def test_genre_model_handles_empty_or_minimal_training_set(spark, examples):
    titles_df = make_df(
        spark,
        TITLES_STAGING.columns,
        [title("s1", description="?")] * examples + [title("s5")],
    )
    assert (
        rows(genres.suggest_genres(titles_df)) == [("s5", "Drama", "Drama")] * examples
    )


def test_duration_model_beats_median_baseline_on_holdout(spark, sample_data):
    finished_df = QUERY_LOG.read(spark, sample_data).where("type = 'QueryFinish'")
    runs = rows(finished_df.select("event_time", "query_duration_ms"))
    median = np.median(
        [duration for event_time, duration in runs if event_time < DECEMBER]
    )
    scored = querylog.query_duration_model(spark, sample_data).toPandas()
    assert len(scored) == sum(event_time >= DECEMBER for event_time, _ in runs)
    actual = np.log1p(scored.query_duration_ms)
    assert (
        np.abs(np.log1p(scored.expected_ms) - actual).mean()
        <= np.abs(np.log1p(median) - actual).mean() / 2
    )
    assert scored.is_slow.equals(
        scored.query_duration_ms > 5 * (scored.expected_ms + 1)
    )


def test_holdout_durations_do_not_leak_into_training(spark, sample_data):
    log = QUERY_LOG.read(spark, sample_data)
    slowed = log.withColumn(
        "query_duration_ms",
        expr("if(event_time < '2025-12-01', query_duration_ms, 999999999)"),
    )
    baseline, perturbed = (flag_slow_statements(df, DECEMBER) for df in (log, slowed))
    assert_same_rows(
        *(
            df.select("query_id", F.round("expected_ms", 3).alias("ms"))
            for df in (baseline, perturbed)
        )
    )
    assert perturbed.where("NOT is_slow").isEmpty()


@pytest.mark.parametrize("durations", [[], [7], [7, 7], [0, 0], [3, 15]])
def test_duration_model_handles_empty_or_minimal_training_set(spark, durations):
    train = [make_query_log_row("earlier", ms=ms, rows=5) for ms in durations]
    log = make_df(
        spark,
        QUERY_LOG.columns,
        [*train, make_query_log_row("later", second=60, rows=2**62, size=2**62)],
    )
    expected = (
        [(pytest.approx(np.expm1(np.log1p(durations).mean())),)] if durations else []
    )
    assert rows(flag_slow_statements(log, DECEMBER).select("expected_ms")) == expected
