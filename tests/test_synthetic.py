"""Tests that synthetic data follows its rules and distributions and is independent of partitioning."""

import math
import statistics
import uuid
from collections import Counter
from datetime import date, timedelta

import pytest

from sparkmarts.plans.metrics.queries import synthetic_metrics
from sparkmarts.plans.persons.extracts import random_attributes
from sparkmarts.plans.persons.queries import synthetic_persons
from sparkmarts.sources import synthetic
from sparkmarts.sources.datasets import (
    AS_OF,
    INGEST_ROWS,
    METRIC_SAMPLES,
    PAYLOAD_COLUMNS,
    PERSONS,
)
from sparkmarts.streaming.queries import synthetic_ingest_rows
from tests.comparing import assert_same_rows, rows
from tests.files import assert_fully_sorted


def assert_plausible_count(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def assert_plausibly_normal(values, mean, stddev):
    assert abs(statistics.fmean(values) - mean) <= 5 * stddev / math.sqrt(len(values))
    assert abs(statistics.pstdev(values) - stddev) <= 5 * stddev / math.sqrt(
        2 * len(values)
    )
    assert_plausible_count(
        sum(abs(value - mean) > 2 * stddev for value in values), len(values), 0.0455
    )


def assert_distinct_uuids(values):
    assert len(set(values)) == len(values)
    assert all(str(uuid.UUID(value, version=4)) == value for value in values)


def test_metric_columns_derive_from_single_random_value(spark, large_data):
    metrics_df = synthetic_metrics(spark, large_data)
    records = sorted(rows(metrics_df))
    assert [row[0] for row in records] == list(
        range(METRIC_SAMPLES.read(spark, large_data).count())
    )
    class_bounds = [
        0,
        750_000_000,
        1_500_000_000,
        2_250_000_000,
        3_000_000_000,
        3_650_000_000,
        2**32,
    ]
    for _, random_value, value, _, timestamp, label in records:
        assert (value, timestamp) == (
            random_value % 999 + 1,
            AS_OF - timedelta(seconds=random_value // 1000),
        )
        assert (
            label == "ABCDEF"[sum(random_value > bound for bound in class_bounds[1:])]
        )
    class_counts = Counter(row[5] for row in records)
    for label, low, high in zip("ABCDEF", class_bounds, class_bounds[1:]):
        assert_plausible_count(class_counts[label], len(records), (high - low) / 2**32)
    assert_distinct_uuids([row[3] for row in records])
    assert_fully_sorted(metrics_df, "str_val", "int_val")


def test_persons_derive_from_row_number_and_normally_distributed_birth_date(
    spark, sample_data
):
    persons_df = synthetic_persons(spark, sample_data)
    assert persons_df.dtypes == [("row_no", "bigint"), *PERSONS.columns.items()]
    records = sorted(rows(persons_df))
    assert [row[0] for row in records] == list(
        range(PERSONS.read(spark, sample_data).count())
    )
    epoch_days = [(row[3] - date(1970, 1, 1)).days for row in records]
    for (
        row_no,
        _,
        region,
        birth_date,
        gender,
        is_married,
        load_time,
    ), epoch_day in zip(records, epoch_days):
        assert (region, gender, load_time) == (
            str(row_no % 70 + 20),
            row_no % 3 == 1,
            AS_OF,
        )
        assert is_married == (
            (int(region) + epoch_day) % 3 == 0 and 2025 - birth_date.year > 18
        )
    assert_plausibly_normal(epoch_days, 9999.5, 1700)
    assert all(0 <= row[1] < 2**64 for row in records)
    assert_plausible_count(sum(row[1] >= 2**63 for row in records), len(records), 0.5)
    assert_fully_sorted(persons_df, "date_birth")


def test_ingest_rows_cover_value_range_of_each_type(spark, large_data):
    df = synthetic_ingest_rows(spark, large_data)
    assert df.dtypes == [
        ("row_no", "bigint"),
        ("dt_create", "timestamp_ntz"),
        *PAYLOAD_COLUMNS.items(),
    ]
    columns = df.toArrow().to_pydict()
    row_count = INGEST_ROWS.read(spark, large_data).count()
    assert (sorted(columns["row_no"]), set(columns["dt_create"])) == (
        list(range(row_count)),
        {AS_OF},
    )
    for i in range(1, 6):
        assert_plausible_count(
            sum(value >= 2**63 for value in columns[f"int_{i}"]), row_count, 0.5
        )
        assert set(map(len, columns[f"str_{i}"])) == set(range(11))
        assert set("".join(columns[f"str_{i}"])) == set(map(chr, range(32, 127)))
        assert {timestamp.year for timestamp in columns[f"dt_{i}"]} == set(
            range(1970, 2106)
        )
        assert {timestamp.microsecond % 1000 for timestamp in columns[f"dt_{i}"]} == {0}
    assert_plausible_count(
        sum(a < b for a, b in zip(columns["int_1"], columns["int_2"])), row_count, 0.5
    )
    assert_distinct_uuids(
        [value for i in range(1, 6) for value in columns[f"uuid_{i}"]]
    )


def test_rows_depend_on_seed_but_not_partitioning(spark):
    def generate(num_partitions, seed):
        df = spark.range(0, 100, numPartitions=num_partitions).toDF("row_no")
        return synthetic.with_random_columns(
            df, {kind: kind for kind in synthetic.COLUMN_KINDS}, seed, AS_OF
        )

    assert_same_rows(generate(1, seed=1), generate(7, seed=1))
    assert not set(rows(generate(1, seed=1))) & set(rows(generate(1, seed=2)))


def test_rejects_unknown_column_kind(spark):
    with pytest.raises(ValueError, match="colour"):
        synthetic.generate_random_rows(spark, {"x": "colour"}, 1)


def test_random_attributes_are_deterministic_per_person(spark, sample_data):
    attributes = rows(random_attributes(spark, sample_data))
    assert len(attributes) == PERSONS.read(spark, sample_data).count()
    person_ids, random_ints, _, noise, aliases = zip(*set(attributes))
    assert len(set(person_ids)) == len(person_ids)
    assert_plausible_count(
        sum(0 <= value < 2**31 for value in random_ints), len(random_ints), 0.5
    )
    assert_plausibly_normal(noise, 0, 1)
    assert_distinct_uuids(aliases)
