"""Tests for relational operators, with a focus on skewed keys and heavily duplicated rows."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, lit, sha2, spark_partition_id

from sparkmarts.operators import (
    aggregates,
    filters,
    joins,
    merge,
    ordering,
    reshape,
    windows,
)
from sparkmarts.operators.sampling import stratified_sample
from sparkmarts.operators.sketches import frequent_items
from sparkmarts.session import fits_broadcast
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, rows
from tests.files import read_parquet_rows

KEY_VALUE_COLUMNS = {"key": "string", "value": "int"}


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(rows(df.select(spark_partition_id())))
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows in 40 partitions, half of which are duplicates of a single row."""
    return spark.range(0, 60_000, numPartitions=40).select(
        expr("if(id % 2 = 0, -1, id)").alias("key")
    )


@pytest.fixture
def fixed_partitions(configure):
    configure("spark.sql.adaptive.enabled", False)


def test_filters_distinguish_null_from_blank(spark):
    df = make_df(
        spark,
        KEY_VALUE_COLUMNS,
        [("key", 1), (None, 2), ("", 3), (" ", 4), (" a_b", 5)],
    )

    def collect_values(filtered_df):
        return sorted(row.value for row in filtered_df.collect())

    assert collect_values(filters.drop_header_rows(df, "key")) == [3, 4, 5]
    assert collect_values(filters.keep_not_null(df, "key")) == [1, 3, 4, 5]
    assert collect_values(filters.keep_non_blank(df, "key")) == [1, 5]
    assert collect_values(filters.keep_like(df, "key", ["k_y", "%b"])) == [1, 5]
    conditions = [
        filters.Between("value", 1, 4),
        filters.OneOf("key", ("key", " ", " a_b")),
    ]
    assert collect_values(df.filter(filters.matches_all(conditions))) == [1, 4]


def test_explode_list_keeps_duplicates_unless_distinct(spark):
    df = make_df(spark, KEY_VALUE_COLUMNS, [("X, Y,,X", 1), (None, 2)])
    assert rows(reshape.explode_list(df, "key")) == [("X", 1), ("Y", 1), ("X", 1)]
    assert rows(reshape.explode_list(df, "key", distinct=True)) == [("X", 1), ("Y", 1)]


def test_expensive_expression_is_not_inlined_into_downstream_filters(spark):
    df = reshape.with_non_null_column(
        spark.range(3), "digest", sha2(col("id").cast("string"), 256)
    )
    assert (
        get_physical_plan(df.filter("digest > 'a' AND digest < 'f'")).count("sha2") == 1
    )


def test_repeated_rows_are_numbered_and_spread_across_partitions(spark):
    df = make_df(
        spark,
        KEY_VALUE_COLUMNS,
        [("none", 0), ("two", 2), ("edge", 10), ("many", 1001)],
    )
    repeated_df = reshape.repeat_rows(df, "value", "copy_no", piece=10)
    expected = [
        (key, num_copies, copy_no)
        for key, num_copies in rows(df)
        for copy_no in range(1, num_copies + 1)
    ]
    assert sorted(rows(repeated_df)) == sorted(expected)
    assert max_partition_fraction(repeated_df) < 0.7


def test_summarize_requires_min_rows(spark):
    df = make_df(
        spark, KEY_VALUE_COLUMNS, [("a", 1), ("a", 1), ("a", 1), ("a", 2), ("a", None)]
    )
    assert rows(aggregates.summarize(df, "value", min_rows=4)) == [(4, 1.3, 1, 2)]
    assert rows(aggregates.summarize(df, "value", min_rows=5)) == []


def test_growth_uses_previous_available_period(spark):
    df = make_df(
        spark,
        {"key": "string", "year": "int", "n": "int"},
        [("a", 2020, 3), ("a", 2017, 2), ("b", 2020, 1)],
    )
    growth_df = windows.with_growth(df, ["key"], ["year"], "n", "before")
    assert sorted(rows(growth_df)) == [
        ("a", 2017, 2, None, None),
        ("a", 2020, 3, 2, 50.0),
        ("b", 2020, 1, None, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    hot_rows = [(key, i) for key in ("hot", "unmatched", None) for i in range(50)]
    facts_df = make_df(spark, KEY_VALUE_COLUMNS, [*hot_rows, ("a", 1)])
    lookup_df = make_df(
        spark,
        {"key": "string", "label": "int"},
        [("hot", 1), ("a", 2), ("b", 3), (None, 4)],
    )
    salted_df = joins.lookup_join(facts_df, lookup_df, ["key"], how, hot_key_rows=10)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(
    spark, skewed, no_broadcast, fixed_partitions
):
    lookup_df = spark.range(-1, 60_000).toDF("key")
    assert max_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert (
        max_partition_fraction(
            joins.lookup_join(skewed, lookup_df, ["key"], hot_key_rows=1000)
        )
        < 0.25
    )


def test_finds_all_hot_keys_when_there_are_many(spark):
    facts_df = spark.range(30_000).selectExpr("id % 3000 AS key")
    assert (
        joins._find_hot_keys(facts_df, ["key"], min_rows=10, shares=8000).count()
        == 3000
    )


def test_large_lookup_is_prefiltered_by_semi_join_for_small_input(spark):
    lookup_df = spark.range(2_000_000).withColumn("label", -col("id"))
    joined_df = joins.lookup_join(spark.range(-1, 2), lookup_df, ["id"], "left")
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert sorted(rows(joined_df)) == [(-1, None), (0, 0), (1, -1)]


def test_only_small_lookup_fits_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_upsert_replaces_all_matched_rows_and_keeps_unmatched_rows(spark, no_broadcast):
    target_df = make_df(
        spark, KEY_VALUE_COLUMNS, [("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)]
    )
    changes_df = make_df(spark, KEY_VALUE_COLUMNS, [("a", None), ("c", 5)])
    merged_df = merge.upsert(
        target_df.withColumn("origin", lit("kept")), changes_df, ["key"]
    )
    expected = {
        ("a", None, "updated"): 1,
        ("b", 3, "kept"): 2,
        (None, 4, "kept"): 1,
        ("c", 5, "inserted"): 1,
    }
    assert Counter(rows(merged_df)) == expected


def test_range_sort_splits_duplicate_rows_across_partitions(skewed):
    sorted_df = ordering.range_partition_and_sort(skewed, ["key"], 8)
    assert rows(sorted_df) == sorted(rows(skewed))
    assert max_partition_fraction(sorted_df) < 0.25


def test_numbered_output_is_globally_sorted_in_filename_order(spark, tmp_path):
    df = spark.range(0, 300_000, numPartitions=6).select(
        expr("if(id % 3 = 0, 500, id % 1000)").alias("key")
    )
    ordering.write_with_row_numbers(spark.range(3).toDF("key"), ["key"], str(tmp_path))
    ordering.write_with_row_numbers(df, [desc("key")], str(tmp_path))
    actual = [
        row
        for file in sorted(tmp_path.glob("*.parquet"))
        for row in read_parquet_rows(file, "row_no", "key")
    ]
    assert actual == list(
        enumerate(sorted((key for (key,) in rows(df)), reverse=True), start=1)
    )


def test_rank_and_coverage_accumulate_across_partitions(spark, fixed_partitions):
    weights = [(f"k{i:03}", i % 7 + 1) for i in range(500)]
    ranked_df = ordering.with_rank_and_coverage(
        make_df(spark, KEY_VALUE_COLUMNS, weights),
        [desc("value"), "key"],
        "value",
        "place",
        "covered",
    )
    keys, values = zip(*sorted(weights, key=lambda row: (-row[1], row[0])))
    expected_coverage = [
        pytest.approx(100 * running_total / sum(values))
        for running_total in accumulate(values)
    ]
    assert rows(ranked_df.orderBy("place")) == list(
        zip(keys, values, range(1, 501), expected_coverage)
    )


@pytest.mark.parametrize(
    "margin", [8, 0], ids=["usual margin", "margin that has to be widened"]
)
def test_stratified_sample_has_exact_size_and_ignores_row_order(spark, margin):
    stratum_sizes = {"one": 1, "ten": 10, "eleven": 11, "large": 20_001}
    population = [
        (key, i) for key, size in stratum_sizes.items() for i in range(size)
    ] + [("copies", 0)] * 95
    sample_df = stratified_sample(
        make_df(spark, KEY_VALUE_COLUMNS, population),
        ["key"],
        10,
        seed=1,
        margin=margin,
    )
    sampled_rows = rows(sample_df)
    assert Counter(key for key, _ in sampled_rows) == {
        "one": 1,
        "ten": 1,
        "eleven": 2,
        "large": 2001,
        "copies": 10,
    }
    assert Counter(sampled_rows) <= Counter(population)
    lower_half_count = sum(key == "large" and i < 10_000 for key, i in sampled_rows)
    assert abs(lower_half_count - 1000) < 5 * math.sqrt(2001) / 2
    assert_same_rows(
        sample_df,
        stratified_sample(
            make_df(spark, KEY_VALUE_COLUMNS, population[::-1]), ["key"], 10, seed=1
        ),
    )


def test_different_seeds_produce_different_samples(spark):
    df = spark.range(1000).withColumn("key", lit("a"))
    first, second = (
        set(rows(stratified_sample(df, ["key"], 10, seed))) for seed in (1, 2)
    )
    assert first != second


def test_frequent_items_stay_within_error_bounds_on_long_tail_data(spark):
    items = [f"common{i}" for i in range(1, 60) for _ in range(50 * i)] + [
        f"rare{i}" for i in range(100_000)
    ]
    random.Random(1).shuffle(items)
    approx = dict(
        rows(
            frequent_items(
                make_df(spark, {"item": "string"}, zip(items)), "item", min_share=0.01
            )
        )
    )
    exact = Counter(items)
    threshold = len(items) * 0.01
    assert {item for item, count in exact.items() if count >= threshold} <= set(approx)
    assert all(
        exact[item] >= threshold / 2
        and abs(exact[item] - approx[item]) <= threshold / 4
        for item in approx
    )


def test_frequent_items_handles_empty_partitions(spark, fixed_partitions):
    assert rows(
        frequent_items(
            make_df(spark, {"item": "string"}, [("a",), (None,)]), "item", 0.01
        )
    ) == [("a", 1)]


def test_frequent_items_handles_empty_input(spark):
    assert frequent_items(
        make_df(spark, {"item": "string"}, []), "item", 0.01
    ).isEmpty()
