"""Aggregations shared across reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from sparkmarts.functions.numbers import rounded_ratio, reduction_percent


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name as a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its ``rows_cnt``, which is 0 for an empty table."""
    return union_with_labels(
        {name: df.agg(F.count("*").alias("rows_cnt")) for name, df in tables.items()},
        label_col,
    )


def summarize(
    df: DataFrame, measure: str, keys: Sequence[str] = (), min_rows: int = 1
) -> DataFrame:
    """Compute ``rows_cnt``, ``mean`` (one decimal, rounded half up), ``least`` and ``greatest`` of an integer measure.

    Groups with fewer than ``min_rows`` non-null values are dropped, so without keys the result has at most one row.
    """
    count = F.count(measure)
    return (
        df.groupBy(*keys)
        .agg(
            count.alias("rows_cnt"),
            rounded_ratio(F.sum(measure), count, 1, "away")
            .cast("double")
            .alias("mean"),
            F.min(measure).alias("least"),
            F.max(measure).alias("greatest"),
        )
        .filter(col("rows_cnt") >= min_rows)
    )


def count_subgroups(df: DataFrame, group_col: str, subgroup_col: str) -> DataFrame:
    """Return the row count, subgroup count and largest subgroup size for each ``group_col`` value."""
    return (
        df.groupBy(group_col, subgroup_col)
        .count()
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("rows_cnt"),
            F.count("*").alias("groups_cnt"),
            F.max("count").alias("largest_group_cnt"),
        )
    )


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group, compared field by field.

    Uses an aggregate instead of a window, so each task shuffles one row per group regardless of group size.
    """
    value_cols = [column for column in df.columns if column not in keys]
    max_row = max_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(max_row.alias("_best"))
        .select(*keys, "_best.*")
        .select(*df.columns)
    )


def total_reduction(
    df: DataFrame, before: Column, after: Column, measure: str
) -> DataFrame:
    """Return one row with the sum of an integer measure under each condition, and the percentage reduction."""
    totals = (
        coalesce(
            F.sum(when(condition, col(measure).cast("decimal(20,0)"))), lit(0)
        ).alias(name)
        for name, condition in (("before_total", before), ("after_total", after))
    )
    return df.agg(*totals).withColumn(
        "saved_pct", reduction_percent("before_total", "after_total")
    )
