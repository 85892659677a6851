"""Exact-size stratified sampling (based on Meng, "Scalable Simple Random Sampling", ICML 2013)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    row_number,
    sqrt,
    struct,
)

from sparkmarts.functions.draws import RandomColumnGenerator
from sparkmarts.operators.joins import lookup_join
from sparkmarts.operators.reshape import repeat_rows
from sparkmarts.workspace import Intermediates, materialize


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in_n: int,
    seed: int,
    margin: float = 8.0,
    row_key: Column | None = None,
) -> DataFrame:
    """Sample ``ceil(size / one_in_n)`` rows from each stratum, uniformly and without replacement.

    Each row is assigned a random value and the lowest values are selected. Rows more than ``margin`` standard
    deviations below the expected threshold are accepted immediately and those as far above it are rejected, so
    only O(sqrt(size)) waitlisted rows per stratum are sorted. If these bounds accept or reject too many rows in any
    stratum, the selection is retried with a wider margin.

    Random values are derived from the seed and ``row_key``, such as :func:`file_row_key`. Without a key they are
    derived from row contents, independent of storage layout, at the cost of a full shuffle to distinguish duplicate
    rows. Rows with a null in any ``strata`` column are excluded.
    """
    size = count("*")
    quota = expr(f"(count(*) + {one_in_n - 1}) div {one_in_n}")
    with Intermediates(df.sparkSession, "sampling") as intermediates:
        quotas = intermediates.materialize(
            df.groupBy(*strata).agg(size.alias("_size"), quota.alias("_quota")).dropna()
        )
        randomized = lookup_join(_with_random_values(df, seed, row_key), quotas, strata)
        while True:
            tolerance = (sqrt("_quota") + margin) * margin
            expected_rank = col("_draw") * col("_size")
            is_accepted = (expected_rank < col("_quota") - tolerance).alias("_sure")
            candidates = randomized.filter(
                expected_rank < col("_quota") + tolerance
            ).select(*df.columns, "_draw", is_accepted)
            candidates = intermediates.materialize(candidates)
            remaining = intermediates.materialize(
                _remaining_quotas(candidates, quotas, strata)
            )
            if remaining.filter(~col("_open").between(0, col("_waiting"))).isEmpty():
                break
            margin = 2 * margin + 1

        rank = row_number().over(
            Window.partitionBy(*strata).orderBy("_draw", *df.columns)
        )
        waitlist = candidates.filter(~col("_sure")).withColumn("_place", rank)
        selected = waitlist.join(remaining, list(strata)).filter(
            col("_place") <= col("_open")
        )
        return materialize(
            candidates.filter("_sure")
            .select(*df.columns)
            .union(selected.select(*df.columns)),
            "sample",
        )


def file_row_key() -> Column:
    """Build a row key from Parquet file metadata, independent of the table's location. Requires a direct file scan."""
    return struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def _with_random_values(df: DataFrame, seed: int, row_key: Column | None) -> DataFrame:
    if row_key is not None:
        return df.withColumn(
            "_draw", RandomColumnGenerator(row_key, seed).fraction("sample")
        )
    numbered = repeat_rows(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")), "_copies", "_copy_no"
    )
    return _with_random_values(numbered, seed, _null_safe_row_key(df.columns)).drop(
        "_copies", "_copy_no"
    )


def _null_safe_row_key(columns: Sequence[str]) -> Column:
    """Build a row key that includes a null flag for each column, because hashing skips nulls."""
    return struct(*columns, *(isnull(column) for column in columns), "_copy_no")


def _remaining_quotas(
    candidates: DataFrame, quotas: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Return each stratum's remaining quota after accepted rows, and its number of waitlisted rows."""
    accepted = col("_sure")
    counts = candidates.groupBy(*strata).agg(
        count_if(accepted).alias("_taken"), count_if(~accepted).alias("_waiting")
    )
    joined = quotas.join(counts, list(strata), "left").fillna(0, ["_taken", "_waiting"])
    return joined.select(
        *strata, (col("_quota") - col("_taken")).alias("_open"), "_waiting"
    )
