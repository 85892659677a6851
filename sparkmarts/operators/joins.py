"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from sparkmarts.functions.numbers import percent
from sparkmarts.session import fits_broadcast, get_shuffle_partitions
from sparkmarts.workspace import materialize

HOT_KEY_ROWS = 100_000
SALTS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_anti"] = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    If either side is within the session's broadcast threshold, the other is not shuffled. Otherwise, hot keys with at
    least ``hot_key_rows`` rows are detected in ``df``, or in ``keys_from``, a cheaper DataFrame with the same keys.
    Rows with hot keys are salted, and their lookup rows are replicated for every salt value.

    The salt is derived from the input partition id. It spreads even identical rows and, unlike a random salt, is
    deterministic across task retries.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)
    if fits_broadcast(df):
        return df.join(prefilter_by_keys(lookup_df, df, keys), list(keys), how)
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hot_keys_df = _find_hot_keys(
        df if keys_from is None else keys_from, keys, hot_key_rows, max_salts
    )
    if hot_keys_df.isEmpty():
        return df.join(lookup_df, list(keys), how)
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = input_df.join(
            broadcast(hot_keys_df), xxhash64(*keys) == col("_hot"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hot")

    num_salts = when(isnull("_hot"), 1).otherwise(max_salts)
    salted_df = add_salt(df, spark_partition_id() % num_salts)
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    large_df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows from ``large_df`` with a semi join, if the keys of ``other_df`` can be broadcast."""
    keys_df = other_df.select(*keys)
    return (
        large_df.join(keys_df, list(keys), "left_semi")
        if fits_broadcast(keys_df)
        else large_df
    )


def with_share_of_total(
    df: DataFrame, keys: Sequence[str], measure: str, share_col: str = "share_pct"
) -> DataFrame:
    """Add each group's ``total`` and each row's unrounded percentage of it. Rows with a null key are dropped.

    Scales to any group size by joining the totals back, whereas a window would move each group into a single task.
    """
    staged_df = materialize(df, "share_rows")
    totals = materialize(
        staged_df.groupBy(*keys).agg(F.sum(measure).alias("total")), "share_totals"
    )
    return lookup_join(staged_df, totals, keys).select(
        *df.columns, "total", percent(measure, "total").alias(share_col)
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int, shares: int
) -> DataFrame:
    """Return the hashes of keys with at least ``min_rows`` rows and at least ``1 / shares`` of all rows.

    At most ``shares`` keys can qualify. Any other key accounts for a small fraction of an average task's rows.
    """
    counts = df.groupBy(xxhash64(*keys).alias("_hot")).count()
    total = counts.agg(F.sum("count")).scalar()
    return materialize(
        counts.filter(col("count") >= greatest(lit(min_rows), total / shares)).drop(
            "count"
        ),
        "hot",
    )
