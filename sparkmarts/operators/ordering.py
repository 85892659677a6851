"""Global sorting, row numbers and running totals without a single-partition window."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from sparkmarts.functions.numbers import percent
from sparkmarts.workspace import cached, materialize

Order = Sequence[Column | str]

MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 8_000_000
# Spark numbers its output files with five digits; beyond that, filename order no longer matches partition order.
MAX_ORDERED_FILES = 100_000


def task_count(
    spark: SparkSession, num_rows: int, max_task_rows: int = MAX_TASK_ROWS
) -> int:
    """Return a task count that respects ``max_task_rows`` and uses the available parallelism without tiny tasks."""
    parallelism = min(spark.sparkContext.defaultParallelism, num_rows // MIN_TASK_ROWS)
    return max(1, parallelism, math.ceil(num_rows / max_task_rows))


def top_k_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows in ``order``. Each task keeps only its local top ``k``, avoiding a full sort."""
    return df.orderBy(*order).limit(k)


def range_partition_and_sort(
    df: DataFrame, order: Order, num_partitions: int
) -> DataFrame:
    """Sort into ``num_partitions`` range partitions that overlap only on boundary values.

    Ties are broken by source partition id, so a skewed key can span several partitions and the partitioning is
    deterministic across task retries.
    """
    tagged_df = df.withColumn("_source", spark_partition_id())
    return (
        tagged_df.repartitionByRange(num_partitions, *order, "_source")
        .drop("_source")
        .sortWithinPartitions(*order)
    )


def write_with_row_numbers(
    df: DataFrame, order: Order, path: str, row_number_col: str = "row_no"
) -> None:
    """Overwrite ``path`` with Parquet files that, in filename order, hold the rows in ``order``, numbered from 1."""
    num_partitions = min(task_count(df.sparkSession, df.count()), MAX_ORDERED_FILES)
    # Caching pins the range boundaries, so the count and the write see the same partitions even if one is recomputed.
    with cached(
        _with_partition_positions(range_partition_and_sort(df, order, num_partitions))
    ) as sorted_df:
        offsets, _ = _partition_offsets(sorted_df, lit(0))
        row_no = (col("_serial") + col("_shift")).alias(row_number_col)
        sorted_df.join(broadcast(offsets), "_slice").select(
            row_no, *df.columns
        ).write.mode("overwrite").parquet(path)


def with_rank_and_coverage(
    df: DataFrame, order: Order, weight_col: str, rank_col: str, coverage_col: str
) -> DataFrame:
    """Add a 1-based rank and the cumulative percentage of ``weight_col``. ``order`` must not have ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(_with_partition_positions(sorted_df), "ranked")
    offsets, total = _partition_offsets(indexed_df, col(weight_col))
    window = (
        Window.partitionBy("_slice")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return indexed_df.join(broadcast(offsets), "_slice").select(
        *df.columns,
        (col("_serial") + col("_shift")).alias(rank_col),
        percent(
            col("_weight_before") + F.sum(weight_col).over(window), lit(total)
        ).alias(coverage_col),
    )


def _with_partition_positions(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )


def _partition_offsets(indexed_df: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Return a DataFrame of per-partition offsets, and the total weight.

    ``_shift`` converts ``_serial`` to a global row number; ``_weight_before`` is the weight of all earlier partitions.
    """
    stats_df = indexed_df.groupBy("_slice").agg(
        count("*").alias("rows"),
        F.min("_serial").alias("serial"),
        F.sum(weight).alias("weight"),
    )
    stats = sorted(stats_df.collect())
    first_row_numbers = accumulate((row.rows for row in stats), initial=1)
    *weight_offsets, total = accumulate((row.weight for row in stats), initial=0)
    offsets = {
        "_slice": pa.array([row["_slice"] for row in stats], pa.int32()),
        "_shift": pa.array(
            [row_no - row.serial for row, row_no in zip(stats, first_row_numbers)],
            pa.int64(),
        ),
        "_weight_before": pa.array(weight_offsets, pa.int64()),
    }
    return indexed_df.sparkSession.createDataFrame(pa.table(offsets)), total
