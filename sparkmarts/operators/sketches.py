"""Approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, spark_partition_id

# Sketches are merged in this many groups first, so that no task has to merge one sketch per input partition.
MERGE_GROUPS = 256


def frequent_items(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a string column's non-null rows, with ``approx_cnt``.

    There are no false negatives, and no value with a share below ``min_share / 2`` is returned. The count error is
    less than ``min_share / 4`` of the rows. The data is scanned once, and only fixed-size sketches are shuffled.
    """
    # A sketch that tracks m values has a count error of at most 3.5 / m of the rows.
    sketch_size = math.ceil(16 / min_share)
    values = df.select(col(column).alias("value")).filter(isnotnull("value"))
    partial_sketches = values.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
        count("*").alias("total"),
    )
    # Spark fails when merging zero sketches. Grouping by a constant key skips the merge on empty partitions.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))", "total"
    )
    frequent = estimates.filter(col("count") >= col("total") * (0.75 * min_share))
    return frequent.select(col("item").alias(column), col("count").alias("approx_cnt"))
