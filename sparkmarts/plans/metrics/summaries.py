"""Exact and approximate measurement summaries. Classes are grouped by exact match, and rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from sparkmarts.functions.dates import month_key, truncate_time
from sparkmarts.functions.numbers import rounded_ratio

ALL_MONTHS = 0

# 2^15 registers: sketches of at most 32 KiB, with a standard error of 0.6%.
SKETCH_LOG_SIZE = 15


def summarize_by_class(metrics: DataFrame) -> DataFrame:
    """Compute the row count, exact distinct count and mean (rounded half to even, two decimal places) per class."""
    value_counts = metrics.groupBy("str_val", "int_val").count()
    class_stats = value_counts.groupBy("str_val").agg(
        F.sum("count").alias("rows_cnt"),
        count("*").alias("uniq_int_val"),
        F.sum(col("count").cast("decimal(19,0)") * col("int_val")).alias("total"),
    )
    mean = rounded_ratio("total", "rows_cnt", 2, "even").cast("double")
    return class_stats.withColumn("avg_int_val", mean).drop("total").orderBy("str_val")


def summarize_by_hour(metrics: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean per hour and class for a batch or streaming DataFrame."""
    return metrics.groupBy(
        truncate_time("dt_val", "hour").alias("hour_start"), "str_val"
    ).agg(
        count("*").alias("rows_cnt"),
        F.min("int_val").alias("min_int_val"),
        F.max("int_val").alias("max_int_val"),
        avg("int_val").alias("avg_int_val"),
    )


def build_monthly_sketches(metrics: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of IDs and values per class and month."""
    return metrics.groupBy("str_val", month_key("dt_val").alias("month_key")).agg(
        count("*").alias("rows_cnt"),
        hll_sketch_agg("uuid_val", SKETCH_LOG_SIZE).alias("uuids"),
        hll_sketch_agg("int_val", SKETCH_LOG_SIZE).alias("int_vals"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IDs and values per class and month from sketches, with class totals under ``ALL_MONTHS``."""
    sketch_columns = ("uuids", "int_vals")
    class_totals = sketches.groupBy("str_val").agg(
        lit(ALL_MONTHS).alias("month_key"),
        F.sum("rows_cnt").alias("rows_cnt"),
        *(hll_union_agg(column).alias(column) for column in sketch_columns),
    )
    estimates = (
        hll_sketch_estimate(column).alias(f"approx_{column}")
        for column in sketch_columns
    )
    return sketches.unionByName(class_totals).select(
        "str_val", "month_key", "rows_cnt", *estimates
    )
