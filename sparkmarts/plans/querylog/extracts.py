"""Row-level extracts of the query log for drilling down into reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from sparkmarts.functions.dates import truncate_time
from sparkmarts.functions.numbers import safe_ratio
from sparkmarts.functions.readable import readable_quantity, readable_size
from sparkmarts.operators.filters import keep_like
from sparkmarts.operators.windows import top_per_group
from sparkmarts.plans.querylog.reports import (
    BENCHMARK_PATTERNS,
    FAILED,
    event_day,
    finished,
    get_latest_entries,
)
from sparkmarts.sources.datasets import QUERY_LOG


def benchmark_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose ID matches a benchmark LIKE pattern, including loose matches on the ``_`` wildcard."""
    entries = QUERY_LOG.read(spark, data_dir).select(
        "query_id", "event_time", "type", "query_duration_ms"
    )
    return keep_like(entries, "query_id", BENCHMARK_PATTERNS.values())


def latest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent queries that failed during execution."""
    return get_latest_entries(
        QUERY_LOG.read(spark, data_dir).filter(col("type") == FAILED)
    )


def slowest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest finished queries per day."""
    finished_queries = finished(QUERY_LOG.read(spark, data_dir)).select(
        event_day(), "query_id", "query_duration_ms"
    )
    return top_per_group(
        finished_queries, ["event_day"], [desc("query_duration_ms"), "query_id"], n=3
    )


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each entry's event time to the day, hour and minute."""
    bucket_starts = (
        truncate_time("event_time", unit).alias(f"{unit}_start")
        for unit in ("day", "hour", "minute")
    )
    return QUERY_LOG.read(spark, data_dir).select(
        "query_id", event_day(), *bucket_starts
    )


def read_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes per row and rows per millisecond for each entry. A ratio is null if its denominator is zero."""
    return QUERY_LOG.read(spark, data_dir).select(
        "query_id",
        safe_ratio("read_bytes", "read_rows").alias("bytes_per_row"),
        safe_ratio("read_rows", "query_duration_ms").alias("rows_per_ms"),
    )


def readable_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's memory usage in bytes and as a human-readable string."""
    formatted_size = readable_size("memory_usage").alias("mem")
    return QUERY_LOG.read(spark, data_dir).select(
        "query_id", "memory_usage", formatted_size
    )


def readable_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's count of rows read as a number and as a human-readable string."""
    formatted_count = readable_quantity("read_rows").alias("quantity")
    return QUERY_LOG.read(spark, data_dir).select(
        "query_id", "read_rows", formatted_count
    )
