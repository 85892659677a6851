"""Reports on the ``query_log`` dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmarts.operators.aggregates import total_reduction
from sparkmarts.plans.querylog import durations, reports
from sparkmarts.sources.datasets import AS_OF, QUERY_LOG
from sparkmarts.sources.layout import Layout, Partitioning
from sparkmarts.sources.tables import import_dataset

# Nearly every report filters on a single entry type, and many also filter on a time range.
ARCHIVE_LAYOUT = Layout(
    ("type", "event_time"), Partitioning.by_month("event_time"), task_rows=3_000_000
)


def log_latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent log entries."""
    return reports.get_latest_entries(QUERY_LOG.read(spark, data_dir))


def query_log_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently finished queries, with human-readable sizes."""
    return reports.get_recently_finished(QUERY_LOG.read(spark, data_dir))


def query_log_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average duration, memory usage and reads for the two benchmark queries."""
    return reports.compute_averages_by_pattern(QUERY_LOG.read(spark, data_dir))


def layout_benchmark_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the layouts in each logged benchmark against its base layout."""
    return reports.compare_layouts(QUERY_LOG.read(spark, data_dir))


def reclustering_read_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes read from the base and reclustered layouts across all logged benchmarks, with the percentage saved."""
    runs = reports.get_layout_benchmark_runs(QUERY_LOG.read(spark, data_dir))
    layout = col("layout")
    return total_reduction(
        runs, layout == reports.BASE_LAYOUT, layout == "opt", "read_bytes"
    )


def query_shape_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize costs by query fingerprint (the query text with literals normalized)."""
    return reports.summarize_costs_by_fingerprint(QUERY_LOG.read(spark, data_dir))


def approx_query_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latencies per day."""
    return reports.estimate_daily_latency_quantiles(QUERY_LOG.read(spark, data_dir))


def query_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the current month's query durations with a model trained on earlier months."""
    return durations.flag_slow_statements(
        QUERY_LOG.read(spark, data_dir), learn_until=AS_OF.replace(day=1)
    )


def log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log, partitioned by month and sorted by type and event time, and read it back."""
    return import_dataset(spark, data_dir, QUERY_LOG, ARCHIVE_LAYOUT).read()
