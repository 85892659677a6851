"""Summaries and table jobs on the measurements in ``metric_samples``."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.plans.metrics import history, jobs, summaries
from sparkmarts.sources.datasets import AS_OF, METRIC_SAMPLES
from sparkmarts.sources.tables import Database, Table


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, distinct value count and mean per class."""
    return summaries.summarize_by_class(METRIC_SAMPLES.read(spark, data_dir))


def approx_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per class and month, and use them to estimate distinct ID and value counts."""
    sketch_table = Database.scratch(spark, "metrics").table("metric_sketches")
    sketch_table.overwrite(
        summaries.build_monthly_sketches(METRIC_SAMPLES.read(spark, data_dir))
    )
    return summaries.estimate_distinct_counts(sketch_table.read())


def metrics_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sorted, month-partitioned metrics table and read it back."""
    return _load_metrics_table(spark, data_dir).read()


def metrics_month_reload(
    spark: SparkSession, data_dir: str, month: int = 202511
) -> DataFrame:
    """Load the metrics table, deduplicate one monthly partition, and read the whole table back."""
    table = _load_metrics_table(spark, data_dir)
    jobs.deduplicate_month(table, month)
    return table.read()


def metrics_retention_rollup(
    spark: SparkSession, data_dir: str, first_kept_month: int = 202512
) -> DataFrame:
    """Roll up expired months into a daily history, and build a daily report across the raw and history tables."""
    raw_table = _load_metrics_table(spark, data_dir)
    history_table = history.get_history_table(raw_table.database)
    history.expire_months(raw_table, history_table, first_kept_month)
    return history.build_daily_report(raw_table, history_table)


def synthetic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a month-partitioned synthetic table with the same row count as the real data, and read it back."""
    num_rows = METRIC_SAMPLES.read(spark, data_dir).count()
    table = Database.scratch(spark, "metrics").table(
        "metrics_synthetic", jobs.METRICS_LAYOUT
    )
    jobs.generate_metrics(table, num_rows, as_of=AS_OF)
    return table.read_data()


def _load_metrics_table(spark: SparkSession, data_dir: str) -> Table:
    table = jobs.get_metrics_table(Database.scratch(spark, "metrics"))
    jobs.load_metrics(METRIC_SAMPLES.read(spark, data_dir), table)
    return table
