"""Jobs that load and deduplicate the month-partitioned metrics table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sparkmarts.sources.datasets import METRIC_SAMPLES
from sparkmarts.sources.layout import MONTH_KEY, Layout, Partitioning
from sparkmarts.sources.synthetic import DEFAULT_SEED, random_metrics
from sparkmarts.sources.tables import Database, Table

METRICS_LAYOUT = Layout(
    ("str_val", "int_val"), Partitioning.by_month("dt_val"), task_rows=3_000_000
)


def get_metrics_table(database: Database) -> Table:
    return database.table("metrics", METRICS_LAYOUT)


def load_metrics(metrics: DataFrame, table: Table) -> None:
    """Drop and recreate the table, then load all rows from ``metrics``."""
    table.recreate(METRIC_SAMPLES.schema)
    table.append(metrics.select(*METRIC_SAMPLES.columns))


def generate_metrics(
    table: Table, num_rows: int, seed: int = DEFAULT_SEED, as_of: datetime | None = None
) -> None:
    """Drop and recreate the table with reproducible synthetic measurements."""
    metrics = random_metrics(table.spark, num_rows, seed, as_of, table.layout)
    table.drop()
    table.swap_in(metrics)


def deduplicate_month(table: Table, month: int) -> None:
    """Deduplicate one monthly partition (e.g. 202511). Other partitions are neither read nor written."""
    month_rows = table.read().filter(col(MONTH_KEY) == month).drop(MONTH_KEY)
    table.overwrite(month_rows.distinct(), partitions=[month], rows=month_rows.count())
