"""Queries that report and clean up files superseded by overwrites, partition reloads and compaction."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.plans.metrics.jobs import METRICS_LAYOUT, deduplicate_month
from sparkmarts.sources import maintenance, retention
from sparkmarts.sources.datasets import (
    CONTRACT_COPIES,
    INGEST_ROWS,
    METRIC_SAMPLES,
    STOCK_PRICES,
)
from sparkmarts.sources.tables import Database, Table
from sparkmarts.streaming.ingest import DATA_COLUMNS, INGEST_LAYOUT

RELOADED_MONTH = 202511


def superseded_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active and superseded files, rows and bytes for overwritten, reloaded, compacted and unchanged tables."""
    return retention.summarize_file_states(create_rewritten_tables(spark, data_dir))


def superseded_files_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the four tables' files superseded before a cutoff, retaining those superseded by a later overwrite."""
    *_, contracts = tables = create_rewritten_tables(spark, data_dir)
    cutoff = datetime.now(UTC)
    contracts.overwrite(contracts.read())
    return retention.delete_superseded(tables, cutoff)


def create_rewritten_tables(spark: SparkSession, data_dir: str) -> list[Table]:
    """Create four tables with different write histories.

    Prices are overwritten twice, one month of metrics is reloaded, ingest rows are compacted, and contracts are
    written once.
    """
    database = Database.scratch(spark, "warehouse")
    prices = database.table(STOCK_PRICES.name)
    contracts = database.table(CONTRACT_COPIES.name)
    metrics = database.table(METRIC_SAMPLES.name, METRICS_LAYOUT)
    feed = database.table(INGEST_ROWS.name, INGEST_LAYOUT)
    for _ in range(3):
        prices.overwrite(STOCK_PRICES.read(spark, data_dir))
    metrics.overwrite(METRIC_SAMPLES.read(spark, data_dir))
    deduplicate_month(metrics, RELOADED_MONTH)
    maintenance.write_uncompacted(
        INGEST_ROWS.read(spark, data_dir).select(*DATA_COLUMNS), feed
    )
    maintenance.compact(feed)
    contracts.overwrite(CONTRACT_COPIES.read(spark, data_dir))
    return [prices, metrics, feed, contracts]
