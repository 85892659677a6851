"""Validation queries for the deliveries archived in ``title_csv_lines`` and ``price_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.plans.deliveries.quarantine import (
    PRICES_FEED,
    TITLES_FEED,
    load_checked,
)
from sparkmarts.sources.datasets import PRICE_CSV_LINES, TITLE_CSV_LINES
from sparkmarts.sources.tables import Database


def csv_delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return each rejected line with its file ID, line number and rejection reason."""
    deliveries = {
        TITLES_FEED: TITLE_CSV_LINES.read(spark, data_dir),
        PRICES_FEED: PRICE_CSV_LINES.read(spark, data_dir),
    }
    return load_checked(deliveries, Database.scratch(spark, "deliveries")).read()
