"""Measurement extracts with derived columns for grouping and filtering in dashboards."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, year

from sparkmarts.functions.dates import add_days, add_seconds, month_key
from sparkmarts.functions.numbers import bucketize, round_with_mode
from sparkmarts.sources.datasets import METRIC_SAMPLES
from sparkmarts.sources.synthetic import MAX_METRIC_VALUE

RETENTION_DAYS = 90

# Inclusive upper bound of each level. Values outside 1 to 999 indicate a faulty sensor.
LEVELS = {"too_low": 0, "low": 333, "medium": 666, "high": MAX_METRIC_VALUE}


def calendar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year and the month partition key for each measurement."""
    return METRIC_SAMPLES.read(spark, data_dir).select(
        "uuid_val",
        "dt_val",
        year("dt_val").alias("year"),
        month_key("dt_val").alias("month_key"),
    )


def lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each measurement's start time, treating its value as a duration in seconds, and retention expiry date."""
    return METRIC_SAMPLES.read(spark, data_dir).select(
        "uuid_val",
        add_seconds("dt_val", -col("int_val")).alias("began_at"),
        add_days("dt_val", lit(RETENTION_DAYS)).alias("expires_on"),
    )


def value_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each measurement into a level by value."""
    level = bucketize("int_val", LEVELS, otherwise="too_high").alias("level")
    return METRIC_SAMPLES.read(spark, data_dir).select("uuid_val", "int_val", level)


def histogram_positions(
    spark: SparkSession, data_dir: str, width: int = 100
) -> DataFrame:
    """Compute each value's histogram bin, offset in the bin, and min-max scaled position in the expected range."""
    value = col("int_val")
    return METRIC_SAMPLES.read(spark, data_dir).select(
        "uuid_val",
        (floor(value / width) * width).alias("bin_start"),
        (value % width).alias("bin_offset"),
        ((value - 1) / (MAX_METRIC_VALUE - 1)).alias("scale_position"),
    )


def values_in_hundreds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express values in hundreds to one decimal place, in both report rounding modes: half away and half even."""
    hundreds = col("int_val") * Decimal("0.01")
    rounded = (
        round_with_mode(hundreds, 1, mode).cast("double").alias(f"halves_{mode}")
        for mode in ("away", "even")
    )
    return METRIC_SAMPLES.read(spark, data_dir).select("uuid_val", "int_val", *rounded)
