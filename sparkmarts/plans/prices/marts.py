"""The six published price marts. Company names are matched exactly; rows and dates are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    month,
    quarter,
    stddev_pop,
    unix_date,
    when,
    year,
)

from sparkmarts.functions.numbers import decimal_mean
from sparkmarts.operators.aggregates import max_row_per_group
from sparkmarts.operators.filters import keep_not_null
from sparkmarts.operators.ordering import top_k_rows
from sparkmarts.operators.windows import with_growth
from sparkmarts.plans.prices.staging import PRICE_SCALE

TICKS_PER_UNIT = 10**PRICE_SCALE


def close_ticks() -> Column:
    """Convert the close to whole ticks (the smallest price increment), which a double represents exactly."""
    return (col("close") * TICKS_PER_UNIT).cast("long").cast("double")


def avg_close_per_company(prices: DataFrame) -> DataFrame:
    """Return the average close per company, highest first."""
    return (
        _mean_close(prices)
        .select("name", "avg_close", "days_cnt")
        .orderBy(desc("avg_close"), "name")
    )


def max_volume_day(prices: DataFrame) -> DataFrame:
    """Return the highest-volume row per company, breaking ties by earliest date."""
    volumes = keep_not_null(
        prices.select("name", "date", "volume"), "name", "date", "volume"
    )
    return max_row_per_group(volumes, ["name"], ["volume", -unix_date("date")])


def quarterly_growth(prices: DataFrame) -> DataFrame:
    """Compute growth in average close from each company's previous available quarter, if that average is positive."""
    quarterly_stats = _mean_close(
        keep_not_null(prices, "date"), year=year("date"), quarter=quarter("date")
    )
    growth = with_growth(
        quarterly_stats,
        ["name"],
        ["year", "quarter"],
        "avg_close",
        previous="prev_avg_close",
    )
    return growth.filter(col("prev_avg_close") > 0).drop("close_sum", "days_cnt")


def top_five_by_volume(prices: DataFrame, min_days: int = 20, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies by average volume, among those with at least ``min_days`` non-null volumes."""
    company_groups = keep_not_null(prices, "name", "volume").groupBy("name")
    avg_volumes = company_groups.agg(
        avg("volume").alias("avg_volume"), count("*").alias("days_cnt")
    )
    return top_k_rows(
        avg_volumes.filter(col("days_cnt") >= min_days), [desc("avg_volume"), "name"], k
    )


def volatility_comparison(prices: DataFrame, threshold: float = 10) -> DataFrame:
    """Segment companies by population standard deviation of close: HIGH if at least ``threshold``, otherwise LOW."""
    volatility = (stddev_pop(close_ticks()) / TICKS_PER_UNIT).alias("volatility")
    company_volatility = (
        keep_not_null(prices, "name", "close").groupBy("name").agg(volatility)
    )
    # Round so that floating-point error from summation order cannot flip a company exactly at the threshold.
    segment = when(F.round("volatility", 10) >= threshold, "HIGH").otherwise("LOW")
    return company_volatility.select(segment.alias("segment"), "name", "volatility")


def monthly_summary_with_avg(prices: DataFrame) -> DataFrame:
    """Compute each company's monthly and overall average close in a single scan of ``prices``."""
    monthly_stats = _mean_close(
        keep_not_null(prices, "date"), year=year("date"), month=month("date")
    )
    company_window = Window.partitionBy("name")
    overall_avg = decimal_mean(
        F.sum("close_sum").over(company_window),
        F.sum("days_cnt").over(company_window),
        PRICE_SCALE,
    )
    return monthly_stats.select(
        "name",
        "year",
        "month",
        "days_cnt",
        "avg_close",
        overall_avg.alias("overall_avg_close"),
    )


def _mean_close(prices: DataFrame, **period_columns: Column) -> DataFrame:
    groups = (
        keep_not_null(prices, "name", "close")
        .withColumns(period_columns)
        .groupBy("name", *period_columns)
    )
    totals = groups.agg(F.sum("close").alias("close_sum"), count("*").alias("days_cnt"))
    return totals.withColumn(
        "avg_close", decimal_mean("close_sum", "days_cnt", PRICE_SCALE)
    )


PUBLISHED_MARTS = (
    avg_close_per_company,
    max_volume_day,
    quarterly_growth,
    top_five_by_volume,
    volatility_comparison,
    monthly_summary_with_avg,
)
