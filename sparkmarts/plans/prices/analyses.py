"""Time series analyses and data quality checks for stock prices.

Window functions run on data aggregated to one row per company and day. This bounds each window partition by the
number of calendar days, even when the data is heavily skewed toward one company.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    trunc,
    unix_date,
    when,
)

from sparkmarts.functions.numbers import growth_percent, percent
from sparkmarts.operators.filters import any_of, keep_not_null
from sparkmarts.plans.prices.marts import TICKS_PER_UNIT, close_ticks
from sparkmarts.plans.prices.staging import DAY_KEY, PRICE_COLUMNS


def compute_daily_returns(prices: DataFrame, window_days: int = 20) -> DataFrame:
    """Compute daily returns, with the moving average close and rolling volatility over ``window_days`` trading days.

    The daily close is the day's maximum positive close, and volatility is the population standard deviation of
    returns. Rolling metrics are null until the window is full.
    """
    daily_groups = (
        keep_not_null(prices, *DAY_KEY).filter(col("close") > 0).groupBy(*DAY_KEY)
    )
    company_window = Window.partitionBy("name").orderBy("date")
    rolling_window = company_window.rowsBetween(1 - window_days, Window.currentRow)
    daily_returns = (
        daily_groups.agg(F.max("close").alias("close"))
        .withColumn("ticks", close_ticks())
        .withColumn("day_no", row_number().over(company_window))
        .withColumn("previous_ticks", lag("ticks").over(company_window))
        .withColumn("return_pct", growth_percent("ticks", "previous_ticks"))
    )
    day_no = col("day_no")
    return daily_returns.select(
        *DAY_KEY,
        "close",
        "return_pct",
        when(
            day_no >= window_days,
            F.sum("ticks").over(rolling_window) / (window_days * TICKS_PER_UNIT),
        ).alias(f"avg_close_{window_days}"),
        when(day_no > window_days, stddev_pop("return_pct").over(rolling_window)).alias(
            f"volatility_{window_days}"
        ),
    )


def compute_monthly_bars(prices: DataFrame) -> DataFrame:
    """Compute monthly OHLCV bars per company, with each company's share of the month's total volume.

    Duplicates and rows with nulls are dropped. If a day has multiple opens or closes, the highest is used.
    """
    valid_prices = (
        keep_not_null(prices, *prices.columns)
        .distinct()
        .withColumn("month_start", trunc("date", "month"))
    )
    bars = valid_prices.groupBy("name", "month_start").agg(
        F.max(struct(-unix_date("date"), "open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(struct("date", "close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
    )
    # Safe to broadcast at any table size: one row per month is at most 120,000 rows for four-digit years.
    market_totals = valid_prices.groupBy("month_start").agg(
        F.sum(col("volume").cast("double")).alias("market_volume")
    )
    bars_with_totals = bars.join(broadcast(market_totals), "month_start")
    return bars_with_totals.select(
        *bars.columns, percent("volume", "market_volume").alias("volume_share_pct")
    )


def build_quality_report(prices: DataFrame) -> DataFrame:
    """Report each company's total, incomplete, invalid and duplicate-date row counts and its longest gap in days.

    Rows with a null name are grouped under the empty string.
    """
    is_incomplete = any_of(
        isnull(column) for column in ("date", *PRICE_COLUMNS, "volume")
    )
    has_invalid_price = (least(*PRICE_COLUMNS) <= 0) | (col("high") < col("low"))
    daily_counts = prices.groupBy(coalesce("name", lit("")).alias("name"), "date").agg(
        count("*").alias("rows_cnt"),
        count_if(is_incomplete).alias("incomplete_cnt"),
        count_if(has_invalid_price).alias("impossible_cnt"),
    )
    gap_days = date_diff(
        "date", lag("date").over(Window.partitionBy("name").orderBy("date"))
    )
    return (
        daily_counts.withColumn("gap", gap_days)
        .groupBy("name")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("rows_cnt", "incomplete_cnt", "impossible_cnt")
            ),
            F.sum(when(isnotnull("date"), col("rows_cnt") - 1).otherwise(0)).alias(
                "repeated_cnt"
            ),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def get_peak_volume_and_latest_close(daily_prices: DataFrame) -> DataFrame:
    """Return each company's day count, earliest peak-volume day and latest close, given one row per company and day."""
    peak = F.max(
        when(isnotnull("volume"), struct("volume", -unix_date("date"), "date"))
    )
    latest = F.max(when(isnotnull("close"), struct("date", "close")))
    return daily_prices.groupBy("name").agg(
        count("*").alias("days_cnt"),
        peak["date"].alias("peak_date"),
        peak["volume"].alias("peak_volume"),
        latest["date"].alias("last_date"),
        latest["close"].alias("last_close"),
    )
