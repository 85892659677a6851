"""Price jobs, marts and analyses on ``stock_prices`` and the raw CSV data in ``price_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from sparkmarts.plans.prices import analyses, clusters, jobs, marts
from sparkmarts.plans.prices.staging import PRICE_CSV
from sparkmarts.plans.publishing import preview_tables
from sparkmarts.sources.datasets import PRICE_CSV_LINES, STOCK_PRICES
from sparkmarts.sources.tables import Database
from sparkmarts.sources.text import unpack_lines


def avg_close_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's average closing price."""
    return marts.avg_close_per_company(STOCK_PRICES.read(spark, data_dir))


def max_volume_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's highest-volume day."""
    return marts.max_volume_day(STOCK_PRICES.read(spark, data_dir))


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter growth in each company's average close."""
    return marts.quarterly_growth(STOCK_PRICES.read(spark, data_dir))


def top_five_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by average volume."""
    return marts.top_five_by_volume(STOCK_PRICES.read(spark, data_dir))


def volatility_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment companies into high and low volatility."""
    return marts.volatility_comparison(STOCK_PRICES.read(spark, data_dir))


def monthly_summary_with_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's monthly and overall average close."""
    return marts.monthly_summary_with_avg(STOCK_PRICES.read(spark, data_dir))


def daily_returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns with the 20-day moving average close and rolling volatility."""
    return analyses.compute_daily_returns(STOCK_PRICES.read(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly OHLCV bars with each company's share of total volume."""
    return analyses.compute_monthly_bars(STOCK_PRICES.read(spark, data_dir))


def prices_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, invalid prices, duplicate dates and gaps in each company's history."""
    return analyses.build_quality_report(STOCK_PRICES.read(spark, data_dir))


def company_volatility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign companies to four clusters by daily price range and volume."""
    return clusters.cluster_companies(STOCK_PRICES.read(spark, data_dir))


def prices_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV lines with exactly seven fields as raw string columns, including header rows."""
    return PRICE_CSV.read(spark, _unpack_price_csvs(spark, data_dir))


def prices_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the typed table and read it back."""
    return jobs.load_prices(
        _unpack_price_csvs(spark, data_dir), Database.scratch(spark, "prices")
    ).read()


def prices_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the typed table, overwrite it with the full price history and read it back."""
    table = jobs.load_prices(
        _unpack_price_csvs(spark, data_dir), Database.scratch(spark, "prices")
    )
    table.overwrite(STOCK_PRICES.read(spark, data_dir))
    return table.read()


def stock_marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full price pipeline in a new database and list its tables with their preview row counts."""
    database = Database.scratch(spark, "prices")
    listing = jobs.publish_prices(_unpack_price_csvs(spark, data_dir), database)
    previews = preview_tables(database)
    preview_counts = map_from_arrays(
        lit(list(previews)), lit([len(rows) for rows in previews.values()])
    )
    return listing.withColumn(
        "preview_cnt", preview_counts[col("table_name")].cast("long")
    )


def prices_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV corrections into the history table and read it back, including each row's ``origin``."""
    history_table = jobs.get_history_table(Database.scratch(spark, "prices"))
    jobs.initialize_history(STOCK_PRICES.read(spark, data_dir), history_table)
    jobs.upsert_corrections(PRICE_CSV_LINES.read(spark, data_dir), history_table)
    return history_table.read_data()


def _unpack_price_csvs(spark: SparkSession, data_dir: str) -> str:
    return unpack_lines(PRICE_CSV_LINES.read(spark, data_dir))
