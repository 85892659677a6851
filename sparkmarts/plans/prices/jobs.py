"""Jobs that load prices, publish marts and upsert corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sparkmarts.operators.merge import upsert
from sparkmarts.plans.prices.marts import PUBLISHED_MARTS
from sparkmarts.plans.prices.staging import (
    DAY_KEY,
    PRICE_CSV,
    get_latest_daily_prices,
    type_prices,
)
from sparkmarts.plans.publishing import publish_marts, list_published_tables
from sparkmarts.sources.datasets import STOCK_PRICES
from sparkmarts.sources.layout import Layout, Partitioning
from sparkmarts.sources.tables import Database, Table
from sparkmarts.workspace import Intermediates

TYPED_TABLE = "prices_typed"

# Corrections affect recent dates, so partitioning by year keeps rewrites small.
HISTORY_LAYOUT = Layout(partitioning=Partitioning("trade_year", "year(date)"))


def load_prices(csv_path: str, database: Database) -> Table:
    """Overwrite the typed table with rows from the CSV files. Fails before writing if the input is missing."""
    prices = type_prices(PRICE_CSV.read(database.spark, csv_path))
    table = database.table(TYPED_TABLE)
    table.create_if_absent(STOCK_PRICES.schema)
    table.overwrite(prices)
    return table


def publish_prices(csv_path: str, database: Database) -> DataFrame:
    """Load the CSV files into the typed table, publish any missing marts and return the table listing."""
    publish_marts(load_prices(csv_path, database), PUBLISHED_MARTS)
    return list_published_tables(database)


def get_history_table(database: Database) -> Table:
    """Return the price history table that corrections are upserted into."""
    return database.table("price_history", HISTORY_LAYOUT)


def initialize_history(prices: DataFrame, table: Table) -> None:
    """Overwrite the history table with ``prices``, setting ``origin`` to 'kept'."""
    table.overwrite(prices.withColumn("origin", lit("kept")))


def upsert_corrections(lines: DataFrame, table: Table) -> None:
    """Upsert numbered CSV lines into the history table by company and date, keeping the last line per key.

    Creates the table if it does not exist and rewrites only the affected year partitions. The upsert is
    idempotent with respect to prices, so an interrupted run is safe to retry.
    """
    table.create_if_absent(f"{STOCK_PRICES.schema}, origin string")
    with Intermediates(table.spark, "price_changes") as intermediates:
        changes = intermediates.materialize(get_latest_daily_prices(lines))
        existing_prices, affected_years = table.touched_by(changes)
        table.overwrite(upsert(existing_prices, changes, DAY_KEY), affected_years)
