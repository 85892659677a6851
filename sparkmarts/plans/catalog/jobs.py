"""Jobs that load, publish and update the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sparkmarts.operators.aggregates import max_row_per_group
from sparkmarts.operators.merge import upsert
from sparkmarts.plans.catalog.analyses import mart_drift
from sparkmarts.plans.catalog.marts import PUBLISHED_MARTS, top_countries_by_titles
from sparkmarts.plans.catalog.staging import (
    TITLE_CSV,
    TYPED_COLUMNS,
    type_titles,
    filter_valid_titles,
)
from sparkmarts.plans.publishing import (
    publish_marts,
    list_published_tables,
    refresh_marts,
)
from sparkmarts.sources.datasets import TITLE_FIELDS, TITLES_STAGING, build_schema_ddl
from sparkmarts.sources.tables import Database, Table
from sparkmarts.workspace import Intermediates

MASTER_TABLE = "titles"
TYPED_TABLE = "titles_typed"


def load_titles(staging: DataFrame, database: Database) -> Table:
    """Overwrite the typed table with the valid staged rows, creating it if it does not exist."""
    table = database.table(TYPED_TABLE)
    table.create_if_absent(build_schema_ddl(TYPED_COLUMNS))
    table.overwrite(type_titles(staging))
    return table


def publish_catalog(csv_path: str, database: Database) -> DataFrame:
    """Load CSV files into the typed table, publish any missing marts and return a listing of the published tables.

    If the input is missing, the job fails before creating anything.
    """
    staging = TITLE_CSV.read(database.spark, csv_path)
    publish_marts(load_titles(staging, database), PUBLISHED_MARTS)
    return list_published_tables(database)


def audit_country_mart(database: Database) -> DataFrame:
    """Compare the published country mart with one recomputed from the current typed table."""
    recomputed = top_countries_by_titles(database.table(TYPED_TABLE).read())
    return mart_drift(
        database.table(top_countries_by_titles.__name__).read(),
        recomputed,
        "country",
        "titles_cnt",
    )


def initialize_master_table(staging: DataFrame, table: Table) -> None:
    """Initialize the master table (the upsert target) from the valid staged rows, with ``origin`` set to 'kept'."""
    table.overwrite(filter_valid_titles(staging).withColumn("origin", lit("kept")))


def upsert_titles(lines: DataFrame, table: Table) -> None:
    """Upsert numbered CSV lines into the master table by ``show_id``, keeping the latest valid line for each id.

    The table is created if it does not exist. The merge is atomic for readers.
    """
    table.create_if_absent(f"{TITLES_STAGING.schema}, origin string")
    latest = max_row_per_group(
        filter_valid_titles(TITLE_CSV.parse(lines)), ["show_id"], ["file_id", "line_no"]
    )
    with Intermediates(table.spark, "title_changes") as intermediates:
        table.overwrite(
            upsert(
                table.read(),
                intermediates.materialize(latest.select(*TITLE_FIELDS)),
                ["show_id"],
            )
        )


def refresh_catalog(lines: DataFrame, database: Database) -> DataFrame:
    """Upsert numbered CSV lines into a database's master table, then refresh its typed table and marts.

    Returns a change summary per mart. Each step replaces one table atomically, so rerunning an interrupted job
    completes the refresh.
    """
    master = Table.existing(database.spark, f"{database.name}.{MASTER_TABLE}")
    upsert_titles(lines, master)
    return refresh_marts(load_titles(master.read(), database), PUBLISHED_MARTS)
