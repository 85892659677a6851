"""Publish, refresh and inspect marts stored as snapshot tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from sparkmarts.operators.aggregates import row_counts, union_with_labels
from sparkmarts.operators.merge import count_changes
from sparkmarts.sources.tables import Database, Table

Mart = Callable[[DataFrame], DataFrame]

PREVIEW_ROWS = 10


def publish_marts(source: Table, marts: Iterable[Mart]) -> list[str]:
    """Write each mart of ``source`` to a table of that name in the same database. Return the new tables' names.

    Marts are snapshots, so existing tables are skipped. The first failure aborts the run. Each mart is created
    atomically, so a retry builds only the missing ones.
    """
    source_df = source.read()
    return [
        mart.__name__
        for mart in marts
        if source.database.table(mart.__name__).create_once(mart(source_df))
    ]


def refresh_marts(source: Table, marts: Mapping[Mart, Sequence[str]]) -> DataFrame:
    """Rebuild each mart from ``source`` and return its change counts, matching rows on the mart's key columns.

    A mart that does not exist yet is treated as empty.
    """
    change_counts = {}
    for mart, keys in marts.items():
        table = source.database.table(mart.__name__)
        refreshed_df = mart(source.read())
        previous_df = table.read() if table.exists() else refreshed_df.limit(0)
        table.overwrite(refreshed_df)
        change_counts[table.name] = count_changes(previous_df, table.read(), keys)
    return union_with_labels(change_counts, "table_name")


def list_published_tables(database: Database) -> DataFrame:
    """Return ``table_name`` and ``rows_cnt`` for every table in the database."""
    return row_counts({table.name: table.read() for table in database.tables()})


def preview_tables(
    database: Database, num_rows: int = PREVIEW_ROWS
) -> dict[str, list[Row]]:
    """Return up to ``num_rows`` arbitrary rows from each table, scanning only as many files as needed."""
    return {table.name: table.read().take(num_rows) for table in database.tables()}
