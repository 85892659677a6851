"""Jobs that load the contracts table and reconcile its replicas."""

from datetime import datetime

from pyspark.sql import DataFrame

from sparkmarts.functions.dates import load_time
from sparkmarts.operators.reshape import repeat_rows
from sparkmarts.plans.replicas.comparison import EVENT_KEY, replicas_match, shortfalls
from sparkmarts.sources.layout import Layout, Partitioning
from sparkmarts.sources.tables import Database, Table
from sparkmarts.workspace import materialize

# The two replica hosts. HOST_A is the reference when a single replica is needed.
HOST_A, HOST_B = "replica-a", "replica-b"

CONTRACTS_SCHEMA = "ts timestamp_ntz, contractid bigint, userid bigint"
CONTRACTS_LAYOUT = Layout(
    sort_by=("contractid", "date(ts)", "userid"),
    partitioning=Partitioning.by_month("ts"),
)

# One partition per replica. The partition key is a hash because host names may not be path-safe.
REPLICAS_LAYOUT = Layout(partitioning=Partitioning("copy_key", "hash(host)"))


def get_contracts_table(database: Database) -> Table:
    return database.table("contracts", CONTRACTS_LAYOUT)


def load_contracts(events_df: DataFrame, table: Table) -> None:
    """Drop, recreate and load the table. The sort key is not a unique constraint, so duplicates are preserved."""
    table.recreate(CONTRACTS_SCHEMA)
    table.append(events_df.select(*EVENT_KEY))


def record_event(
    table: Table, contractid: int, userid: int, as_of: datetime | None = None
) -> None:
    """Append one event with timestamp ``as_of``, which defaults to the current time."""
    table.append_row(ts=load_time(as_of), contractid=contractid, userid=userid)


def repair_replicas(table: Table) -> DataFrame:
    """Backfill each replica's missing rows, verify that the replicas match, and return the missing row counts.

    The repair is append-only and idempotent. Missing rows are recomputed from the table on every run, so rerunning
    it, even after an interruption, never appends a row twice.
    """
    missing_df = materialize(shortfalls(table.read()), "shortfalls")
    if not missing_df.isEmpty():
        table.append(
            repeat_rows(missing_df, "missing_cnt", "copy_no").select("host", *EVENT_KEY)
        )
    if not replicas_match(table.read()):
        raise RuntimeError(
            f"The copies in {table} still differ; was the table written to during the repair?"
        )
    return missing_df
