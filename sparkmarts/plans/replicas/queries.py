"""Consistency checks and table jobs for the replicated contract events in ``contract_copies``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmarts.functions.dates import load_time
from sparkmarts.plans.replicas import comparison, jobs
from sparkmarts.sources.datasets import AS_OF, CONTRACT_COPIES
from sparkmarts.sources.tables import Database, Table, import_dataset


def copy_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows in each host's copy."""
    return comparison.count_rows_per_host(CONTRACT_COPIES.read(spark, data_dir))


def copy_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the replicas into a table, repair them, and return the rows that each was missing."""
    return jobs.repair_replicas(
        import_dataset(spark, data_dir, CONTRACT_COPIES, jobs.REPLICAS_LAYOUT)
    )


def rebuild_contracts(spark: SparkSession, data_dir: str) -> Table:
    """Rebuild the month-partitioned contracts table from the first replica, in a scratch database."""
    table = jobs.get_contracts_table(Database.scratch(spark, "contracts"))
    jobs.load_contracts(
        CONTRACT_COPIES.read(spark, data_dir).filter(col("host") == jobs.HOST_A), table
    )
    return table


def contracts_rebuilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contracts table from the second replica, recreate it from the first, and read it back."""
    table = jobs.get_contracts_table(Database.scratch(spark, "contracts"))
    replicas_df = CONTRACT_COPIES.read(spark, data_dir)
    for host in (jobs.HOST_B, jobs.HOST_A):
        jobs.load_contracts(replicas_df.filter(col("host") == host), table)
    return table.read()


def stamped_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all replica rows with a ``collected_at`` timestamp."""
    return CONTRACT_COPIES.read(spark, data_dir).withColumn(
        "collected_at", load_time(AS_OF, "milliseconds")
    )
