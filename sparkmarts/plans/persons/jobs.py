"""Jobs that load, recluster and recompress the persons table and build derived tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from sparkmarts.functions.dates import load_time_sql
from sparkmarts.operators.sampling import file_row_key, stratified_sample
from sparkmarts.plans.storage.reports import (
    column_codecs,
    compare_table_sizes,
    get_table_sizes,
)
from sparkmarts.sources.datasets import PERSONS, UINT64
from sparkmarts.sources.layout import Compression, Layout
from sparkmarts.sources.maintenance import recluster, recompress
from sparkmarts.sources.tables import Database, Table, build_ddl_with_defaults

log = logging.getLogger(__name__)

BIRTH_DATE_LAYOUT = Layout(sort_by=("date_birth",))
REGION_LAYOUT = Layout(sort_by=("region", "is_marital", "date_birth"))
# IDs are nearly unique, so dictionary encoding is disabled for them as well.
TUNED_REGION_LAYOUT = Layout(
    REGION_LAYOUT.sort_by,
    compression=Compression("zstd", 3, ("id", "date_birth", "dt_create")),
)


def get_persons_tables(database: Database) -> dict[str, Table]:
    """Return the persons tables by layout: 'base' (by birth date), 'opt' (by region), 'codec' (tuned compression)."""
    return {
        "base": database.table("persons", BIRTH_DATE_LAYOUT),
        "opt": database.table("persons_opt", REGION_LAYOUT),
        "codec": database.table("persons_opt_codec", TUNED_REGION_LAYOUT),
    }


def load_persons(
    persons: DataFrame, table: Table, as_of: datetime | None = None
) -> None:
    """Recreate the persons table and insert all rows, letting ``dt_create`` default to the load time."""
    table.recreate(
        build_ddl_with_defaults(PERSONS.columns, dt_create=load_time_sql(as_of))
    )
    table.append(persons.select("id", "region", "date_birth", "gender", "is_marital"))


def load_persons_and_report_size(
    persons: DataFrame, table: Table, as_of: datetime | None = None
) -> Row:
    """Run :func:`load_persons`, then log and return the table size."""
    load_persons(persons, table, as_of)
    return _collect_and_log_report(table, get_table_sizes({table.name: table.read()}))[
        0
    ]


def recluster_persons(source: Table, target: Table) -> Row:
    """Recreate ``target`` from ``source`` using the target's sort key, then log and return its size."""
    recluster(source, target)
    return _collect_and_log_report(
        target, get_table_sizes({target.name: target.read()})
    )[0]


def recompress_persons(source: Table, target: Table) -> tuple[Row, list[Row]]:
    """Recreate ``target`` from ``source`` using the target's compression. Log and return size savings and codecs."""
    recompress(source, target)
    size_savings = _collect_and_log_report(
        target, compare_table_sizes(source.read(), target.read())
    )[0]
    return size_savings, _collect_and_log_report(target, column_codecs(target.read()))


def get_latest_records(persons: DataFrame) -> DataFrame:
    """Return the latest record for each person, with the number of distinct versions in ``versions_cnt``.

    Ties on load time are broken by region, birth date, gender and marital status, all descending.
    """
    version = struct("dt_create", "region", "date_birth", "gender", "is_marital")
    # Spark allocates objects to hash or compare decimals with precision above 18; strings stay in binary format.
    versions = persons.withColumn("id", col("id").cast("string")).distinct()
    latest = versions.groupBy("id").agg(
        F.max(version).alias("latest"), count("*").alias("versions_cnt")
    )
    return latest.select(col("id").cast(UINT64), "latest.*", "versions_cnt").select(
        *PERSONS.columns, "versions_cnt"
    )


def write_stratified_sample(
    persons: DataFrame, table: Table, one_in: int = 10, seed: int = 42
) -> None:
    """Overwrite ``table`` with a reproducible sample of ``1 / one_in`` of each region's rows, rounded up.

    ``persons`` must be read from Parquet files: sampling is keyed on file position to avoid shuffling the table.
    """
    table.overwrite(
        stratified_sample(persons, ["region"], one_in, seed, row_key=file_row_key())
    )


def _collect_and_log_report(table: Table, report: DataFrame) -> list[Row]:
    """Collect, log and return a small report (one row per table or column)."""
    rows = report.collect()
    for row in rows:
        log.info("%s: %s", table, row.asDict())
    return rows
