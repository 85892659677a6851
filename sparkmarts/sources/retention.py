"""List, report on and delete files superseded by overwrites and compaction.

Only folder paths are loaded into Python, one per partition and version. Spark lists and counts the files in them.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sparkmarts.filesystem import Folder
from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.sources.tables import PROCESS_OWNED_FOLDERS, SUPERSEDED_MARKER, Table
from sparkmarts.workspace import materialize

_EPOCH = datetime.fromtimestamp(0, UTC)
_DATA_FILE_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
_MEASURES = ("files", "rows", "bytes")


def list_superseded_folders(table: Table, cutoff: datetime | None = None) -> list[str]:
    """List the table's superseded folders, optionally only those superseded before ``cutoff``.

    Folders from in-progress or failed writes were never part of the table and are excluded.
    """
    superseded_at = {}
    database_folder = Folder(table.spark, table.database.folder())
    for version_glob in (f"{table.name}-*", f"{table.name}-*/*=*"):
        for marker in database_folder.find(f"{version_glob}/{SUPERSEDED_MARKER}*"):
            folder, _, epoch_micros = marker.rpartition(f"/{SUPERSEDED_MARKER}")
            superseded_at[folder] = _EPOCH + timedelta(microseconds=int(epoch_micros))
    active = (
        {_parse_version_and_partition(folder) for folder in table.folders().values()}
        if table.exists()
        else set()
    )
    candidates = (
        folder
        for folder, timestamp in superseded_at.items()
        if cutoff is None or timestamp < cutoff.astimezone(UTC)
    )
    return [
        folder
        for folder in candidates
        if _parse_version_and_partition(folder) not in active
    ]


def list_superseded_files(table: Table, cutoff: datetime | None = None) -> DataFrame:
    """Return the ``path`` and ``length`` of each data file in the folders from :func:`list_superseded_folders`."""
    return _list_data_files(table.spark, list_superseded_folders(table, cutoff))


def summarize_file_states(tables: Sequence[Table]) -> DataFrame:
    """Return file, row and byte counts per table for active (``active_*``) and superseded (``inactive_*``) files."""
    folders_by_table = {
        table.name: {
            "active": table.folders().values(),
            "inactive": list_superseded_folders(table),
        }
        for table in tables
    }
    return _aggregate_file_stats(tables[0].spark, folders_by_table)


def delete_superseded(tables: Sequence[Table], cutoff: datetime) -> DataFrame:
    """Run :func:`remove_own_superseded` on each table and report its row count and deleted and retained files.

    Active files are never modified, so the tables stay readable. Rerunning completes an interrupted cleanup.
    """
    spark = tables[0].spark
    folders_to_delete = {
        table.name: {"deleted": _list_removable_folders(table, cutoff)}
        for table in tables
    }
    deleted_stats_df = materialize(
        _aggregate_file_stats(spark, folders_to_delete), "deleted_files"
    )
    for table in tables:
        remove_own_superseded(table, cutoff)
    return deleted_stats_df.join(summarize_file_states(tables), "table_name").select(
        "table_name",
        col("active_rows").alias("rows_cnt"),
        *deleted_stats_df.columns[1:],
        col("inactive_files").alias("retained_files"),
        col("inactive_rows").alias("retained_rows"),
    )


def remove_own_superseded(table: Table, cutoff: datetime) -> None:
    """Delete the table's folders that were created by this process and superseded before ``cutoff``.

    Files from earlier processes are never deleted. Use :func:`list_superseded_files` to list them for cleanup with
    the storage system's own tools.
    """
    root = table.location() if table.exists() else ""
    for folder in _list_removable_folders(table, cutoff):
        version, partition = _parse_version_and_partition(folder)
        Folder(table.spark, f"{PROCESS_OWNED_FOLDERS[version]}/{partition}").remove()
        version_folder = Folder(table.spark, PROCESS_OWNED_FOLDERS[version])
        if not root.endswith(version) and not any(
            "=" in name for name in version_folder.names()
        ):
            version_folder.remove()
            del PROCESS_OWNED_FOLDERS[version]


def _list_removable_folders(table: Table, cutoff: datetime) -> list[str]:
    return [
        folder
        for folder in list_superseded_folders(table, cutoff)
        if _parse_version_and_partition(folder)[0] in PROCESS_OWNED_FOLDERS
    ]


def _parse_version_and_partition(folder: str) -> tuple[str, str]:
    parent, name = folder.split("/")[-2:]
    return (parent, name) if "=" in name else (name, "")


def _list_data_files(spark: SparkSession, folders: Collection[str]) -> DataFrame:
    """List data file paths and sizes. The ``binaryFile`` source opens no files unless ``content`` is selected."""
    return (
        spark.read.format("binaryFile")
        .options(**_DATA_FILE_READ_OPTIONS)
        .load(list(folders))
        .select("path", "length")
    )


def _aggregate_file_stats(
    spark: SparkSession, folders_by_table: Mapping[str, Mapping[str, Collection[str]]]
) -> DataFrame:
    """Aggregate folders keyed by table and state into per-table ``<state>_files``, ``_rows`` and ``_bytes`` totals."""

    def compute_stats(paths: Collection[str]) -> DataFrame:
        files_df = _list_data_files(spark, paths).selectExpr(
            "1L AS files", "0L AS rows", "length AS bytes"
        )
        rows_df = (
            spark.read.schema("_unread int")
            .options(**_DATA_FILE_READ_OPTIONS)
            .parquet(*paths)
        )
        return files_df.union(rows_df.selectExpr("0L", "count(*)", "0L"))

    stats_by_table = {
        name: union_with_labels(
            {state: compute_stats(paths) for state, paths in folders_by_state.items()},
            "state",
        )
        for name, folders_by_state in folders_by_table.items()
    }
    agg_exprs = (
        F.sum(when(col("state") == state, col(measure))).alias(f"{state}_{measure}")
        for state in next(iter(folders_by_table.values()))
        for measure in _MEASURES
    )
    return (
        union_with_labels(stats_by_table, "table_name")
        .groupBy("table_name")
        .agg(*agg_exprs)
    )
