"""Table maintenance operations that rewrite the physical layout without changing the data."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_and, col, count, lit, when

from sparkmarts.operators.ordering import range_partition_and_sort
from sparkmarts.session import build_tuned_session
from sparkmarts.sources.tables import Table, infer_ddl

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Duplicate rows compress to almost nothing, so a byte limit alone would not bound the rows sorted per task.
MAX_FILE_ROWS = 64_000_000

MERGED_SUFFIX = "-merged"

_SMALL_FILES_PER_TABLE = 24
_MAX_SMALL_FILE_ROWS = 100_000


@dataclass(frozen=True)
class PartitionFiles:
    """File statistics and compaction status for one partition. An unpartitioned table is partition 0."""

    partition: int
    files: int
    size: int
    rows: int
    merged: bool

    def files_needed(self, target_bytes: int) -> int:
        return min(
            self.files,
            math.ceil(max(self.size / target_bytes, self.rows / MAX_FILE_ROWS)),
        )


def recluster(source: Table, target: Table) -> None:
    """Recreate ``target`` with the rows of ``source``, using the target's partitioning and sort order."""
    target.recreate_like(source)
    target.append(source.read_data())


def recompress(source: Table, target: Table) -> None:
    """Recreate ``target`` with the rows of ``source``, in the same order but with the target's compression.

    Each task rewrites a single file split, which preserves the order without a shuffle or a sort.
    """
    if (source.layout.sort_by, source.layout.partitioning) != (
        target.layout.sort_by,
        target.layout.partitioning,
    ):
        raise ValueError(
            "Recompressing keeps partitions and sort order; recluster the table to change them"
        )
    target.recreate_like(source)
    # When the file open cost equals the maximum split size, Spark never packs two files into one task.
    one_file_per_task_conf = dict.fromkeys(
        ("spark.sql.files.openCostInBytes", "spark.sql.files.maxPartitionBytes"),
        str(2 * TARGET_FILE_BYTES),
    )
    source_df = build_tuned_session(source.spark, one_file_per_task_conf).table(
        str(source)
    )
    # The writer always sorts by the partition column, so a partitioned table must specify its full sort order again.
    target.swap_in(
        source_df.sortWithinPartitions(*target.layout.order)
        if target.layout.partitioning
        else source_df
    )


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[PartitionFiles]:
    """Compact each partition into sorted files of about ``target_bytes`` and return the pre-compaction file stats.

    Partitions that fit in one file are compacted together in a single job; each larger one gets its own job.
    Previously compacted partitions that do not exceed their target file count are skipped, so rerunning after an
    interruption does only the remaining work.

    Stop any streaming query that writes to the table first. It can resume from its checkpoint afterwards.
    """
    partition_stats = get_partition_file_stats(table)
    target_file_counts = {
        stats.partition: stats.files_needed(target_bytes)
        for stats in partition_stats
        if not stats.merged or stats.files > stats.files_needed(target_bytes)
    }

    table_df = table.read()
    partition_col = _partition_column(table)
    sort_keys = table.layout.order
    if small_partitions := [
        value for value, num_files in target_file_counts.items() if num_files == 1
    ]:
        task_index = (array_position(lit(small_partitions), partition_col) - 1).cast(
            "int"
        )
        small_df = table_df.filter(
            partition_col.isin(small_partitions)
        ).repartitionById(len(small_partitions), task_index)
        table.swap_in(
            small_df.sortWithinPartitions(*sort_keys) if sort_keys else small_df,
            small_partitions,
            MERGED_SUFFIX,
        )
    for value, num_files in target_file_counts.items():
        if num_files > 1:
            df = table_df.filter(partition_col == value)
            repartitioned_df = (
                range_partition_and_sort(df, sort_keys, num_files)
                if sort_keys
                else df.repartition(num_files)
            )
            table.swap_in(repartitioned_df, [value], MERGED_SUFFIX)
    return partition_stats


def get_partition_file_stats(table: Table) -> list[PartitionFiles]:
    """Return the file count, size and row count per partition, ignoring empty files. No data columns are read."""

    def get_metadata_once_per_file(field: str) -> Column:
        return when(col("_metadata.row_index") == 0, col(f"_metadata.{field}"))

    file_size = get_metadata_once_per_file("file_size")
    is_compacted = is_compacted_file(get_metadata_once_per_file("file_path"))
    by_partition = table.read().groupBy(_partition_column(table).alias("partition"))
    stats_df = by_partition.agg(
        count(file_size), F.sum(file_size), count("*"), bool_and(is_compacted)
    )
    return [PartitionFiles(*row) for row in sorted(stats_df.collect())]


def is_compacted_file(path: Column) -> Column:
    """Check whether :func:`compact` wrote a file. Files later streamed into the same folder are named differently."""
    return path.rlike(rf"{MERGED_SUFFIX}/(\w+=[^/]+/)?part-[^/]+$")


def write_uncompacted(df: DataFrame, table: Table) -> None:
    """Recreate a table as small unsorted files, leaving sorting and compaction to :func:`compact`."""
    table.recreate(infer_ddl(df))
    rows_per_file = min(
        math.ceil(df.count() / _SMALL_FILES_PER_TABLE), _MAX_SMALL_FILE_ROWS
    )
    replace(table, layout=table.layout.unmerged(rows_per_file)).overwrite(df)


def _partition_column(table: Table) -> Column:
    return (
        col(table.layout.partitioning.column) if table.layout.partitioning else lit(0)
    )
