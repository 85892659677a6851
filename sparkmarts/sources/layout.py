"""Physical layout of Parquet tables: partitioning, sort order and compression."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sparkmarts.operators.ordering import (
    MAX_TASK_ROWS,
    range_partition_and_sort,
    task_count,
)

MONTH_KEY = "month_key"

_ROW_GROUP_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Partitioning:
    """An integer partition ``column`` and the SQL ``expression`` that derives it. Nulls map to partition 0."""

    column: str
    expression: str

    @classmethod
    def by_month(cls, time_column: str) -> "Partitioning":
        return cls(MONTH_KEY, f"year({time_column}) * 100 + month({time_column})")

    @classmethod
    def by_hash(cls, key: str, num_buckets: int) -> "Partitioning":
        return cls("bucket", f"pmod(hash({key}), {num_buckets})")

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, expr(f"coalesce({self.expression}, 0)"))


@dataclass(frozen=True)
class Compression:
    """A file-level compression codec and the columns to delta-encode."""

    codec: str
    level: int | None = None
    delta_columns: tuple[str, ...] = ()

    def __str__(self) -> str:
        level = "" if self.level is None else f"({self.level})"
        return (
            self.codec
            + level
            + "".join(f" + delta({column})" for column in self.delta_columns)
        )

    def writer_options(self) -> dict[str, str]:
        options = {"compression": self.codec}
        if self.level is not None:
            options[f"parquet.compression.codec.{self.codec}.level"] = str(self.level)
        if self.delta_columns:
            # The v2 writer delta-encodes exactly those columns that have dictionary encoding disabled.
            options["parquet.writer.version"] = "v2"
            options |= {
                f"parquet.enable.dictionary#{column}": "false"
                for column in self.delta_columns
            }
            # Spark cannot skip part of a v2 page of wide decimals. With a large page size, only the row count sets
            # page boundaries, so pages align across columns and filters skip only whole pages.
            options["parquet.page.size"] = str(_ROW_GROUP_BYTES)
        return options


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    Attributes:
        sort_by: SQL expressions that order the rows within and across the files of one write.
        partitioning: the table's partitioning scheme, if any.
        compression: compression settings, or None for the session default.
        block_rows: maximum rows per Parquet row group, the unit of data skipping.
        task_rows: maximum rows to sort per task. Aim for roughly the row count of a 128 MiB file.
        file_rows: maximum rows per output file.
    """

    sort_by: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    compression: Compression | None = None
    block_rows: int | None = None
    task_rows: int = MAX_TASK_ROWS
    file_rows: int | None = None

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        fields = json.loads(text, object_hook=_lists_to_tuples)
        nested_types = {"partitioning": Partitioning, "compression": Compression}
        return cls(
            **fields
            | {
                name: field_type(**fields[name])
                for name, field_type in nested_types.items()
                if fields[name]
            }
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def partition_columns(self) -> list[str]:
        return [self.partitioning.column] if self.partitioning else []

    @property
    def order(self) -> list[Column]:
        """Sort keys, partition column first; otherwise Spark's writer would re-sort and lose the order."""
        return [expr(key) for key in (*self.partition_columns, *self.sort_by)]

    def unmerged(self, file_rows: int) -> "Layout":
        """Return a layout that simulates frequent small appends: unsorted files of at most ``file_rows`` rows."""
        return replace(self, sort_by=(), file_rows=file_rows)

    def writer_options(self) -> dict[str, str]:
        options = self.compression.writer_options() if self.compression else {}
        if self.block_rows:
            options["parquet.block.row.count.limit"] = str(self.block_rows)
        if self.file_rows:
            options["maxRecordsPerFile"] = str(self.file_rows)
        return options

    def arrange(self, df: DataFrame, rows: int | None = None) -> DataFrame:
        """Add the partition column and, for a sorted layout, range-partition and sort ``df`` into balanced write tasks.

        Large table partitions are split across tasks, and small ones share a task. ``df`` is counted to choose the
        number of tasks; pass an estimate as ``rows`` if counting is expensive. Unsorted layouts skip the shuffle:
        each task writes one file per partition, which is suitable for a small number of partitions.
        """
        keyed_df = self.partitioning.add_to(df) if self.partitioning else df
        if not self.sort_by:
            return keyed_df
        num_tasks = task_count(
            df.sparkSession, df.count() if rows is None else rows, self.task_rows
        )
        return range_partition_and_sort(keyed_df, self.order, num_tasks)


def _lists_to_tuples(fields: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }


DEFAULT_LAYOUT = Layout()
