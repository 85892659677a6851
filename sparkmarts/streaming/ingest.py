"""Direct and buffered ingestion of wide-row feeds into tables partitioned by month."""

import math
from dataclasses import dataclass, replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from sparkmarts.filesystem import Folder
from sparkmarts.functions.dates import load_time_sql
from sparkmarts.operators.repeats import distinct_by_digest
from sparkmarts.sources.datasets import INGEST_ROWS, PAYLOAD_COLUMNS, build_schema_ddl
from sparkmarts.sources.layout import MONTH_KEY, Layout, Partitioning
from sparkmarts.sources.maintenance import TARGET_FILE_BYTES, compact
from sparkmarts.sources.retention import summarize_file_states
from sparkmarts.sources.tables import Database, Table, build_ddl_with_defaults
from sparkmarts.streaming.sinks import (
    IMMEDIATE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    append_to_table,
    await_all,
    ensure_target_table,
)
from sparkmarts.streaming.sources import Inbox

DATA_COLUMNS = {"dt_create": "timestamp_ntz", **PAYLOAD_COLUMNS}

# Streaming writes are unsorted, so the sort order is applied during compaction.
INGEST_LAYOUT = Layout(
    ("dt_create", "int_1"), Partitioning.by_month("dt_create"), task_rows=400_000
)

MODES = ("direct", "buffered", "distinct")
SMALL_FEED = "small"
BUFFER_BYTES = 10 * 1024 * 1024


@dataclass(frozen=True)
class Buffer:
    """Buffered ingest settings: pending files are flushed every ``seconds`` in batches of about ``size`` bytes."""

    seconds: int = 3
    size: int = BUFFER_BYTES

    @property
    def trigger(self) -> Trigger:
        return {"processingTime": f"{self.seconds} seconds"}

    def over(self, inbox: Inbox) -> Inbox:
        """Return a copy of ``inbox`` that limits each micro-batch to the buffer size."""
        return replace(inbox, files_per_batch=None, bytes_per_batch=self.size)

    def writers(self, cores: int) -> int:
        """Return the writer task count per month and flush: one by default, scaling with buffer size and ``cores``."""
        return max(
            math.ceil(self.size / TARGET_FILE_BYTES),
            min(cores, self.size // BUFFER_BYTES),
        )


def ingest_schema(as_of: datetime | None = None) -> str:
    """Return the ingest table DDL, where ``dt_create`` defaults to the load time at millisecond precision."""
    return build_ddl_with_defaults(
        DATA_COLUMNS, dt_create=load_time_sql(as_of, "milliseconds")
    )


def ingest_table(database: Database, name: str) -> Table:
    return database.table(name, INGEST_LAYOUT)


def ingest_direct(
    feed: DataFrame, table: Table, checkpoint: str, trigger: Trigger = IMMEDIATE_TRIGGER
) -> StreamingQuery:
    """Append each micro-batch as it arrives. This avoids a shuffle but produces many small files."""
    return append_to_table(feed, table, checkpoint, trigger)


def ingest_buffered(
    feed: DataFrame, table: Table, checkpoint: str, buffer: Buffer, trigger: Trigger
) -> StreamingQuery:
    """Append a feed read through ``buffer.over``, limiting the files written per monthly partition in each flush."""
    num_files = buffer.writers(table.spark.sparkContext.defaultParallelism)
    return append_to_table(
        feed, table, checkpoint, trigger, files_per_partition=num_files
    )


def ingest_distinct(
    feed: DataFrame, table: Table, checkpoint: str, trigger: Trigger = IMMEDIATE_TRIGGER
) -> StreamingQuery:
    """Deduplicate and append a feed, dropping duplicates no matter how late they arrive."""
    return append_to_table(
        distinct_by_digest(feed.select(*DATA_COLUMNS)), table, checkpoint, trigger
    )


def ingest_inbox(
    inbox: Inbox,
    table: Table,
    checkpoint: str,
    mode: str,
    drain: bool = False,
    buffer: Buffer = Buffer(),
) -> StreamingQuery:
    """Start ingesting an inbox in one of the ``MODES``, creating the table if it does not exist.

    With ``drain``, the stream processes all available files and stops. Buffered mode applies the ``buffer`` size limit
    regardless of how much data is pending, so use a larger buffer for a large backlog.
    """
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {MODES}, not {mode!r}")
    ensure_target_table(table, ingest_schema(), checkpoint)
    schema = build_schema_ddl(DATA_COLUMNS)
    if mode == "buffered":
        feed = buffer.over(inbox).rows(schema)
        return ingest_buffered(
            feed,
            table,
            checkpoint,
            buffer,
            AVAILABLE_NOW_TRIGGER if drain else buffer.trigger,
        )
    ingest_fn = ingest_distinct if mode == "distinct" else ingest_direct
    return ingest_fn(
        inbox.rows(schema),
        table,
        checkpoint,
        AVAILABLE_NOW_TRIGGER if drain else IMMEDIATE_TRIGGER,
    )


def get_concurrent_targets(database: Database) -> tuple[Table, Table]:
    """Return the target tables for the direct and buffered feeds."""
    return ingest_table(database, "small_target"), ingest_table(database, "big_target")


def ingest_concurrently(
    inbox: Inbox, database: Database, checkpoint: str, buffer: Buffer = Buffer()
) -> DataFrame:
    """Concurrently ingest the small feed directly and all other feeds through a buffer, then compact both tables.

    Returns each table's row count and its active and superseded file counts. A new ``checkpoint`` recreates the
    tables; an existing one resumes the interrupted run.
    """
    direct_table, buffered_table = targets = get_concurrent_targets(database)
    if Folder(inbox.spark, checkpoint).names():
        for table in targets:
            ensure_target_table(table, ingest_schema(), f"{checkpoint}/{table.name}")
    else:
        direct_table.recreate(ingest_schema())
        buffered_table.recreate_like(direct_table)

    _drain_concurrently(inbox, direct_table, buffered_table, checkpoint, buffer)
    for table in targets:
        compact(table)
    return summarize_file_states(targets).selectExpr(
        "table_name", "active_rows AS rows_cnt", "active_files", "inactive_files"
    )


def compact_monthly_partitions(table: Table) -> DataFrame:
    """Compact an ingest table and return control totals and file counts for each monthly partition."""
    partition_stats = compact(table)
    counts_before = {
        MONTH_KEY: pa.array([stats.partition for stats in partition_stats], pa.int32()),
        "files_before": pa.array(
            [stats.files for stats in partition_stats], pa.int64()
        ),
    }
    monthly_totals = (
        table.read()
        .groupBy(MONTH_KEY)
        .agg(
            count("*").alias("rows_cnt"),
            F.sum(col("int_1").cast("decimal(38,0)")).alias("int_1_sum"),
            F.min("dt_create").alias("first_create"),
            F.max("dt_create").alias("last_create"),
            count_if(col("_metadata.row_index") == 0).alias("files_after"),
        )
    )
    report = monthly_totals.join(
        table.spark.createDataFrame(pa.table(counts_before)), MONTH_KEY
    )
    return report.select(*monthly_totals.columns[:-1], "files_before", "files_after")


def _drain_concurrently(
    inbox: Inbox,
    direct_table: Table,
    buffered_table: Table,
    checkpoint: str,
    buffer: Buffer,
) -> None:
    """Ingest all available files, then verify the row count, since an interrupted stream looks like a completed one."""
    source_count = (
        inbox.spark.read.schema(INGEST_ROWS.schema).parquet(inbox.path).count()
    )
    is_small_feed = col("feed").eqNullSafe(SMALL_FEED)
    small_feed = inbox.rows(INGEST_ROWS.schema).filter(is_small_feed)
    other_feeds = buffer.over(inbox).rows(INGEST_ROWS.schema).filter(~is_small_feed)
    await_all(
        ingest_direct(
            small_feed,
            direct_table,
            f"{checkpoint}/{direct_table.name}",
            AVAILABLE_NOW_TRIGGER,
        ),
        ingest_buffered(
            other_feeds,
            buffered_table,
            f"{checkpoint}/{buffered_table.name}",
            buffer,
            AVAILABLE_NOW_TRIGGER,
        ),
    )
    if (
        target_count := direct_table.read().count() + buffered_table.read().count()
    ) < source_count:
        raise RuntimeError(
            f"The streams stopped after {target_count} of {source_count} rows; run again from {checkpoint}"
        )
