"""Streaming sinks for exactly-once appends, upserts and change logs."""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from sparkmarts.filesystem import Folder
from sparkmarts.operators.aggregates import max_row_per_group
from sparkmarts.operators.merge import replace_by_key
from sparkmarts.session import fallback_settings, is_local, get_shuffle_partitions
from sparkmarts.sources.retention import remove_own_superseded
from sparkmarts.sources.tables import Table, infer_ddl
from sparkmarts.workspace import Intermediates, generate_sortable_id

Trigger = Mapping[str, object]

# Either process all available files and stop, or keep running and start each batch as soon as data arrives.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
IMMEDIATE_TRIGGER: Trigger = {"processingTime": "0 seconds"}

# Use RocksDB: Spark's default store keeps state on the heap, which it would outgrow without a watermark.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

COMPACTION_INTERVAL = 100
# Table property holding the ID of the only stream allowed to append to the table.
_STREAM_PROPERTY = "sparkmarts.stream"
_STAGED_MARKER = "_staged"


def ensure_target_table(table: Table, schema: str, checkpoint: str) -> None:
    """Ensure the target table exists, creating it for a new stream or reattaching its data for a resumed one.

    Table locations are saved in the checkpoint, so a stream can resume even if the catalog entry is lost, as happens
    with Spark's default in-memory catalog when the process exits.
    """
    if table.exists():
        return
    locations = _TableLocationLog(table, checkpoint).latest()
    if not locations and not _has_commits(table.spark, checkpoint):
        table.create_if_absent(schema)
    elif locations and all(
        Folder(table.spark, path).exists()
        for path in (locations["root"], *locations["folders"].values())
    ):
        table.database.create_if_absent()
        table.attach(
            schema,
            locations["root"],
            {int(value): path for value, path in locations["folders"].items()},
        )
        table.set_property(
            _STREAM_PROPERTY, _get_or_create_stream_id(table.spark, checkpoint)
        )
    else:
        raise RuntimeError(
            f"{table} is gone, so the stream cannot resume from {checkpoint}"
        )


class ExactlyOnceAppender:
    """Appends each micro-batch of a stream to a regular table exactly once.

    Each batch is written to a staging directory and marked complete before its files are moved into the table. On a
    retry, only the remaining files are moved. The table therefore needs no file metadata log, and can be appended to,
    overwritten or compacted whenever the stream is not running.
    """

    def __init__(
        self, table: Table, checkpoint: str, files_per_partition: int | None = None
    ) -> None:
        """If set, ``files_per_partition`` limits the number of files each batch writes per table partition."""
        stream_id = _bind_table_to_checkpoint(table, checkpoint)
        _TableLocationLog(table, checkpoint).update()
        self._table = table
        self._columns = table.read_data().columns
        self._files = files_per_partition
        self._staging = f"{table.database.folder()}/{table.name}.staging/{stream_id}"
        self._last_written: Folder | None = None

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self._table.spark
        batch_path = f"{self._staging}/{batch_id}"
        if self._last_written:
            # The previous batch is committed, so its staging directory is no longer needed for recovery.
            self._last_written.remove()
        self._last_written = (
            None if Folder(spark, batch_path).exists() else Folder(spark, batch_path)
        )
        if markers := Folder(spark, batch_path).find(f"*/{_STAGED_MARKER}"):
            staged_path = markers[0].removesuffix(f"/{_STAGED_MARKER}")
            # A stateful query must still consume the retried batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.write_files(
                self._arranged(batch_df),
                staged_path := f"{batch_path}/{generate_sortable_id()}",
            )
            Folder(spark, f"{staged_path}/{_STAGED_MARKER}").create()
        self._table.adopt(staged_path, prefix=f"batch-{batch_id}-")

    def _arranged(self, batch_df: DataFrame) -> DataFrame:
        layout = self._table.layout
        df = batch_df.select(*self._columns)
        if layout.partitioning:
            df = layout.partitioning.add_to(df)
        if self._files:
            df = df.withColumn("_file", spark_partition_id() % self._files)
            df = df.repartition(
                get_shuffle_partitions(df.sparkSession),
                *layout.partition_columns,
                "_file",
            )
        return df.drop("_file")


def append_to_table(
    stream_df: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger,
    files_per_partition: int | None = None,
) -> StreamingQuery:
    """Start appending a stream to an existing table. Other sessions see new batches after ``Table.refresh``."""
    return for_each_batch(
        stream_df,
        ExactlyOnceAppender(table, checkpoint, files_per_partition),
        checkpoint,
        trigger,
    )


class UpsertSink:
    """Upserts each micro-batch into a table with one row per key, rewriting the affected partitions.

    Best for marts that are small or whose changes touch few partitions. Changes carry full values rather than deltas,
    so the merge is idempotent and safe to retry after a failure.
    """

    def __init__(
        self, table: Table, template_df: DataFrame, keys: Sequence[str], checkpoint: str
    ) -> None:
        """Ensure ``table`` exists, using the schema of ``template_df``."""
        ensure_target_table(table, infer_ddl(template_df), checkpoint)
        self._table = table
        self._keys = keys
        self._notes = _TableLocationLog(table, checkpoint)

    def merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert a batch, materializing it first because each re-evaluation would update the state store again."""
        table, start_time = self._table, datetime.now(UTC)
        with Intermediates(table.spark, "changes") as intermediates:
            changes_df = intermediates.materialize(batch_df, reader=table.spark)
            existing_df, partitions = table.touched_by(changes_df)
            merged_df = table.layout.arrange(
                replace_by_key(existing_df, changes_df, self._keys)
            )
            if partitions:
                # Rebalance to avoid writing one file per state partition to every table partition in each batch.
                merged_df = merged_df.hint("rebalance", *table.layout.partition_columns)
            table.swap_in(merged_df, partitions)
        self._notes.update()
        remove_own_superseded(table, start_time)


class ChangeLogSink:
    """Maintains a merge-on-read mart with one row per key, writing only the changed rows of each micro-batch.

    Changes are appended to the ``<mart>_log`` table, and the mart is a view of the row with the highest ``version``
    per key, which makes batch retries idempotent. The log is compacted every ``fold_every`` batches to remove
    outdated rows.
    """

    def __init__(
        self,
        mart: Table,
        template_df: DataFrame,
        keys: Sequence[str],
        checkpoint: str,
        version: Sequence[str] = ("batch_id",),
        keep: str = "true",
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        """Set up the log table and the ``mart`` view using the schema of ``template_df``.

        The view excludes keys whose latest row does not satisfy the SQL predicate ``keep``.
        """
        self.log = mart.database.table(f"{mart.name}_log", mart.layout)
        ensure_target_table(
            self.log, f"{infer_ddl(template_df)}, batch_id bigint", checkpoint
        )
        _bind_table_to_checkpoint(self.log, checkpoint)
        self._notes = _TableLocationLog(self.log, checkpoint)
        self._notes.update()
        self._keys = keys
        self._version = version
        self._keep = keep
        self._fold_every = fold_every
        columns_sql, version_sql, keys_sql = (
            ", ".join(f"`{name}`" for name in names)
            for names in (template_df.columns, version, keys)
        )
        latest_sql = f"SELECT max_by(struct({columns_sql}), struct({version_sql})) AS latest FROM {self.log} GROUP BY {keys_sql}"
        mart.spark.sql(
            f"CREATE OR REPLACE VIEW {mart} AS SELECT * FROM (SELECT latest.* FROM ({latest_sql})) WHERE {keep}"
        )

    def latest(self, log_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``log_df``."""
        return max_row_per_group(log_df, self._keys, self._version)

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        self.log.append(changes_df.withColumn("batch_id", lit(batch_id).cast("bigint")))
        if (batch_id + 1) % self._fold_every == 0:
            start_time = datetime.now(UTC)
            self.log.overwrite(self.latest(self.log.read_data()).filter(self._keep))
            self._notes.update()
            remove_own_superseded(self.log, start_time)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a stream in update mode, calling ``process_batch`` with the new or updated rows of each micro-batch."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _state_store_defaults(stream_df.sparkSession):
        return writer.foreachBatch(process_batch).start()


def upsert_to_table(
    agg_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start upserting a streaming aggregation into ``table`` by ``keys`` using an :class:`UpsertSink`."""
    return for_each_batch(
        agg_df, UpsertSink(table, agg_df, keys, checkpoint).merge, checkpoint, trigger
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _state_store_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default new streams to RocksDB and one state store per core, unless the session overrides this.

    A cluster may still be acquiring executors, so the store count there is at least the shuffle partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local(spark) else max(cores, get_shuffle_partitions(spark))
    )
    return fallback_settings(
        spark, {**STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(num_partitions)}
    )


class _TableLocationLog:
    """Records the target table's root and partition locations in the stream's checkpoint."""

    def __init__(self, table: Table, checkpoint: str) -> None:
        self._table = table
        self._path = f"{checkpoint}/table_folders/{table.name}"
        self._own_note: str | None = None

    def latest(self) -> dict | None:
        log_dir = Folder(self._table.spark, self._path)
        entry_names = [name for name in log_dir.names() if not name.startswith(".")]
        return json.loads(log_dir.read_note(entry_names[-1])) if entry_names else None

    def update(self) -> None:
        table = self._table
        entry_name = generate_sortable_id()
        locations = {"root": table.location(), "folders": table.folders()}
        Folder(table.spark, self._path).write_note(entry_name, json.dumps(locations))
        if self._own_note:
            Folder(table.spark, f"{self._path}/{self._own_note}").remove()
        self._own_note = entry_name


def _bind_table_to_checkpoint(table: Table, checkpoint: str) -> str:
    """Bind a table to a single checkpoint and return the stream ID. A mismatch would duplicate or skip rows."""
    stream_id = _get_or_create_stream_id(table.spark, checkpoint)
    owner_id = table.get_property(_STREAM_PROPERTY)
    if owner_id not in (None, stream_id):
        raise RuntimeError(
            f"{table} was filled from another checkpoint than {checkpoint}"
        )
    if owner_id is None and _has_commits(table.spark, checkpoint):
        raise RuntimeError(
            f"{table} was recreated, so the stream cannot resume from {checkpoint}"
        )
    table.set_property(_STREAM_PROPERTY, stream_id)
    return stream_id


def _get_or_create_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the checkpoint's stream ID, creating it if needed. A checkpoint recreated in place gets a new ID."""
    stream_ids = Folder(spark, f"{checkpoint}/stream_id").names() or [
        generate_sortable_id()
    ]
    Folder(spark, f"{checkpoint}/stream_id/{stream_ids[0]}").create()
    return stream_ids[0]


def _has_commits(spark: SparkSession, checkpoint: str) -> bool:
    return any(
        name[0].isdigit() for name in Folder(spark, f"{checkpoint}/commits").names()
    )
