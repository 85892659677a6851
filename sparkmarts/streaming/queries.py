"""Queries that replay the datasets through the streaming jobs and return the resulting tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmarts.plans.catalog.jobs import TYPED_TABLE
from sparkmarts.plans.replicas.jobs import HOST_A, HOST_B
from sparkmarts.sources import datasets
from sparkmarts.sources.datasets import AS_OF, INGEST_ROWS, Dataset
from sparkmarts.sources.maintenance import compact, is_compacted_file, write_uncompacted
from sparkmarts.sources.synthetic import PAYLOAD_KINDS, generate_random_rows
from sparkmarts.sources.tables import Database, Table
from sparkmarts.streaming import ingest, marts
from sparkmarts.streaming.sinks import AVAILABLE_NOW_TRIGGER, await_all
from sparkmarts.streaming.sources import ReplayConfig, replay_dataset, replay_lines
from sparkmarts.workspace import new_scratch_path


def stream_ingest_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ingest rows to a month-partitioned table, one micro-batch at a time."""
    return _run_ingest(data_dir, _new_ingest_table(spark), "direct")


def stream_ingest_buffered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ingest rows in large buffered batches to a table with the same definition as the direct one."""
    direct_table = _new_ingest_table(spark)
    direct_table.create_if_absent(ingest.ingest_schema())
    buffered_table = ingest.ingest_table(direct_table.database, "buffered")
    buffered_table.recreate_like(direct_table)
    return _run_ingest(data_dir, buffered_table, "buffered")


def stream_ingest_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rows with deduplication so that redelivered batches are stored only once."""
    return _run_ingest(data_dir, _new_ingest_table(spark), "distinct")


def ingest_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run direct and buffered ingestion concurrently and report row and file counts per table."""
    inbox = replay_dataset(spark, data_dir, INGEST_ROWS)
    return ingest.ingest_concurrently(
        inbox, Database.scratch(spark, "ingest"), _new_checkpoint_path(spark)
    )


def ingest_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an ingest table with many small files and report control totals and file counts per month."""
    table = _new_ingest_table(spark)
    write_uncompacted(
        INGEST_ROWS.read(spark, data_dir).select(*ingest.DATA_COLUMNS), table
    )
    return ingest.compact_monthly_partitions(table)


def ingest_compact_resume(
    spark: SparkSession,
    data_dir: str,
    merge_day: date = date(2025, 11, 20),
    buffer: ingest.Buffer = ingest.Buffer(),
) -> DataFrame:
    """Ingest rows created before ``merge_day``, compact the table, then resume the stream with the remaining rows."""
    table = _new_ingest_table(spark)
    inbox_path = new_scratch_path(spark, "inbox")
    checkpoint = _new_checkpoint_path(spark)
    source_df = INGEST_ROWS.read(spark, data_dir)
    is_before_cutoff = (col("dt_create").cast("date") < merge_day).eqNullSafe(True)

    def replay_and_ingest(df: DataFrame) -> None:
        inbox = ReplayConfig().send(df, inbox_path)
        await_all(
            ingest.ingest_inbox(
                inbox, table, checkpoint, "buffered", drain=True, buffer=buffer
            )
        )

    replay_and_ingest(source_df.filter(is_before_cutoff))
    compact(table)
    replay_and_ingest(source_df.filter(~is_before_cutoff))
    return table.read().withColumn(
        "merged", is_compacted_file(col("_metadata.file_path"))
    )


def ingest_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the feed payloads in a single insert, with ``dt_create`` defaulting to the load time."""
    table = _new_ingest_table(spark)
    table.recreate(ingest.ingest_schema(AS_OF))
    table.append(INGEST_ROWS.read(spark, data_dir).select(*datasets.PAYLOAD_COLUMNS))
    return table.read()


def synthetic_ingest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random rows with the same schema and row count as the feeds."""
    return generate_random_rows(
        spark, PAYLOAD_KINDS, INGEST_ROWS.read(spark, data_dir).count(), as_of=AS_OF
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corpus as text files and return the final word counts."""
    table = Database.scratch(spark, "words").table("word_counts")
    lines = replay_lines(datasets.CORPUS_LINES.read(spark, data_dir)).lines()
    await_all(
        marts.follow_word_counts(
            lines, table, _new_checkpoint_path(spark), AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read()


def stream_titles_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog's CSV files and return title counts by release year and type."""
    database = Database.scratch(spark, "catalog")
    mart = database.table("titles_by_type_and_release_year")
    lines = replay_lines(datasets.TITLE_CSV_LINES.read(spark, data_dir)).lines()
    await_all(
        marts.stream_titles(
            lines,
            database.table(TYPED_TABLE),
            mart,
            _new_checkpoint_path(spark),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return mart.read()


def stream_metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric samples and return the hourly summary per class."""
    table = Database.scratch(spark, "metrics").table(
        "metrics_hourly", marts.HOURLY_LAYOUT
    )
    metrics = _read_stream(spark, data_dir, datasets.METRIC_SAMPLES)
    await_all(
        marts.stream_hourly_metrics(
            metrics, table, _new_checkpoint_path(spark), AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read_data()


def stream_open_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the query log and return the queries with unmatched start or end events."""
    table = Database.scratch(spark, "querylog").table("open_queries")
    log = _read_stream(spark, data_dir, datasets.QUERY_LOG)
    await_all(
        marts.follow_open_queries(
            log, table, _new_checkpoint_path(spark), AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read()


def stream_max_volume_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream prices and corrections and return each company's peak-volume day and latest close."""
    table = Database.scratch(spark, "prices").table("price_peaks")
    lines = _read_stream(spark, data_dir, datasets.PRICE_CSV_LINES)
    await_all(
        marts.follow_price_peaks(
            lines, table, _new_checkpoint_path(spark), AVAILABLE_NOW_TRIGGER
        )
    )
    return table.read()


def stream_copy_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events from both replicas and return daily counts of matched and unmatched events."""
    table = Database.scratch(spark, "contracts").table("copy_lag")
    inbox = replay_dataset(spark, data_dir, datasets.CONTRACT_COPIES)
    schema = datasets.CONTRACT_COPIES.schema
    replica_a, replica_b = (
        inbox.rows(schema).filter(col("host") == host) for host in (HOST_A, HOST_B)
    )
    await_all(
        marts.stream_replica_lag(
            replica_a,
            replica_b,
            table,
            _new_checkpoint_path(spark),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return table.read()


def _read_stream(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return replay_dataset(spark, data_dir, dataset).rows(dataset.schema)


def _new_checkpoint_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "checkpoint")


def _new_ingest_table(spark: SparkSession) -> Table:
    return ingest.ingest_table(Database.scratch(spark, "ingest"), "ingested")


def _run_ingest(data_dir: str, table: Table, mode: str) -> DataFrame:
    inbox = replay_dataset(table.spark, data_dir, INGEST_ROWS)
    await_all(
        ingest.ingest_inbox(
            inbox, table, _new_checkpoint_path(table.spark), mode, drain=True
        )
    )
    return table.read()
