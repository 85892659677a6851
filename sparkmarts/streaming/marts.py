"""Marts that are updated after every micro-batch. Each runs the corresponding batch computation on a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sparkmarts.operators.joins import prefilter_by_keys
from sparkmarts.plans.catalog.marts import count_releases
from sparkmarts.plans.catalog.staging import TITLE_CSV, TYPED_COLUMNS, type_titles
from sparkmarts.plans.metrics.summaries import summarize_by_hour
from sparkmarts.plans.prices.analyses import get_peak_volume_and_latest_close
from sparkmarts.plans.prices.staging import DAY_KEY, PRICE_CSV, type_prices
from sparkmarts.plans.querylog.reports import reconcile_starts_and_ends
from sparkmarts.plans.replicas.comparison import compute_daily_lag
from sparkmarts.plans.words.counts import count_words
from sparkmarts.sources.datasets import build_schema_ddl
from sparkmarts.sources.layout import Layout, Partitioning
from sparkmarts.sources.tables import Table
from sparkmarts.streaming.sinks import (
    COMPACTION_INTERVAL,
    IMMEDIATE_TRIGGER,
    ExactlyOnceAppender,
    ChangeLogSink,
    Trigger,
    for_each_batch,
    upsert_to_table,
    ensure_target_table,
)
from sparkmarts.workspace import Intermediates, cached

# Partition the hourly summary by month so that only months with new measurements are rewritten.
HOURLY_LAYOUT = Layout(partitioning=Partitioning.by_month("hour_start"))


def follow_word_counts(
    lines: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Maintain running word counts over a stream of text lines."""
    counts = count_words(lines)
    sink = ChangeLogSink(table, counts, ["word"], checkpoint, fold_every=fold_every)
    return for_each_batch(counts, sink.record, checkpoint, trigger)


def stream_hourly_metrics(
    metrics: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Maintain a summary per hour and class. Late measurements update the hour of their event time."""
    return upsert_to_table(
        summarize_by_hour(metrics),
        table,
        ["hour_start", "str_val"],
        checkpoint,
        trigger,
    )


def follow_open_queries(
    log: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Track query IDs whose start and end event counts differ. An ID is removed once its counts match."""
    event_counts = reconcile_starts_and_ends(log)
    sink = ChangeLogSink(
        table,
        event_counts,
        ["query_id"],
        checkpoint,
        keep="status IS NOT NULL",
        fold_every=fold_every,
    )
    return for_each_batch(event_counts, sink.record, checkpoint, trigger)


def stream_replica_lag(
    replica_a: DataFrame,
    replica_b: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Maintain daily counts of events present in both replicas and in only one of them."""
    return upsert_to_table(
        compute_daily_lag(replica_a, replica_b),
        table,
        ["event_day"],
        checkpoint,
        trigger,
    )


def stream_titles(
    csv_lines: DataFrame,
    typed_table: Table,
    mart: Table,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Append valid titles from a CSV stream to ``typed_table`` and maintain counts by year and type in ``mart``.

    Each micro-batch is parsed once and reused for both outputs.
    """
    titles = type_titles(TITLE_CSV.parse(csv_lines))
    keys = ["release_year", "type"]
    ensure_target_table(typed_table, build_schema_ddl(TYPED_COLUMNS), checkpoint)
    append_titles = ExactlyOnceAppender(typed_table, checkpoint)
    counts_sink = ChangeLogSink(mart, count_releases(titles), keys, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_titles(batch_df, batch_id)
            current_counts = counts_sink.latest(
                counts_sink.log.read()
            ).withColumnRenamed("titles_cnt", "so_far")
            # On a retry, skip counts that this batch already wrote to avoid double counting.
            updates = (
                count_releases(batch_df)
                .join(current_counts, keys, "left")
                .filter(~col("batch_id").eqNullSafe(batch_id))
            )
            counts_sink.record(
                updates.selectExpr(
                    *keys, "titles_cnt + coalesce(so_far, 0) AS titles_cnt"
                ),
                batch_id,
            )

    return for_each_batch(titles, process_batch, checkpoint, trigger)


def follow_price_peaks(
    numbered_lines: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
    fold_every: int = COMPACTION_INTERVAL,
    buckets: int = 16,
) -> StreamingQuery:
    """Maintain each company's peak-volume day and latest close as prices and corrections arrive.

    A correction can lower a previous peak, so a running maximum is not enough. Price history is stored in
    ``<table>_days``, hash-partitioned by company into ``buckets`` partitions. Each batch recomputes the affected
    companies, reading only their partitions. The streaming query itself is stateless.
    """
    version_columns = ("file_id", "line_no")
    prices = type_prices(PRICE_CSV.parse(numbered_lines)).select(
        *DAY_KEY, "close", "volume", *version_columns
    )
    daily_table = table.database.table(
        f"{table.name}_days", Layout(("name",), Partitioning.by_hash("name", buckets))
    )
    daily_sink = ChangeLogSink(
        daily_table,
        prices,
        DAY_KEY,
        checkpoint,
        version=version_columns,
        fold_every=fold_every,
    )
    peaks_sink = ChangeLogSink(
        table,
        get_peak_volume_and_latest_close(prices),
        ["name"],
        checkpoint,
        fold_every=fold_every,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Intermediates(table.spark, "prices") as intermediates:
            new_prices = intermediates.materialize(batch_df, reader=table.spark)
            daily_sink.record(new_prices, batch_id)
            history = prefilter_by_keys(
                daily_sink.log.touched_by(new_prices)[0], new_prices, ["name"]
            )
            peaks_sink.record(
                get_peak_volume_and_latest_close(daily_sink.latest(history)), batch_id
            )

    return for_each_batch(prices, process_batch, checkpoint, trigger)
