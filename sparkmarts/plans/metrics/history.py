"""Roll up expired months of raw measurements into a daily history per class.

Distinct values are stored as bitmaps, so if late-arriving rows recreate an expired partition and it expires again,
the two summaries still merge into exact results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    regexp_extract,
)

from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.sources.layout import MONTH_KEY, Layout, Partitioning
from sparkmarts.sources.tables import Database, Table, infer_ddl

HISTORY_LAYOUT = Layout(partitioning=Partitioning.by_month("sample_day"))


def get_history_table(database: Database) -> Table:
    return database.table("metrics_history", HISTORY_LAYOUT)


def expire_months(raw: Table, history: Table, first_kept_month: int) -> list[int]:
    """Roll up months before ``first_kept_month`` (e.g. 202512) into ``history`` and drop them from ``raw``.

    Other partitions are neither read nor written. Each summary records its source directory, so a retry replaces
    the output of an interrupted run instead of duplicating it. Return the expired month keys.
    """
    history.create_if_absent(infer_ddl(_build_daily_summaries(raw.read())))
    if expired_months := sorted(
        month for month in raw.partitions() if month < first_kept_month
    ):
        is_expired = col(MONTH_KEY).isin(expired_months)
        committed = (
            _read_committed_history(raw, history).filter(is_expired).drop(MONTH_KEY)
        )
        history.overwrite(
            committed.unionByName(
                _build_daily_summaries(raw.read().filter(is_expired))
            ),
            expired_months,
        )
        raw.drop_partitions(expired_months)
    return expired_months


def build_daily_report(raw: Table, history: Table) -> DataFrame:
    """Compute the row count, sum and exact distinct count per day, class and storage ``tier``."""
    tiers = {
        "history": _read_committed_history(raw, history).drop(MONTH_KEY),
        "raw": _build_daily_summaries(raw.read()),
    }
    group_keys = ["sample_day", "str_val", "tier"]
    buckets = (
        union_with_labels(tiers, "tier")
        .groupBy(*group_keys, "value_range")
        .agg(
            F.sum("rows_cnt").alias("rows_cnt"),
            F.sum("sum_int_val").alias("sum_int_val"),
            bitmap_count(bitmap_or_agg("value_bits")).alias("uniq_int_val"),
        )
    )
    return buckets.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("rows_cnt", "sum_int_val", "uniq_int_val")
        )
    )


def _build_daily_summaries(measurements: DataFrame) -> DataFrame:
    """Aggregate measurements by day, class, ``source`` directory and bitmap bucket."""
    source = regexp_extract("file_path", r"([^/]+/[^/]+)/[^/]+$", 1).alias("source")
    day = col("dt_val").cast("date").alias("sample_day")
    bitmap_bucket = bitmap_bucket_number("int_val")
    value_counts = measurements.groupBy(
        day, "str_val", "_metadata.file_path", "int_val"
    ).count()
    return value_counts.groupBy(
        "sample_day", "str_val", source, bitmap_bucket.alias("value_range")
    ).agg(
        F.sum("count").alias("rows_cnt"),
        F.sum(col("count") * col("int_val")).alias("sum_int_val"),
        bitmap_construct_agg(bitmap_bit_position("int_val")).alias("value_bits"),
    )


def _read_committed_history(raw: Table, history: Table) -> DataFrame:
    """Read the history, excluding summaries whose source rows remain in ``raw`` after an interrupted run."""
    active_dirs = ["/".join(path.split("/")[-2:]) for path in raw.folders().values()]
    return history.read().filter(~col("source").isin(active_dirs))
