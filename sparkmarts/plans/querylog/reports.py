"""Reports over a query log. Duplicate rows are not removed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
)

from sparkmarts.functions.columns import ColumnOrName
from sparkmarts.functions.numbers import percent, rounded_ratio, safe_ratio
from sparkmarts.functions.readable import readable_quantity, readable_size
from sparkmarts.operators.filters import keep_like
from sparkmarts.operators.ordering import top_k_rows

# Log entry types that mark the start and end of a query run.
STARTED = "QueryStart"
FINISHED = "QueryFinish"
FAILED = "ExceptionWhileProcessing"

MEASURES = ("query_duration_ms", "memory_usage", "read_rows", "read_bytes")

# Query ID patterns for benchmark runs. BENCHMARK_PATTERNS uses SQL LIKE syntax, where '_' matches any character.
BENCHMARK_PATTERNS = {"q1": "bench_q1_%", "q2": "bench_q2_%"}
LAYOUT_BENCHMARK_ID_PATTERN = (
    r"\Abench_(base|opt|codec)_([0-9]{8}_[0-9]{6})_(q[12])_[0-9]+\z"
)
BASE_LAYOUT = "base"

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def finished(log_df: DataFrame) -> DataFrame:
    """Filter the log to queries that finished successfully."""
    return log_df.filter(col("type") == FINISHED)


def event_day() -> Column:
    return col("event_time").cast("date").alias("event_day")


def get_latest_entries(log_df: DataFrame, k: int = 50) -> DataFrame:
    """Return the latest ``k`` log entries of any type."""
    detail_cols = ["query_id", "type", "query"]
    return top_k_rows(
        log_df.select("event_time", *detail_cols), [desc("event_time"), *detail_cols], k
    )


def get_recently_finished(log_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the latest ``k`` finished queries. Sizes are formatted only after the limit is applied."""
    return top_k_rows(
        finished(log_df), [desc("event_time"), "query_id", "query", *MEASURES], k
    ).select(
        "event_time",
        "query_duration_ms",
        readable_size("memory_usage").alias("mem"),
        readable_quantity("read_rows").alias("read_rows"),
        readable_size("read_bytes").alias("read_bytes"),
        "query",
    )


def compute_averages_by_pattern(
    log_df: DataFrame, patterns: Mapping[str, str] = BENCHMARK_PATTERNS
) -> DataFrame:
    """Average the duration, memory and reads of finished queries per ID pattern. Unmatched patterns yield nulls."""
    pattern_aggs = []
    for label, pattern in patterns.items():
        is_match = col("query_id").like(pattern)
        sums = (
            F.sum(when(is_match, col(name).cast("decimal(19,0)"))).alias(name)
            for name in MEASURES
        )
        pattern_aggs.append(
            struct(lit(label).alias("q"), count_if(is_match).alias("runs"), *sums)
        )
    totals_df = keep_like(finished(log_df), "query_id", patterns.values()).select(
        inline(array(*pattern_aggs))
    )
    averages_df = totals_df.select(
        "q",
        rounded_ratio("query_duration_ms", "runs", 2, "even")
        .cast("double")
        .alias("avg_ms"),
        *(
            rounded_ratio(name, "runs", 0, "even").cast("long").alias(name)
            for name in MEASURES[1:]
        ),
    )
    return averages_df.select(
        "q",
        "avg_ms",
        readable_size("memory_usage").alias("avg_mem"),
        readable_quantity("read_rows").alias("avg_read_rows"),
        readable_size("read_bytes").alias("avg_read_bytes"),
    )


def get_layout_benchmark_runs(log_df: DataFrame) -> DataFrame:
    """Return finished layout benchmark runs, with ``layout``, ``stamp`` and ``q`` parsed from the query ID."""
    query_id = col("query_id")
    runs_df = finished(log_df).filter(
        query_id.startswith("bench_") & query_id.rlike(LAYOUT_BENCHMARK_ID_PATTERN)
    )
    groups = enumerate(("layout", "stamp", "q"), start=1)
    return runs_df.withColumns(
        {
            name: regexp_extract(query_id, LAYOUT_BENCHMARK_ID_PATTERN, group)
            for group, name in groups
        }
    )


def compare_layouts(log_df: DataFrame) -> DataFrame:
    """Average duration and rows read per benchmark, query and layout, with rows read relative to the base layout."""
    grouped_runs = get_layout_benchmark_runs(log_df).groupBy("stamp", "q", "layout")
    averages_df = grouped_runs.agg(
        count("*").alias("runs_cnt"),
        avg("query_duration_ms").alias("avg_ms"),
        avg("read_rows").alias("avg_read_rows"),
    )
    query_window = Window.partitionBy("stamp", "q")
    base_rows = F.max(when(col("layout") == BASE_LAYOUT, col("avg_read_rows"))).over(
        query_window
    )
    return averages_df.withColumn(
        "rows_vs_base", safe_ratio("avg_read_rows", base_rows)
    )


def fingerprint_statement(statement: ColumnOrName) -> Column:
    """Normalize a statement: collapse whitespace and replace string and integer literals, or lists of them, by '?'."""
    normalized = regexp_replace(statement, r"'[^']*+'|(?<!\w)[0-9]++(?!\w)", "?")
    normalized = trim(regexp_replace(normalized, r"[ \t\n\r]{2,}+|[\t\n\r]", " "))
    return regexp_replace(normalized, r"\?(?:, \?)++", "?")


def summarize_costs_by_fingerprint(log_df: DataFrame) -> DataFrame:
    """Aggregate run count, duration, bytes read, peak memory and share of total duration per query fingerprint."""
    runs_df = finished(log_df)
    costs_df = runs_df.groupBy(fingerprint_statement("query").alias("shape")).agg(
        count("*").alias("runs_cnt"),
        F.sum("query_duration_ms").alias("total_ms"),
        F.sum("read_bytes").alias("total_read_bytes"),
        F.max("memory_usage").alias("max_memory"),
    )
    grand_total_ms = runs_df.agg(
        F.sum(col("query_duration_ms").cast("double"))
    ).scalar()
    return costs_df.withColumn("time_share_pct", percent("total_ms", grand_total_ms))


def estimate_daily_latency_quantiles(
    log_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return each day's finished run count and approximate p50, p95 and p99 latency, within ``rank_error``."""
    estimates = percentile_approx(
        "query_duration_ms", list(LATENCY_QUANTILES.values()), round(1 / rank_error)
    )
    quantiles = (
        estimates[index].alias(name) for index, name in enumerate(LATENCY_QUANTILES)
    )
    return (
        finished(log_df)
        .groupBy(event_day())
        .agg(count("*").alias("runs_cnt"), *quantiles)
    )


def reconcile_starts_and_ends(log_df: DataFrame) -> DataFrame:
    """Count start and end events per query ID in a batch or streaming DataFrame.

    ``status`` is 'open' if there are more starts, 'orphan' if there are more ends, and null if the counts match.
    """
    is_start = col("type") == STARTED
    start_count = count_if(is_start)
    end_count = count_if(~is_start)
    grouped_events = log_df.filter(col("type").isin(STARTED, FINISHED, FAILED)).groupBy(
        "query_id"
    )
    return grouped_events.agg(
        start_count.alias("starts_cnt"),
        end_count.alias("ends_cnt"),
        when(start_count > end_count, "open")
        .when(start_count < end_count, "orphan")
        .alias("status"),
        F.max("event_time").alias("last_event_time"),
    )
