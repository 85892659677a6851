"""DuckDB reference SQL defining the expected results of the query log reports and extracts."""

from sparkmarts.functions.duckdb_sql import (
    round_half_even,
    month_key,
    readable_quantity,
    readable_size,
)

_FINISHED = "(SELECT * FROM query_log WHERE type = 'QueryFinish')"

_LAYOUT_BENCHMARK_RUNS = f"""
SELECT *, parts[2] AS layout, parts[3] || '_' || parts[4] AS stamp, parts[5] AS q
FROM (SELECT *, string_split(query_id, '_') AS parts FROM {_FINISHED})
WHERE regexp_full_match(query_id, 'bench_(base|opt|codec)_[0-9]{{8}}_[0-9]{{6}}_(q1|q2)_[0-9]+')
"""

_NEWEST_FIFTY = "ORDER BY event_time DESC, query_id, type, query LIMIT 50"

LOG_LATEST_ENTRIES = (
    f"SELECT event_time, query_id, type, query FROM query_log {_NEWEST_FIFTY}"
)

LATEST_FAILURES = f"""
SELECT event_time, query_id, type, query FROM query_log WHERE type = 'ExceptionWhileProcessing' {_NEWEST_FIFTY}
"""

RECENTLY_FINISHED = f"""
SELECT event_time, query_duration_ms, {readable_size("recent.memory_usage")} AS mem,
       {readable_quantity("recent.read_rows")} AS read_rows, {readable_size("recent.read_bytes")} AS read_bytes, query
FROM (
    FROM {_FINISHED}
    ORDER BY event_time DESC, query_id, query, query_duration_ms, memory_usage, read_rows, read_bytes LIMIT 20
) AS recent
"""

BENCHMARK_AVERAGES = f"""
SELECT q, avg_ms, {readable_size("mean_memory")} AS avg_mem, {readable_quantity("mean_rows")} AS avg_read_rows,
       {readable_size("mean_bytes")} AS avg_read_bytes
FROM (
    SELECT q, {round_half_even("100 * sum(query_duration_ms)", "count(type)")} / 100 AS avg_ms,
           {round_half_even("sum(memory_usage)", "count(type)")} AS mean_memory,
           {round_half_even("sum(read_rows)", "count(type)")} AS mean_rows,
           {round_half_even("sum(read_bytes)", "count(type)")} AS mean_bytes
    FROM (VALUES ('q1'), ('q2')) AS labels(q) LEFT JOIN {_FINISHED} ON query_id LIKE 'bench_' || q || '_%'
    GROUP BY q
)
"""

LAYOUT_COMPARISON = f"""
WITH means AS (
    SELECT stamp, q, layout, count(*) AS runs_cnt, avg(query_duration_ms) AS avg_ms, avg(read_rows) AS avg_read_rows
    FROM ({_LAYOUT_BENCHMARK_RUNS}) GROUP BY ALL
)
SELECT means.*, means.avg_read_rows / nullif(base.avg_read_rows, 0) AS rows_vs_base
FROM means LEFT JOIN (FROM means WHERE layout = 'base') AS base USING (stamp, q)
"""

RECLUSTERING_READ_SAVING = f"""
SELECT earlier::DECIMAL(30, 0) AS before_total, later::DECIMAL(30, 0) AS after_total,
       {round_half_even("10000 * (earlier - later)", "earlier")} / 100 AS saved_pct
FROM (
    SELECT coalesce(sum(read_bytes) FILTER (layout = 'base'), 0) AS earlier,
           coalesce(sum(read_bytes) FILTER (layout = 'opt'), 0) AS later
    FROM ({_LAYOUT_BENCHMARK_RUNS})
)
"""

FINGERPRINT_COSTS = rf"""
SELECT shape, count(*) AS runs_cnt, sum(query_duration_ms)::BIGINT AS total_ms,
       sum(read_bytes)::BIGINT AS total_read_bytes, max(memory_usage) AS max_memory,
       100 * sum(query_duration_ms) / nullif(sum(sum(query_duration_ms)) OVER (), 0) AS time_share_pct
FROM (
    SELECT *, regexp_replace(query, '''[^'']*''', '?', 'g') AS without_strings,
           regexp_replace(without_strings, '\b[0-9]+\b', '?', 'g') AS without_numbers,
           trim(regexp_replace(without_numbers, '[ \t\n\r]+', ' ', 'g'), ' ') AS on_one_line,
           regexp_replace(on_one_line, '\?(, \?)+', '?', 'g') AS shape
    FROM {_FINISHED}
)
GROUP BY shape
"""

LOG_BY_MONTH = f"SELECT *, {month_key('event_time')} AS month_key FROM query_log"

BENCHMARK_ENTRIES = """
SELECT query_id, event_time, type, query_duration_ms FROM query_log WHERE regexp_matches(query_id, '(?s)^bench.q[12].')
"""

SLOWEST_PER_DAY = f"""
SELECT event_time::DATE AS event_day, query_id, query_duration_ms,
       (row_number() OVER (PARTITION BY event_day ORDER BY query_duration_ms DESC, query_id))::INTEGER AS place
FROM {_FINISHED} QUALIFY place <= 3
"""

TIME_BUCKETS = """
SELECT query_id, event_time::DATE AS event_day, date_trunc('day', event_time)::TIMESTAMP AS day_start,
       date_trunc('hour', event_time) AS hour_start, date_trunc('minute', event_time) AS minute_start
FROM query_log
"""

READ_EFFICIENCY = """
SELECT query_id, read_bytes / nullif(read_rows, 0) AS bytes_per_row,
       read_rows / nullif(query_duration_ms, 0) AS rows_per_ms
FROM query_log
"""

READABLE_MEMORY = f"SELECT query_id, memory_usage, {readable_size('memory_usage')} AS mem FROM query_log"

READABLE_ROW_COUNTS = f"SELECT query_id, read_rows, {readable_quantity('read_rows')} AS quantity FROM query_log"
