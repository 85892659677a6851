"""DuckDB reference SQL for the expected results of the ingest and streaming queries."""

from sparkmarts.functions.duckdb_sql import month_key
from sparkmarts.plans.catalog.duckdb_sql import TYPED_CSV_TITLES
from sparkmarts.plans.prices.duckdb_sql import LATEST_DAILY_PRICES
from sparkmarts.plans.words.duckdb_sql import WORD_COUNT

INGESTED_ROWS = f"SELECT * EXCLUDE (batch_id, feed), {month_key('dt_create')} AS month_key FROM ingest_rows"

DISTINCT_INGESTED_ROWS = f"SELECT DISTINCT * FROM ({INGESTED_ROWS})"

ROWS_WITH_COMPACTION_FLAG = (
    f"SELECT *, dt_create < TIMESTAMP '2025-11-20' AS merged FROM ({INGESTED_ROWS})"
)

BULK_LOADED_ROWS = f"SELECT * REPLACE (TIMESTAMP '2025-12-14' AS dt_create, 202512 AS month_key) FROM ({INGESTED_ROWS})"

MONTHLY_CONTROL_TOTALS = f"""
SELECT month_key, count(*) AS rows_cnt, sum(int_1) AS int_1_sum, min(dt_create) AS first_create,
       max(dt_create) AS last_create
FROM ({INGESTED_ROWS}) GROUP BY ALL
"""

ROWS_PER_TARGET = """
SELECT 'small_target' AS table_name, count(*) AS rows_cnt FROM ingest_rows WHERE feed = 'small'
UNION ALL SELECT 'big_target', count(*) FROM ingest_rows WHERE feed <> 'small'
"""

FINAL_WORD_COUNTS = WORD_COUNT

DELIVERED_TITLES_BY_YEAR = f"""
SELECT release_year, type, count(*) AS titles_cnt FROM ({TYPED_CSV_TITLES}) WHERE release_year IS NOT NULL GROUP BY ALL
"""

HOURLY_SUMMARY = """
SELECT date_trunc('hour', dt_val) AS hour_start, str_val, count(*) AS rows_cnt, min(int_val) AS min_int_val,
       max(int_val) AS max_int_val, avg(int_val) AS avg_int_val
FROM metric_samples GROUP BY ALL
"""

UNMATCHED_QUERY_EVENTS = """
SELECT query_id, count(*) FILTER (type = 'QueryStart') AS starts_cnt, count(*) - starts_cnt AS ends_cnt,
       CASE WHEN starts_cnt > ends_cnt THEN 'open' ELSE 'orphan' END AS status, max(event_time) AS last_event_time
FROM query_log WHERE type IN ('QueryStart', 'QueryFinish', 'ExceptionWhileProcessing')
GROUP BY query_id HAVING starts_cnt <> ends_cnt
"""

PEAKS_AND_LATEST = f"""
SELECT name, count(*) AS days_cnt, first(date ORDER BY volume DESC, date) FILTER (volume IS NOT NULL) AS peak_date,
       max(volume) AS peak_volume, max(date) FILTER (close IS NOT NULL) AS last_date,
       last(close ORDER BY date) FILTER (close IS NOT NULL) AS last_close
FROM ({LATEST_DAILY_PRICES}) GROUP BY name
"""

DAILY_LAG = """
SELECT ts::DATE AS event_day, count(*) FILTER (in_a AND in_b) AS both_cnt, count(*) FILTER (NOT in_b) AS only_a_cnt,
       count(*) FILTER (NOT in_a) AS only_b_cnt
FROM (
    SELECT contractid, userid, ts, bool_or(host = 'replica-a') AS in_a, bool_or(host = 'replica-b') AS in_b
    FROM contract_copies GROUP BY ALL
)
WHERE in_a OR in_b GROUP BY ALL
"""
