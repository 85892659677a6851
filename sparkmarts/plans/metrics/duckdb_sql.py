"""DuckDB reference SQL for the metrics queries."""

from sparkmarts.functions.duckdb_sql import round_half_away, round_half_even, month_key

METRICS_SUMMARY = f"""
SELECT str_val, count(*) AS rows_cnt, count(DISTINCT int_val) AS uniq_int_val,
       {round_half_even("100 * sum(int_val)", "count(*)")} / 100 AS avg_int_val
FROM metric_samples GROUP BY ALL
"""

METRICS_BY_MONTH = f"SELECT *, {month_key('dt_val')} AS month_key FROM metric_samples"

METRICS_MONTH_RELOAD = f"""
SELECT * FROM ({METRICS_BY_MONTH}) WHERE month_key <> 202511
UNION ALL SELECT DISTINCT * FROM ({METRICS_BY_MONTH}) WHERE month_key = 202511
"""

CALENDAR_PERIODS = f"SELECT uuid_val, dt_val, year(dt_val)::INTEGER AS year, month_key FROM ({METRICS_BY_MONTH})"

LIFETIMES = """
SELECT uuid_val, dt_val - to_seconds(int_val) AS began_at, dt_val::DATE + 90 AS expires_on FROM metric_samples
"""

VALUE_LEVELS = """
SELECT uuid_val, int_val,
       CASE WHEN int_val > 999 THEN 'too_high' WHEN int_val > 666 THEN 'high' WHEN int_val > 333 THEN 'medium'
            WHEN int_val > 0 THEN 'low' ELSE 'too_low' END AS level
FROM metric_samples
"""

HISTOGRAM_POSITIONS = """
SELECT uuid_val, (int_val // 100 * 100)::BIGINT AS bin_start, int_val % 100 AS bin_offset,
       (int_val - 1) / 998 AS scale_position
FROM metric_samples
"""

VALUES_IN_HUNDREDS = f"""
SELECT uuid_val, int_val, {round_half_away("int_val", "10")} / 10 AS halves_away,
       {round_half_even("int_val", "10")} / 10 AS halves_even
FROM metric_samples
"""

DAYS_BY_TIER = """
SELECT dt_val::DATE AS sample_day, str_val, if(dt_val < DATE '2025-12-01', 'history', 'raw') AS tier,
       count(*) AS rows_cnt, sum(int_val)::BIGINT AS sum_int_val, count(DISTINCT int_val) AS uniq_int_val
FROM metric_samples GROUP BY ALL
"""
