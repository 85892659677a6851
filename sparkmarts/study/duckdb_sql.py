"""DuckDB reference SQL for the expected results of the storage study."""

from sparkmarts.plans.persons.duckdb_sql import COHORTS_ACROSS_LAYOUTS

_PERSON_COUNT = "SELECT count(*) FROM persons"
_COHORT_TOTAL = f"SELECT coalesce(sum(cnt_male + cnt_female), 0) FROM ({COHORTS_ACROSS_LAYOUTS}) WHERE layout = 'base'"
_TOTALS = {
    "metrics": "SELECT count(*) FROM metric_samples",
    "copies": "SELECT count(DISTINCT host) FROM contract_copies",
    "log": "SELECT least(count(*), 20) FROM query_log WHERE type = 'QueryFinish'",
    "ingest": "SELECT count(*) FROM ingest_rows",
    "persons": _PERSON_COUNT,
    "cohorts_base": _COHORT_TOTAL,
    "recluster": _PERSON_COUNT,
    "cohorts_opt": _COHORT_TOTAL,
    "recompress": _PERSON_COUNT,
    "cohorts_codec": _COHORT_TOTAL,
}

STEP_TOTALS = " UNION ALL ".join(
    f"SELECT {step_no} AS step_no, '{step}' AS step, ({total_sql})::BIGINT AS rows_cnt"
    for step_no, (step, total_sql) in enumerate(_TOTALS.items(), start=1)
)

LIVE_AND_SUPERSEDED_ROWS = """
WITH reloaded AS (FROM metric_samples WHERE strftime(dt_val, '%Y%m') = '202511')
SELECT 'stock_prices' AS table_name, count(*) AS active_rows, 2 * count(*) AS inactive_rows FROM stock_prices
UNION ALL SELECT 'ingest_rows', count(*), count(*) FROM ingest_rows
UNION ALL SELECT 'contract_copies', count(*), 0 FROM contract_copies
UNION ALL SELECT 'metric_samples', (SELECT count(*) FROM metric_samples) - count(*) + count(DISTINCT reloaded), count(*)
FROM reloaded
"""

ROWS_AFTER_CLEANUP = f"""
SELECT table_name, active_rows AS rows_cnt, inactive_rows AS deleted_rows,
       if(table_name = 'contract_copies', active_rows, 0) AS retained_rows
FROM ({LIVE_AND_SUPERSEDED_ROWS})
"""
