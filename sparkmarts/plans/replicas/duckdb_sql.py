"""DuckDB reference SQL for the expected results of the replica queries."""

from sparkmarts.functions.duckdb_sql import month_key

REPLICA_ROW_COUNTS = (
    "SELECT host, count(*) AS rows_cnt FROM contract_copies GROUP BY ALL"
)

REPLICA_MISSING_ROWS = """
WITH numbered AS (
    SELECT host, contractid, userid, ts, row_number() OVER (PARTITION BY host, contractid, userid, ts) AS copy_no
    FROM contract_copies
), due AS (
    SELECT unnest((SELECT list(DISTINCT host) FROM contract_copies)) AS host, contractid, userid, ts, copy_no
    FROM numbered
)
SELECT host, contractid, userid, ts, count(*) AS missing_cnt FROM (FROM due EXCEPT FROM numbered) GROUP BY ALL
"""

CONTRACTS_REBUILT = f"""
SELECT ts, contractid, userid, {month_key("ts")} AS month_key FROM contract_copies WHERE host = 'replica-a'
"""

REPLICAS_WITH_COLLECTION_TIME = (
    "SELECT *, TIMESTAMP '2025-12-14' AS collected_at FROM contract_copies"
)
