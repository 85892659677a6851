"""DuckDB reference SQL for the inventory queries."""

from sparkmarts.functions.duckdb_sql import round_half_even, readable_size
from sparkmarts.sources.datasets import ALL_DATASETS

STORAGE_REPORT = f"""
SELECT *, {round_half_even("100 * uncompressed_bytes::HUGEINT", "compressed_bytes")} / 100 AS compr_rate,
       {readable_size("compressed_bytes")} AS compressed
FROM (
    SELECT db_name, table_name, count(*) FILTER (active = 1) AS active_files,
           count(*) FILTER (active <> 1) AS inactive_files,
           sum(COLUMNS('rows_cnt|_bytes') * (active = 1)::INTEGER)::BIGINT
    FROM table_files GROUP BY db_name, table_name
)
"""

LAYOUT_SAVINGS = f"""
WITH sizes AS (SELECT db_name, table_name, sum(compressed_bytes) AS size FROM table_files WHERE active = 1 GROUP BY ALL)
SELECT src.db_name, src.table_name AS source_table, tgt.table_name AS target_table, src.size::BIGINT AS src_bytes,
       tgt.size::BIGINT AS tgt_bytes, {round_half_even("10000 * (src.size - tgt.size)", "src.size")} / 100 AS saved_pct
FROM sizes AS src JOIN sizes AS tgt
  ON src.db_name = tgt.db_name AND tgt.table_name IN (src.table_name || '_opt', src.table_name || '_codec')
"""

COMPACTION_PLAN = """
SELECT db_name, table_name, month_key, count(*) AS small_files, sum(rows_cnt)::BIGINT AS small_rows,
       sum(compressed_bytes)::BIGINT AS small_bytes, greatest(ceil(small_bytes / 134217728), 1)::BIGINT AS target_files
FROM table_files WHERE active = 1 AND compressed_bytes < 134217728
GROUP BY db_name, table_name, month_key HAVING target_files < small_files
"""

RANGE_OVERLAP = """
WITH live AS (FROM table_files WHERE active = 1 AND min_date <= max_date)
SELECT db_name, table_name, count(*) AS files_cnt, sum(partners)::BIGINT AS overlapping_pairs, max(depth) AS max_depth
FROM (
    SELECT db_name, table_name, a.file_id, count(*) FILTER (a.file_id < b.file_id) AS partners,
           count(*) FILTER (b.min_date <= a.min_date) AS depth
    FROM live AS a JOIN live AS b USING (db_name, table_name)
    WHERE a.min_date <= b.max_date AND b.min_date <= a.max_date
    GROUP BY ALL
)
GROUP BY ALL
"""

MERGE_LINEAGE = """
WITH RECURSIVE traced AS (
    SELECT file_id, file_id AS final_file_id, 0 AS merges_cnt, if(active = 1, 'live', 'dropped') AS status
    FROM table_files WHERE merged_into IS NULL
    UNION ALL
    SELECT earlier.file_id, final_file_id, merges_cnt + 1, status
    FROM traced JOIN table_files AS earlier ON earlier.merged_into = traced.file_id
)
SELECT file_id, final_file_id, merges_cnt, coalesce(status, 'broken') AS status
FROM table_files LEFT JOIN traced USING (file_id)
"""

DATASET_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{dataset.name}' AS table_name, count(*) AS rows_cnt FROM {dataset.name}"
    for dataset in ALL_DATASETS
)
