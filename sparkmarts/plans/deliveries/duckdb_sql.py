"""DuckDB reference SQL for the delivery validation queries."""

from sparkmarts.plans.catalog.duckdb_sql import RAW_CSV_RECORDS

REJECTED_LINES = f"""
SELECT * FROM (
    SELECT 'titles' AS feed, file_id, line_no,
           CASE WHEN line = '' THEN 'empty' WHEN show_id IS NULL THEN 'bad_quotes'
                WHEN show_id = 'show_id' THEN 'header' WHEN trim(title, ' ') = '' THEN 'blank_title' END AS reason,
           line
    FROM title_csv_lines LEFT JOIN ({RAW_CSV_RECORDS}) USING (file_id, line_no)
    UNION ALL
    SELECT 'prices', file_id, line_no,
           CASE WHEN line = '' THEN 'empty' WHEN len(f) <> 7 THEN 'field_count' WHEN f[1] = 'date' THEN 'header'
                WHEN NOT regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  OR coalesce(year(try_cast(f[1] AS DATE)), 0) = 0 THEN 'bad_date'
                WHEN f[7] = '' THEN 'no_name' END,
           line
    FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f FROM price_csv_lines)
)
WHERE reason IS NOT NULL
"""
