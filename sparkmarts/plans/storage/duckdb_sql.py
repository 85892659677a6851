"""DuckDB reference SQL for the expected results of the table rewrites, which preserve every row."""

from sparkmarts.functions.duckdb_sql import month_key

PRICES_RECLUSTERED = "SELECT * FROM stock_prices"

METRICS_RECOMPRESSED = (
    f"SELECT *, {month_key('dt_val')} AS month_key FROM metric_samples"
)

PERSONS_COMPACTED = "SELECT * FROM persons"
