"""DuckDB reference SQL defining the expected results of the price queries."""

_COLUMNS = "date, open, high, low, close, volume, name"

_STAGED = """
SELECT file_id, line_no, f[1] AS date, f[2] AS open, f[3] AS high, f[4] AS low, f[5] AS close, f[6] AS volume,
       f[7] AS name
FROM (SELECT *, string_split(line, ',') AS f FROM price_csv_lines) WHERE len(f) = 7
"""

_TYPED = rf"""
SELECT file_id, line_no, try_cast(date AS DATE) AS date,
       try_cast(regexp_extract(COLUMNS('^(open|high|low|close)$'), '^ *(-?[0-9]{{1,14}}(\.[0-9]{{1,4}})?) *$', 1)
                AS DECIMAL(18, 4)),
       try_cast(regexp_extract(volume, '^ *([0-9]{{1,18}}) *$', 1) AS BIGINT) AS volume, trim(name, ' ') AS name
FROM ({_STAGED})
WHERE regexp_full_match(date, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND year(try_cast(date AS DATE)) > 0
  AND trim(name, ' ') <> ''
"""

LATEST_DAILY_PRICES = f"SELECT DISTINCT ON (name, date) {_COLUMNS} FROM ({_TYPED}) ORDER BY file_id DESC, line_no DESC"

PRICES_CSV_STAGING = f"SELECT {_COLUMNS} FROM ({_STAGED})"
PRICES_CSV_LOAD = f"SELECT {_COLUMNS} FROM ({_TYPED})"
ALL_PRICES = "SELECT * FROM stock_prices"

AVG_CLOSE_PER_COMPANY = """
SELECT name, avg(close) AS avg_close, count(*) AS days_cnt FROM stock_prices
WHERE name IS NOT NULL AND close IS NOT NULL GROUP BY name
"""

MAX_VOLUME_DAY = """
SELECT DISTINCT ON (name) name, date, volume FROM stock_prices
WHERE name IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL ORDER BY volume DESC, date
"""

QUARTERLY_GROWTH = """
SELECT *, lag(avg_close) OVER (PARTITION BY name ORDER BY year, quarter) AS prev_avg_close,
       100 * (avg_close - prev_avg_close) / prev_avg_close AS growth_pct
FROM (
    SELECT name, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, avg(close) AS avg_close
    FROM stock_prices WHERE name IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL GROUP BY ALL
)
QUALIFY prev_avg_close > 0
"""

TOP_FIVE_BY_VOLUME = """
SELECT name, avg(volume) AS avg_volume, count(volume) AS days_cnt FROM stock_prices WHERE name IS NOT NULL
GROUP BY name HAVING days_cnt >= 20 ORDER BY avg_volume DESC, name LIMIT 5
"""

VOLATILITY_COMPARISON = """
SELECT CASE WHEN round(stddev_pop(close), 10) >= 10 THEN 'HIGH' ELSE 'LOW' END AS segment, name,
       stddev_pop(close) AS volatility
FROM stock_prices WHERE name IS NOT NULL AND close IS NOT NULL GROUP BY name
"""

MONTHLY_SUMMARY_WITH_AVG = """
WITH used AS (SELECT * FROM stock_prices WHERE name IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL)
SELECT name, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS days_cnt, avg(close) AS avg_close,
       overall_avg_close
FROM used JOIN (SELECT name, avg(close) AS overall_avg_close FROM used GROUP BY name) USING (name)
GROUP BY ALL
"""

_PUBLISHED = {
    "prices_typed": ALL_PRICES,
    "avg_close_per_company": AVG_CLOSE_PER_COMPANY,
    "max_volume_day": MAX_VOLUME_DAY,
    "quarterly_growth": QUARTERLY_GROWTH,
    "top_five_by_volume": TOP_FIVE_BY_VOLUME,
    "volatility_comparison": VOLATILITY_COMPARISON,
    "monthly_summary_with_avg": MONTHLY_SUMMARY_WITH_AVG,
}
DELIVERED_MARTS_LISTING = f"WITH stock_prices AS MATERIALIZED ({PRICES_CSV_LOAD}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_cnt, least(count(*), 10) AS preview_cnt FROM ({query})"
    for name, query in _PUBLISHED.items()
)

DAILY_RETURNS_AND_VOLATILITY = """
WITH days AS (
    SELECT name, date, max(close) AS close FROM stock_prices
    WHERE name IS NOT NULL AND date IS NOT NULL AND close > 0 GROUP BY ALL
), changes AS (
    SELECT *, 100 * (close - lag(close) OVER history)::DOUBLE / lag(close) OVER history AS return_pct
    FROM days WINDOW history AS (PARTITION BY name ORDER BY date)
)
SELECT *, CASE WHEN count(close) OVER recent = 20 THEN avg(close) OVER recent END AS avg_close_20,
       CASE WHEN count(return_pct) OVER recent = 20 THEN stddev_pop(return_pct) OVER recent END AS volatility_20
FROM changes WINDOW recent AS (PARTITION BY name ORDER BY date ROWS 19 PRECEDING)
"""

MONTHLY_PRICE_BARS = """
SELECT *, 100 * volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY month_start), 0) AS volume_share_pct
FROM (
    SELECT name, date_trunc('month', date)::DATE AS month_start, first(open ORDER BY date, open DESC) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY date, close) AS close, sum(volume)::BIGINT AS volume
    FROM (SELECT DISTINCT * FROM stock_prices WHERE COLUMNS(*) IS NOT NULL) GROUP BY 1, 2
)
"""

PRICES_QUALITY_REPORT = """
SELECT company AS name, count(*) AS rows_cnt,
       count(*) FILTER (date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL)
           AS incomplete_cnt,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR high < low) AS impossible_cnt,
       count(date) - count(DISTINCT date) AS repeated_cnt, nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM (
    SELECT *, coalesce(name, '') AS company, date - lag(date) OVER (PARTITION BY company ORDER BY date) AS gap
    FROM stock_prices
)
GROUP BY company
"""

PRICES_UPSERT_CORRECTIONS = f"""
WITH changes AS ({LATEST_DAILY_PRICES})
SELECT {_COLUMNS}, 'kept' AS origin FROM stock_prices ANTI JOIN changes USING (name, date)
UNION ALL SELECT {_COLUMNS}, 'updated' FROM changes SEMI JOIN stock_prices USING (name, date)
UNION ALL SELECT {_COLUMNS}, 'inserted' FROM changes ANTI JOIN stock_prices USING (name, date)
"""

TRADING_PROFILES = """
SELECT name, avg(100 * (high::DOUBLE - low::DOUBLE) / close) AS range_pct, ln(1 + avg(volume)) AS log_volume
FROM stock_prices WHERE name IS NOT NULL AND close > 0 AND high >= low AND volume >= 0
GROUP BY name HAVING count(*) >= 20
"""
