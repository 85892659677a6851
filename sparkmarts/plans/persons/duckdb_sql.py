"""DuckDB reference SQL for the person registry queries."""

_COUNTS = """count(*) FILTER (gender = 1 AND year(date_birth) BETWEEN 1985 AND 2005) AS cnt_male,
             count(*) FILTER (gender = 0 AND year(date_birth) BETWEEN 1995 AND 2007) AS cnt_female"""
_AGE_BAND = """CASE WHEN year(date_birth) < 1985 THEN '41+' WHEN year(date_birth) < 1995 THEN '31-40'
                    WHEN year(date_birth) < 2006 THEN '20-30' WHEN year(date_birth) < 2008 THEN '18-19'
                    WHEN year(date_birth) < 2026 THEN '0-17' ELSE 'unborn' END"""

ALL_PERSONS = "SELECT * FROM persons"

BORN_IN_PERIOD = "SELECT * FROM persons WHERE strftime(date_birth, '%Y-%m') = '2000-01'"

LIVING_IN_REGIONS = "SELECT * FROM persons WHERE region IN ('20', '25', '43', '59')"

COHORT_BY_REGION = f"SELECT region, {_COUNTS} FROM ({BORN_IN_PERIOD} INTERSECT ALL {LIVING_IN_REGIONS}) GROUP BY region"

COHORT_MARRIED = f"SELECT {_COUNTS} FROM persons WHERE (region, is_marital) = ('80', 1) HAVING count(*) > 0"

COHORTS_ACROSS_LAYOUTS = f"""
SELECT unnest(['base', 'opt', 'codec']) AS layout, *
FROM (SELECT 'q1' AS q, * FROM ({COHORT_BY_REGION}) UNION ALL SELECT 'q2', '80', * FROM ({COHORT_MARRIED}))
"""

COHORT_AGE_PROFILE = f"""
SELECT region, gender, {_AGE_BAND} AS age_band, count(*) AS persons_cnt,
       count(*) FILTER (is_marital = 1) AS married_cnt,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_in_region_pct
FROM persons GROUP BY 1, 2, 3
"""

PERSONS_WITH_LOAD_TIME = (
    "SELECT * REPLACE (TIMESTAMP '2025-12-14' AS dt_create) FROM persons"
)

PERSONS_LATEST_STATE = """
SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS versions_cnt
FROM (SELECT DISTINCT * FROM persons)
ORDER BY dt_create DESC, region DESC, date_birth DESC, gender DESC, is_marital DESC
"""

BANDED_AGES = f"SELECT id, date_birth, (2025 - year(date_birth))::INTEGER AS age, {_AGE_BAND} AS age_band FROM persons"

AGES_AT_LOAD = """
SELECT id, date_birth, dt_create, date_diff('year', date_birth, dt_create)::INTEGER AS age_at_load FROM persons
"""
