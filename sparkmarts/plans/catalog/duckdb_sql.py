"""DuckDB reference SQL that defines the expected results of the catalogue queries."""

from sparkmarts.functions.duckdb_sql import round_half_away
from sparkmarts.sources.datasets import TITLE_FIELDS

_FIELD_LIST = ", ".join(TITLE_FIELDS)
_IS_VALID = "show_id <> 'show_id' AND regexp_matches(title, '[^ ]')"
_DATE_ADDED = """CASE WHEN regexp_full_match(date_added, ' *[A-Za-z]+ [0-9]{1,2}, [0-9]{4} *')
                      AND NOT contains(date_added, '0000')
                     THEN try_strptime(trim(date_added, ' '), '%B %-d, %Y')::DATE END"""
_RELEASE_YEAR = "CASE WHEN regexp_full_match(release_year, ' *[+-]?[0-9]+ *') THEN try_cast(release_year AS INTEGER) END"
_DURATION_AMOUNT = "try_cast(regexp_extract(duration, '[0-9]+') AS INTEGER)"
_DURATION_UNIT = "upper(regexp_extract(duration, '[A-Za-z]+'))"

_CSV_FIELD = r'(?:"(?:[^"\\]|\\.|"")*"|[^",]*)'
RAW_CSV_RECORDS = rf"""
SELECT file_id, line_no, {", ".join(f"coalesce(fields[{index}], '') AS {name}" for index, name in enumerate(TITLE_FIELDS, 1))}
FROM (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '(?s)({_CSV_FIELD}),', 1),
        lambda raw: CASE WHEN raw LIKE '"%' THEN regexp_replace(raw[2:-2], '(?s)\\(.)|"(")', '\1\2', 'g') ELSE raw END
    ) AS fields
    FROM title_csv_lines
    WHERE line <> '' AND regexp_full_match(line, '(?s){_CSV_FIELD}(,{_CSV_FIELD})*')
)
"""

TITLES_CSV_STAGING = f"SELECT {_FIELD_LIST} FROM ({RAW_CSV_RECORDS})"


def _typed_titles_sql(staging: str) -> str:
    return f"""
    SELECT show_id, type, title, director, cast_list, country, date_added, {_DATE_ADDED} AS date_added_dt,
           {_RELEASE_YEAR} AS release_year, rating, duration, {_DURATION_AMOUNT} AS duration_value, {_DURATION_UNIT} AS duration_unit,
           listed_in, description
    FROM {staging} WHERE {_IS_VALID}
    """


def _split_list_sql(column: str) -> str:
    return f"[trim(piece, ' ') FOR piece IN string_split({column}, ',') IF trim(piece, ' ') <> '']"


TYPED_TITLES = _typed_titles_sql("titles_staging")
TYPED_CSV_TITLES = _typed_titles_sql(f"({TITLES_CSV_STAGING})")


def _with_titles_cte(query: str, titles_sql: str = TYPED_TITLES) -> str:
    return f"WITH titles AS MATERIALIZED ({titles_sql}) SELECT * FROM ({query})"


_MARTS = {
    "titles_by_type_and_release_year": """
        SELECT release_year, type, count(*) AS titles_cnt FROM titles
        GROUP BY ALL HAVING release_year IS NOT NULL AND type IS NOT NULL
    """,
    "top_countries_by_titles": f"""
        SELECT country, count(*) AS titles_cnt FROM (SELECT unnest({_split_list_sql("country")}) AS country FROM titles)
        GROUP BY ALL HAVING titles_cnt >= 50
    """,
    "top_directors_movies": """
        SELECT director, count(*) FILTER (type = 'Movie') AS movies_cnt FROM titles
        WHERE regexp_matches(director, '[^ ]')
        GROUP BY ALL HAVING movies_cnt >= 5 ORDER BY movies_cnt DESC, director LIMIT 50
    """,
    "newest_title_per_country": f"""
        SELECT DISTINCT ON (country) country, show_id, type, title, date_added_dt, release_year, rating
        FROM (SELECT * REPLACE (unnest({_split_list_sql("country")}) AS country) FROM titles WHERE date_added_dt IS NOT NULL)
        ORDER BY date_added_dt DESC, show_id, type NULLS FIRST, title, release_year NULLS FIRST, rating NULLS FIRST
    """,
    "movie_duration_segments": f"""
        SELECT segment, count(*) AS titles_cnt, {round_half_away("10 * sum(duration_value)", "count(*)")} / 10 AS avg_minutes,
               min(duration_value) AS min_minutes, max(duration_value) AS max_minutes
        FROM titles JOIN (VALUES ('SHORT', 1, 89), ('LONG', 90, 299)) AS segments(segment, shortest, longest)
          ON duration_value BETWEEN shortest AND longest
        WHERE type = 'Movie' AND duration_unit = 'MIN'
        GROUP BY segment HAVING titles_cnt >= 100
    """,
    "yearly_additions_by_type_with_share_and_growth": f"""
        WITH added AS (
            SELECT year(date_added_dt)::INTEGER AS year_added, type, count(*) AS n FROM titles
            WHERE date_added_dt IS NOT NULL AND type IS NOT NULL GROUP BY ALL
        )
        SELECT year_added, type, n AS titles_added_cnt, total AS total_titles_added_cnt,
               {round_half_away("10000 * n", "total")} / 100 AS share_in_year_pct, earlier AS prev_year_cnt,
               {round_half_away("10000 * (n - earlier)", "earlier")} / 100 AS growth_pct
        FROM (
            SELECT *, (SELECT sum(n)::BIGINT FROM added WHERE year_added = this.year_added) AS total,
                   (SELECT arg_max(n, year_added) FROM added
                    WHERE type = this.type AND year_added < this.year_added) AS earlier
            FROM added AS this
        )
        WHERE earlier IS NOT NULL
    """,
}
_TABLE_LISTING = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_cnt FROM ({query})"
    for name, query in {"titles_typed": "SELECT * FROM titles", **_MARTS}.items()
)

TITLES_BY_TYPE_AND_RELEASE_YEAR = _with_titles_cte(
    _MARTS["titles_by_type_and_release_year"]
)
TOP_COUNTRIES_BY_TITLES = _with_titles_cte(_MARTS["top_countries_by_titles"])
TOP_DIRECTORS_MOVIES = _with_titles_cte(_MARTS["top_directors_movies"])
NEWEST_TITLE_PER_COUNTRY = _with_titles_cte(_MARTS["newest_title_per_country"])
MOVIE_DURATION_SEGMENTS = _with_titles_cte(_MARTS["movie_duration_segments"])
YEARLY_ADDITIONS = _with_titles_cte(
    _MARTS["yearly_additions_by_type_with_share_and_growth"]
)
STAGED_MARTS_LISTING = _with_titles_cte(_TABLE_LISTING)
CSV_MARTS_LISTING = _with_titles_cte(_TABLE_LISTING, TYPED_CSV_TITLES)

TITLES_QUALITY_REPORT = _with_titles_cte(f"""
SELECT 'null_id' AS finding, count(*) AS rows_cnt FROM titles_staging WHERE show_id IS NULL
UNION ALL SELECT 'header', count(*) FROM titles_staging WHERE show_id = 'show_id'
UNION ALL SELECT 'blank_title', count(*) FROM titles_staging
          WHERE show_id <> 'show_id' AND coalesce(trim(title, ' '), '') = ''
UNION ALL SELECT 'loaded', count(*) FROM titles
UNION ALL SELECT 'repeated_id', count(*) - count(DISTINCT show_id) FROM titles
UNION ALL SELECT 'no_date', count(*) - count(date_added_dt) FROM titles
UNION ALL SELECT 'no_year', count(*) - count(release_year) FROM titles
UNION ALL SELECT 'no_country', count(*) FROM titles WHERE coalesce(len({_split_list_sql("country")}), 0) = 0
""")

TITLE_LIST_ITEMS = _with_titles_cte(" UNION ALL ".join(f"""
        SELECT show_id, '{column}' AS list_name, item_no::INTEGER AS item_no, trim(piece, ' ') AS item
        FROM (SELECT show_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS item_no
              FROM (SELECT show_id, string_split({column}, ',') AS pieces FROM titles))
        WHERE item <> ''
        """ for column in ("country", "cast_list", "listed_in")))

TITLES_SORTED_EXPORT = _with_titles_cte("""
SELECT row_number() OVER (ORDER BY type NULLS FIRST, release_year DESC NULLS LAST, show_id, title) AS row_no,
       type, release_year, show_id, title
FROM titles
""")

COUNTRY_GENRE_TRENDS = _with_titles_cte(f"""
SELECT *, 100 * (titles_cnt - prev_cnt) / prev_cnt AS growth_pct
FROM (
    SELECT nation AS country, genre, release_year, count(*) AS titles_cnt,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY nation, release_year) AS share_pct,
           lag(count(*)) OVER (PARTITION BY nation, genre ORDER BY release_year) AS prev_cnt
    FROM titles, unnest(list_distinct({_split_list_sql("country")})) AS countries(nation),
         unnest(list_distinct({_split_list_sql("listed_in")})) AS genres(genre)
    WHERE release_year IS NOT NULL
    GROUP BY nation, genre, release_year
)
""")

TOP_DIRECTORS_PER_COUNTRY = _with_titles_cte(f"""
SELECT nation AS country, (row_number() OVER (PARTITION BY nation ORDER BY count(*) DESC, director))::INTEGER AS place,
       director, count(*) AS movies_cnt
FROM titles, unnest(list_distinct({_split_list_sql("country")})) AS countries(nation)
WHERE type = 'Movie' AND regexp_matches(director, '[^ ]')
GROUP BY nation, director
QUALIFY place <= 3
""")

TITLE_COUNTRIES = _with_titles_cte(
    f"SELECT show_id, unnest({_split_list_sql('country')}) AS country FROM titles"
)

COUNTRY_COPRODUCTION_PAIRS = f"""
WITH made AS (SELECT *, count(*) OVER (PARTITION BY country) AS total FROM (SELECT DISTINCT * FROM ({TITLE_COUNTRIES})))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS titles_cnt,
       100 * count(*) / (a.total + b.total - count(*)) AS overlap_pct
FROM made AS a JOIN made AS b ON a.show_id = b.show_id AND a.country < b.country
GROUP BY a.country, b.country, a.total, b.total
"""

STALE_MART_AUDIT = f"""
SELECT country, stored.titles_cnt AS stored_cnt, fresh.titles_cnt AS fresh_cnt,
       CASE WHEN stored_cnt IS NULL THEN 'missing' WHEN stored_cnt = fresh_cnt THEN 'current' ELSE 'stale' END AS status
FROM ({TOP_COUNTRIES_BY_TITLES}) AS stored
FULL JOIN ({_with_titles_cte(_MARTS["top_countries_by_titles"], f"{TYPED_TITLES} UNION ALL {TYPED_CSV_TITLES}")}) AS fresh
USING (country)
"""

TITLES_UPSERT_DELIVERY = f"""
WITH stored AS (SELECT * FROM titles_staging WHERE {_IS_VALID}),
     changes AS (
         SELECT DISTINCT ON (show_id) {_FIELD_LIST} FROM ({RAW_CSV_RECORDS}) WHERE {_IS_VALID}
         ORDER BY file_id DESC, line_no DESC
     )
SELECT *, 'kept' AS origin FROM stored ANTI JOIN changes USING (show_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN stored USING (show_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN stored USING (show_id)
"""

_MART_KEYS = (
    "release_year, type",
    "country",
    "director",
    "country",
    "segment",
    "year_added, type",
)
MART_CHANGES = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(earlier) AS rows_before, count(later) AS rows_after,
           count(*) - rows_before AS added_cnt, count(*) - rows_after AS removed_cnt,
           count(*) FILTER (earlier <> later) AS changed_cnt
    FROM (SELECT {keys}, mart::VARCHAR AS earlier FROM ({_with_titles_cte(query)}) AS mart)
    FULL JOIN (
        SELECT {keys}, mart::VARCHAR AS later
        FROM ({_with_titles_cte(query, _typed_titles_sql(f"({TITLES_UPSERT_DELIVERY})"))}) AS mart
    ) USING ({keys})
    """ for (name, query), keys in zip(_MARTS.items(), _MART_KEYS, strict=True))

STAGED_RECORDS = "SELECT * FROM titles_staging WHERE show_id <> 'show_id'"

NORMALIZED_LABELS = """
SELECT show_id, upper(trim(type, ' ')) AS type, upper(trim(rating, ' ')) AS rating FROM titles_staging
"""

PARSED_DURATIONS = f"SELECT show_id, duration, {_DURATION_AMOUNT} AS amount, {_DURATION_UNIT} AS unit FROM titles_staging"

PARSED_YEARS = f"SELECT show_id, release_year, {_RELEASE_YEAR} AS year_no, year_no::VARCHAR AS year_text FROM titles_staging"

PARSED_DATES = (
    f"SELECT show_id, date_added, {_DATE_ADDED} AS date_added_dt FROM titles_staging"
)

COUNTRY_LIST_SHAPES = """
SELECT show_id, len(pieces)::INTEGER AS pieces_cnt, pieces[1] AS first_piece, pieces[-1] AS last_piece
FROM (SELECT show_id, string_split(country, ',') AS pieces FROM titles_staging)
"""

DATED_TITLES = _with_titles_cte("""
SELECT show_id, type, release_year, date_added_dt FROM titles
WHERE type IS NOT NULL AND release_year IS NOT NULL AND date_added_dt IS NOT NULL
""")

CREDITED_TITLES = _with_titles_cte("""
SELECT show_id, title, director, country FROM titles
WHERE regexp_matches(director, '[^ ]') AND regexp_matches(country, '[^ ]')
""")

MOVIE_RUNNING_TIMES = _with_titles_cte("""
SELECT show_id, title, duration_value AS minutes FROM titles
WHERE type = 'Movie' AND duration_unit = 'MIN' AND duration_value BETWEEN 1 AND 299
""")

RUNNING_TIME_SUMMARY = f"""
SELECT count(*) AS rows_cnt, {round_half_away("10 * sum(minutes)", "count(*)")} / 10 AS mean,
       min(minutes) AS least, max(minutes) AS greatest
FROM ({MOVIE_RUNNING_TIMES}) HAVING count(*) >= 100
"""

RATING_SHARES = _with_titles_cte("""
SELECT type, rating, count(*) AS titles_cnt, (sum(count(*)) OVER (PARTITION BY type))::BIGINT AS total,
       100 * titles_cnt / total AS share_pct
FROM titles WHERE type IS NOT NULL GROUP BY type, rating
""")

YEARLY_ADDITION_TOTALS = _with_titles_cte("""
SELECT year(date_added_dt)::INTEGER AS year_added, count(*) AS rows_cnt, count(DISTINCT type) AS groups_cnt,
       list_max(map_values(histogram(type)))::BIGINT AS largest_group_cnt
FROM titles WHERE date_added_dt IS NOT NULL AND type IS NOT NULL GROUP BY 1
""")

RELEASE_GROWTH = f"""
SELECT *, lag(titles_cnt) OVER (PARTITION BY type ORDER BY release_year) AS prev_cnt,
       100 * (titles_cnt - prev_cnt) / prev_cnt AS growth_pct
FROM ({TITLES_BY_TYPE_AND_RELEASE_YEAR}) QUALIFY prev_cnt > 0
"""

TITLES_NEWEST_FIRST = _with_titles_cte(
    "SELECT date_added_dt, title, show_id FROM titles"
)

TITLES_PREVIEW = _with_titles_cte(
    "SELECT show_id, title, type, release_year FROM titles ORDER BY ALL NULLS FIRST LIMIT 10"
)
