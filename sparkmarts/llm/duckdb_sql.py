"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), phrases AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, ahead AS phrase FROM phrases WHERE is_item AND (place = 1 OR len(ahead) = 13)
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row_no, item, unnest(range(place, place + len(phrase))) AS hit
        FROM (
            SELECT row_no, place, ahead[:unnest((SELECT list(DISTINCT len(phrase)) FROM windows))] AS phrase
            FROM phrases WHERE NOT is_item
        ) JOIN windows USING (phrase)
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT page_id, row_number() OVER () AS row_no,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""

REPEATED_PASSAGES = r"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT doc_id, row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, row_no, place, md5(string_agg(word, ' ') OVER ahead) AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT row_no, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN (SELECT row_no, unnest(range(place, place + 50)) AS place FROM repeats) USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (row_no)
"""
