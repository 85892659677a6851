"""DuckDB reference SQL for the expected results of the word queries."""

_WORDS_OF_LINE = r"list_filter(regexp_split_to_array(line, '[ \t\n\r\f]'), lambda piece: piece <> '')"

WORD_COUNT = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_WORDS_OF_LINE}) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_LOOKUP = f"""
SELECT word, coalesce(cnt, 0) AS cnt
FROM (VALUES ('Innsmouth'), ('Quorvane'), ('quorvane'), ('Quorvane.')) AS watched(word)
LEFT JOIN ({WORD_COUNT}) USING (word)
"""

WORD_FREQUENCY_RANKS = f"""
SELECT word, cnt, row_number() OVER by_frequency AS word_rank,
       100 * (sum(cnt) OVER by_frequency)::DOUBLE / sum(cnt) OVER () AS covered_pct
FROM ({WORD_COUNT})
WINDOW by_frequency AS (ORDER BY cnt DESC, word)
"""

FREQUENCY_SPECTRUM = (
    f"SELECT cnt, count(*) AS words_cnt FROM ({WORD_COUNT}) GROUP BY cnt"
)

UNPACKED_CORPUS = "SELECT line FROM corpus_lines"

VOCABULARY_EXPORT = f"SELECT word FROM ({WORD_COUNT})"

FILE_LENGTHS_EXPORT = f"""
SELECT file_id::VARCHAR AS file_id, sum(len({_WORDS_OF_LINE}))::BIGINT AS cnt FROM corpus_lines GROUP BY ALL
"""
