"""DuckDB statements that state what the corpus jobs return."""

from tidepool.plans.reviews_sql import words_sql

# Tokens of every corpus line with their 0-based position; text of only spaces gives none.
_TOKENS = """
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT file_name, line_no, string_split(rtrim(value, ' '), ' ') AS t FROM corpus_lines
      WHERE value IS NOT NULL AND NOT (length(value) > 0 AND length(rtrim(value, ' ')) = 0))
"""

WORD_FREQUENCY_SQL = f"SELECT word, count(*) AS n FROM ({words_sql('corpus_lines', 'value')}) GROUP BY 1 ORDER BY n DESC, word"

CORPUS_TOKENS_SQL = _TOKENS

CORPUS_TOKENS_NORMALIZED_SQL = f"SELECT file_name, line_no, pos, regexp_replace(lower(token), '[^a-z]', '', 'g') AS word FROM ({_TOKENS})"

CORPUS_WORD_FREQUENCY_BY_FILE_SQL = f"""
SELECT file_name, word, n, n / sum(n) OVER (PARTITION BY file_name) AS share
FROM (SELECT file_name, word, count(*) AS n FROM ({words_sql('corpus_lines', 'value', 'file_name')}) GROUP BY 1, 2)
"""
