"""The DuckDB statement that states what the review word index holds."""

from tidepool.plans.reviews_sql import CURRENT_REVIEWS_SQL

REVIEW_SEARCH_INDEX_SQL = f"""
SELECT word, review_id, list(position ORDER BY position) AS positions
FROM (SELECT review_id, CAST(i - 1 AS INTEGER) AS position, regexp_replace(lower(tokens[i]), '[^a-z]', '', 'g') AS word
      FROM (SELECT review_id, tokens, unnest(range(1, len(tokens) + 1)) AS i
            FROM (SELECT review_id, string_split(rtrim(review_body, ' '), ' ') AS tokens FROM ({CURRENT_REVIEWS_SQL}))))
WHERE word <> '' GROUP BY word, review_id
"""
