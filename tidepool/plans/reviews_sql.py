"""DuckDB statements that state what the review reports return, over tables registered under their names.

They restate the parsing rules independently of Spark: a payload counts when it is valid UTF-8
holding one JSON object, and a field is kept only when its JSON type fits the declared column.
"""

# Review fields of every message: the 15 typed fields and parse_ok, with partition, offset and time.
PARSED_REVIEWS_SQL = """
SELECT partition_id, msg_offset, CAST(msg_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS msg_ts, value,
  CASE WHEN json_type(js, '$.marketplace') = 'VARCHAR' THEN js->>'$.marketplace' END AS marketplace,
  CASE WHEN json_type(js, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(js->>'$.customer_id' AS BIGINT) END AS customer_id,
  CASE WHEN json_type(js, '$.review_id') = 'VARCHAR' THEN js->>'$.review_id' END AS review_id,
  CASE WHEN json_type(js, '$.product_id') = 'VARCHAR' THEN js->>'$.product_id' END AS product_id,
  CASE WHEN json_type(js, '$.product_parent') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(js->>'$.product_parent' AS INTEGER) END AS product_parent,
  CASE WHEN json_type(js, '$.product_title') = 'VARCHAR' THEN js->>'$.product_title' END AS product_title,
  CASE WHEN json_type(js, '$.product_category') = 'VARCHAR' THEN js->>'$.product_category' END AS product_category,
  CASE WHEN json_type(js, '$.star_rating') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(js->>'$.star_rating' AS INTEGER) END AS star_rating,
  CASE WHEN json_type(js, '$.helpful_votes') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(js->>'$.helpful_votes' AS INTEGER) END AS helpful_votes,
  CASE WHEN json_type(js, '$.total_votes') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(js->>'$.total_votes' AS INTEGER) END AS total_votes,
  CASE WHEN json_type(js, '$.vine') = 'VARCHAR' THEN js->>'$.vine' END AS vine,
  CASE WHEN json_type(js, '$.verified_purchase') = 'VARCHAR' THEN js->>'$.verified_purchase' END AS verified_purchase,
  CASE WHEN json_type(js, '$.review_headline') = 'VARCHAR' THEN js->>'$.review_headline' END AS review_headline,
  CASE WHEN json_type(js, '$.review_body') = 'VARCHAR' THEN js->>'$.review_body' END AS review_body,
  CASE WHEN json_type(js, '$.review_date') = 'VARCHAR' THEN
    CASE WHEN regexp_matches(js->>'$.review_date', '^\\d{4}-\\d{2}-\\d{2}$')
         THEN CAST(TRY_CAST(js->>'$.review_date' AS DATE) AS TIMESTAMP)
         ELSE CAST(TRY_CAST(js->>'$.review_date' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END
  END AS review_date,
  js IS NOT NULL AS parse_ok
FROM (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS js
  FROM (SELECT *, TRY(decode(value)) AS txt FROM review_messages)
)
"""

# The current version of every review among payloads that parse.
CURRENT_REVIEWS_SQL = f"""
SELECT * FROM ({PARSED_REVIEWS_SQL}) p
WHERE parse_ok AND review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1
"""

REVIEW_JSON_PARSE_SQL = f"""
SELECT partition_id, msg_offset, marketplace, customer_id, review_id, product_id, product_parent, product_title,
  product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body,
  review_date, parse_ok
FROM ({PARSED_REVIEWS_SQL})
"""

_P = f"({PARSED_REVIEWS_SQL})"
_C = f"({CURRENT_REVIEWS_SQL})"
_UTC_DAY = "CAST(review_date AS DATE)"
_VALID = "CASE WHEN star_rating BETWEEN 1 AND 5 THEN star_rating END"

# Normalized words of a text column ``t`` of relation ``r`` (split at single spaces after trailing
# spaces are removed; text of only spaces gives no word).
def words_sql(relation: str, text: str, keep: str = "") -> str:
    """Words of ``text`` in ``relation``, one row each: lowercase a-z only, empty words kept."""
    extra = f"{keep}, " if keep else ""
    return f"""
SELECT {extra}regexp_replace(lower(w), '[^a-z]', '', 'g') AS word
FROM (SELECT {extra}unnest(string_split(rtrim({text}, ' '), ' ')) AS w FROM {relation}
      WHERE {text} IS NOT NULL AND NOT (length({text}) > 0 AND length(rtrim({text}, ' ')) = 0))
"""


AVERAGE_RATING_SQL = f"SELECT round(avg(star_rating), 2) AS avg_star_rating FROM {_P}"

AVERAGE_RATING_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS n_reviews, avg(star_rating) AS avg_rating
FROM {_C} WHERE product_id IS NOT NULL AND star_rating BETWEEN 1 AND 5 GROUP BY product_id
"""

AVERAGE_RATING_BY_CATEGORY_MONTH_SQL = f"""
SELECT product_category, CAST(date_trunc('month', {_UTC_DAY}) AS DATE) AS month, count(*) AS n_reviews, avg(star_rating) AS avg_rating
FROM {_C} WHERE review_date IS NOT NULL AND star_rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""

RATING_DISTRIBUTION_BY_CATEGORY_SQL = f"""
SELECT product_category, star_rating, count(*) AS n FROM {_C} WHERE star_rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""

REVIEWS_PER_DAY_SQL = f"SELECT {_UTC_DAY} AS review_day, count(*) AS n_reviews FROM {_C} WHERE review_date IS NOT NULL GROUP BY 1"

REVIEWS_PER_PRODUCT_SQL = f"SELECT product_id, count(DISTINCT review_id) AS n_reviews FROM {_P} WHERE product_id IS NOT NULL GROUP BY 1"

TOP_PRODUCTS_BY_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, product_id) AS INTEGER) AS rank, product_id, n_reviews
FROM ({REVIEWS_PER_PRODUCT_SQL}) ORDER BY rank LIMIT 20
"""

TOP_REVIEWERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, customer_id) AS INTEGER) AS rank, customer_id, n_reviews
FROM (SELECT customer_id, count(*) AS n_reviews FROM {_C} WHERE customer_id IS NOT NULL GROUP BY 1) ORDER BY rank LIMIT 10
"""

MARKETPLACE_CATEGORY_COUNTS_SQL = f"SELECT marketplace, product_category, count(*) AS n_reviews FROM {_C} GROUP BY 1, 2"

HELPFUL_VOTES_BY_PRODUCT_SQL = f"""
SELECT product_id, helpful, total, CASE WHEN total <> 0 THEN helpful / total END AS helpful_ratio
FROM (SELECT product_id, CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) AS helpful, CAST(coalesce(sum(total_votes), 0) AS BIGINT) AS total
      FROM {_C} WHERE product_id IS NOT NULL GROUP BY 1)
"""

VERIFIED_SHARE_BY_CATEGORY_SQL = f"""
SELECT product_category, count(*) AS n_reviews, count(*) FILTER (WHERE upper(trim(verified_purchase)) = 'Y') AS n_verified,
  count(*) FILTER (WHERE upper(trim(verified_purchase)) = 'Y') / count(*) AS share
FROM {_C} GROUP BY 1
"""

VINE_VS_NONVINE_RATING_SQL = f"""
SELECT upper(trim(vine)) AS vine, count(*) AS n_reviews, avg(star_rating) AS avg_rating
FROM {_C} WHERE star_rating BETWEEN 1 AND 5 GROUP BY 1
"""

PRODUCT_PARENT_ROLLUP_SQL = f"""
SELECT product_parent, count(DISTINCT product_id) AS n_products, count(*) AS n_reviews, avg({_VALID}) AS avg_rating
FROM {_C} WHERE product_parent IS NOT NULL GROUP BY 1
"""

CUSTOMERS_PER_REVIEW_DATE_SQL = f"""
SELECT {_UTC_DAY} AS review_day, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM {_P} WHERE review_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
"""

REVIEW_DEDUP_LATEST_SQL = f"SELECT review_id, partition_id, msg_offset, msg_ts, star_rating, helpful_votes, total_votes FROM {_C}"

REVIEWS_FILTER_RANGE_SQL = f"SELECT partition_id, msg_offset, review_id, star_rating, total_votes FROM {_P} WHERE star_rating >= 2 AND total_votes <= 4"

LATE_REVIEW_REPORT_SQL = f"""
SELECT partition_id, msg_offset, review_id, review_date, msg_ts,
  CAST(floor((epoch_us(msg_ts) - epoch_us(review_date)) / 86400000000) AS INTEGER) AS lag_days
FROM {_P} WHERE review_date IS NOT NULL AND epoch_us(msg_ts) - epoch_us(review_date) > CAST(30 AS BIGINT) * 86400000000
"""

REVIEW_BODY_WORD_FREQUENCY_SQL = f"SELECT word, count(*) AS n FROM ({words_sql(_C, 'review_body')}) GROUP BY 1 ORDER BY n DESC, word"

HEADLINE_WORD_FREQUENCY_SQL = f"SELECT word, count(*) AS n FROM ({words_sql(_C, 'review_headline')}) GROUP BY 1 ORDER BY n DESC, word"

TOP_WORDS_BY_RATING_SQL = f"""
SELECT star_rating, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT star_rating, word, n, row_number() OVER (PARTITION BY star_rating ORDER BY n DESC, word) AS rank
  FROM (SELECT star_rating, word, count(*) AS n FROM ({words_sql(f"(SELECT * FROM {_C} WHERE star_rating BETWEEN 1 AND 5)", 'review_body', 'star_rating')})
        WHERE word <> '' GROUP BY 1, 2))
WHERE rank <= 10
"""

MESSAGE_DECODE_SQL = "SELECT TRY(decode(value)) AS value, CASE WHEN value IS NULL THEN NULL ELSE TRY(decode(value)) IS NOT NULL END AS valid_utf8 FROM review_messages"

_FLAG_OK = "coalesce({c} IN ('Y', 'N'), false)"
REVIEW_VALIDATION_SQL = f"""
SELECT partition_id, msg_offset, rule FROM (
  SELECT partition_id, msg_offset, unnest([
    CASE WHEN review_id IS NULL OR review_id = '' THEN 'missing_review_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END,
    CASE WHEN helpful_votes > total_votes THEN 'votes' END,
    CASE WHEN NOT {_FLAG_OK.format(c='vine')} OR NOT {_FLAG_OK.format(c='verified_purchase')} THEN 'flag' END
  ]) AS rule FROM {_P} WHERE parse_ok)
WHERE rule IS NOT NULL
"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT partition_id, min(msg_offset) AS first_offset, count(*) AS n_copies
FROM review_messages GROUP BY partition_id, msg_key, value, msg_ts HAVING count(*) >= 2
"""

CATEGORY_PARTITION_CHECK_SQL = f"SELECT product_category, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_partitions FROM {_P} GROUP BY 1"

# Tab-separated review lines: payload text without one trailing line end, split at tabs.
TSV_LINES_SQL = """
SELECT partition_id, msg_offset, CAST(msg_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS msg_ts,
  string_split(regexp_replace(TRY(decode(value)), '\\r?\\n$', ''), chr(9)) AS f
FROM review_lines
"""

TSV_JSON_CONSISTENCY_SQL = f"""
WITH j AS (SELECT review_id, CAST(customer_id AS VARCHAR) AS customer_id, product_id, CAST(star_rating AS VARCHAR) AS star_rating,
                  CAST(helpful_votes AS VARCHAR) AS helpful_votes, CAST(total_votes AS VARCHAR) AS total_votes FROM {_C}),
t AS (SELECT nullif(f[3], '') AS review_id, nullif(f[2], '') AS customer_id, nullif(f[4], '') AS product_id,
             nullif(f[8], '') AS star_rating, nullif(f[9], '') AS helpful_votes, nullif(f[10], '') AS total_votes
      FROM ({TSV_LINES_SQL}) WHERE nullif(f[3], '') IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY nullif(f[3], '') ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1),
pairs AS (SELECT j.review_id, unnest([
    {{'field': 'customer_id', 'json_value': j.customer_id, 'tsv_value': t.customer_id}},
    {{'field': 'product_id', 'json_value': j.product_id, 'tsv_value': t.product_id}},
    {{'field': 'star_rating', 'json_value': j.star_rating, 'tsv_value': t.star_rating}},
    {{'field': 'helpful_votes', 'json_value': j.helpful_votes, 'tsv_value': t.helpful_votes}},
    {{'field': 'total_votes', 'json_value': j.total_votes, 'tsv_value': t.total_votes}}]) AS d
  FROM j JOIN t ON j.review_id = t.review_id)
SELECT review_id, d.field, d.json_value, d.tsv_value FROM pairs WHERE d.json_value IS DISTINCT FROM d.tsv_value
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, partition_id, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
  max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
  CAST(min(msg_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_ts, CAST(max(msg_ts) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_ts,
  count(*) FILTER (WHERE value IS NULL) AS n_tombstones
FROM review_messages GROUP BY 1, 2
"""

REVIEW_EDIT_HISTORY_SQL = f"""
SELECT review_id, n_versions, n_messages, first_ts, last_ts, f.h AS first_helpful_votes, f.t AS first_total_votes, l.h AS helpful_votes, l.t AS total_votes
FROM (SELECT review_id, count(DISTINCT msg_ts) AS n_versions, count(*) AS n_messages, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
        arg_min({{'h': helpful_votes, 't': total_votes}}, (msg_ts, partition_id, msg_offset)) AS f,
        arg_max({{'h': helpful_votes, 't': total_votes}}, (msg_ts, partition_id, msg_offset)) AS l
      FROM {_P} WHERE parse_ok AND review_id IS NOT NULL GROUP BY review_id HAVING count(DISTINCT msg_ts) > 1)
"""

_FIELDS = """marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category, star_rating, helpful_votes,
  total_votes, vine, verified_purchase, review_headline, review_body, review_date"""


def _line_integer(i: int, kind: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS {kind}) END"


# The newest version of every review over both topics.
REVIEW_MASTER_TABLE_SQL = f"""
SELECT {_FIELDS}, msg_ts AS updated_at, source FROM (
  SELECT {_FIELDS}, msg_ts, partition_id, msg_offset, 'json' AS source FROM {_P} WHERE parse_ok
  UNION ALL
  SELECT nullif(f[1], ''), {_line_integer(2, "BIGINT")}, nullif(f[3], ''), nullif(f[4], ''), {_line_integer(5, "INTEGER")}, nullif(f[6], ''),
    nullif(f[7], ''), {_line_integer(8, "INTEGER")}, {_line_integer(9, "INTEGER")}, {_line_integer(10, "INTEGER")}, nullif(f[11], ''),
    nullif(f[12], ''), nullif(f[13], ''), nullif(f[14], ''),
    CASE WHEN regexp_full_match(f[15], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_CAST(f[15] AS DATE) AS TIMESTAMP) END,
    msg_ts, partition_id, msg_offset, 'tsv'
  FROM ({TSV_LINES_SQL}) WHERE len(f) >= 15)
WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY msg_ts DESC, source, partition_id DESC, msg_offset DESC) = 1
"""

_KEPT = ", ".join(f"{{'field': '{name.strip()}', 'kept': {name.strip()} IS NOT NULL}}" for name in _FIELDS.split(","))

# Fields by JSON type, from each payload's own keys and the declared fields it lacks.
REVIEW_FIELD_TYPES_SQL = f"""
WITH p AS (SELECT *, CAST(decode(value) AS JSON) AS js, [{_KEPT}] AS declared FROM {_P} WHERE parse_ok),
present AS (SELECT *, unnest(json_keys(js)) AS field FROM p),
typed AS (SELECT msg_ts, field, json_type(js, '$."' || field || '"') AS kind,
            coalesce(list_filter(declared, lambda d: d.field = present.field)[1].kept, false) AS kept FROM present
          UNION ALL
          SELECT msg_ts, d.field, 'missing', true FROM (SELECT msg_ts, js, unnest(declared) AS d FROM p) WHERE NOT list_contains(json_keys(js), d.field))
SELECT field, CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
  count(*) AS n_messages, count(*) FILTER (WHERE kind <> 'NULL' AND NOT kept) AS n_lost, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM typed GROUP BY 1, 2
"""
