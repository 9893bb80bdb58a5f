"""DuckDB statements that state what the user-store reports return."""

from tidepool.plans.reviews_sql import CURRENT_REVIEWS_SQL, PARSED_REVIEWS_SQL

# Newest f1:mail version of every row key, as text.
USER_MAIL_LATEST_SQL = """
SELECT decode(row_key) AS row_key, decode(arg_max(cell_value, cell_ts)) AS mail
FROM user_cells WHERE family = 'f1' AND qualifier = 'mail' GROUP BY row_key
"""

_KEYS = "SELECT DISTINCT decode(row_key) AS row_key FROM user_cells"

USER_MAIL_DOMAINS_SQL = f"""
SELECT CASE WHEN contains(m, '@') AND list_last(string_split(m, '@')) <> '' THEN lower(list_last(string_split(m, '@'))) END AS domain,
  count(*) AS n_users
FROM (SELECT trim(mail, ' ' || chr(9) || chr(13) || chr(10)) AS m FROM ({USER_MAIL_LATEST_SQL})) GROUP BY 1
"""

CUSTOMER_REVIEW_SUMMARY_SQL = f"""
SELECT c.customer_id, c.n_reviews, c.avg_rating, m.mail
FROM (SELECT customer_id, count(*) AS n_reviews, avg(CASE WHEN star_rating BETWEEN 1 AND 5 THEN star_rating END) AS avg_rating
      FROM ({CURRENT_REVIEWS_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1) c
LEFT JOIN ({USER_MAIL_LATEST_SQL}) m ON CAST(c.customer_id AS VARCHAR) = m.row_key
"""

ENRICHMENT_MISSES_SQL = f"""
SELECT customer_id, count(*) AS n_messages FROM ({PARSED_REVIEWS_SQL}) p
WHERE customer_id IS NULL OR CAST(customer_id AS VARCHAR) NOT IN ({_KEYS})
GROUP BY 1
"""

REVIEWERS_USERS_FULL_JOIN_SQL = f"""
SELECT l.review_customer_id, r.row_key AS store_row_key, l.n_reviews
FROM (SELECT CAST(customer_id AS VARCHAR) AS review_customer_id, count(*) AS n_reviews
      FROM ({PARSED_REVIEWS_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1) l
FULL OUTER JOIN ({_KEYS}) r ON l.review_customer_id = r.row_key
"""

USER_MAIL_LOOKUP_SQL = f"""
SELECT k.customer_id, m.mail
FROM (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id FROM ({PARSED_REVIEWS_SQL}) WHERE customer_id IS NOT NULL) k
JOIN ({_KEYS}) r ON k.customer_id = r.row_key
LEFT JOIN ({USER_MAIL_LATEST_SQL}) m ON k.customer_id = m.row_key
"""

USER_MAIL_QUALITY_SQL = f"""
SELECT row_key, rule FROM (
  SELECT row_key, unnest([
    CASE WHEN length(t) = 0 THEN 'empty' END,
    CASE WHEN length(t) > 0 AND t <> mail THEN 'padded' END,
    CASE WHEN mail <> lower(mail) THEN 'upper_case' END,
    CASE WHEN length(t) > 0 AND (NOT contains(t, '@') OR list_last(string_split(t, '@')) = '') THEN 'no_domain' END,
    CASE WHEN NOT regexp_full_match(row_key, '0|[1-9][0-9]*') THEN 'key_not_decimal' END]) AS rule
  FROM (SELECT row_key, mail, trim(mail, ' ' || chr(9) || chr(13) || chr(10)) AS t FROM ({USER_MAIL_LATEST_SQL})))
WHERE rule IS NOT NULL
"""

_MESSAGE_COLUMNS = """p.partition_id, p.msg_offset, p.msg_ts, p.marketplace, p.customer_id, p.review_id, p.product_id, p.product_parent, p.product_title,
  p.product_category, p.star_rating, p.helpful_votes, p.total_votes, p.vine, p.verified_purchase, p.review_headline, p.review_body, p.review_date"""

REVIEW_ENRICH_AS_OF_SQL = f"""
SELECT {_MESSAGE_COLUMNS}, TRY(decode(v.cell_value)) AS mail, v.since AS mail_since
FROM (SELECT *, CAST(customer_id AS VARCHAR) AS key FROM ({PARSED_REVIEWS_SQL})) p
ASOF LEFT JOIN (SELECT DISTINCT decode(row_key) AS key, CAST(cell_ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS since, cell_value
                FROM user_cells WHERE family = 'f1' AND qualifier = 'mail') v
ON p.key = v.key AND p.msg_ts >= v.since
WHERE p.key IN ({_KEYS})
"""

PRODUCT_CONTACT_LIST_SQL = f"""
SELECT p.product_id, p.customer_id, m.mail
FROM (SELECT DISTINCT product_id, CAST(customer_id AS VARCHAR) AS customer_id FROM ({PARSED_REVIEWS_SQL}) WHERE product_id IS NOT NULL) p
LEFT JOIN ({USER_MAIL_LATEST_SQL}) m ON p.customer_id = m.row_key
WHERE p.customer_id IN ({_KEYS})
"""


def _as_of(name: str) -> str:
    return f"(SELECT arg_max(c.cell_value, c.cell_ts) FROM changes c WHERE c.row_key = t.row_key AND c.qualifier = '{name}' AND c.cell_ts <= t.cell_ts)"


USER_PROFILE_HISTORY_SQL = f"""
WITH changes AS (SELECT DISTINCT row_key, qualifier, cell_ts, cell_value FROM user_cells WHERE family = 'f1' AND qualifier IN ('mail', 'name', 'created')),
  stored AS (
    SELECT row_key, cell_ts, {_as_of("mail")} AS mail, {_as_of("name")} AS name, {_as_of("created")} AS created
    FROM (SELECT DISTINCT row_key, cell_ts FROM changes) t),
  texts AS (SELECT row_key, cell_ts, TRY(decode(mail)) AS mail, TRY(decode(name)) AS name, TRY(decode(created)) AS created FROM stored)
SELECT row_key, cell_ts AS valid_from, lead(cell_ts) OVER (PARTITION BY row_key ORDER BY cell_ts) AS valid_to, mail, name,
  CASE WHEN regexp_full_match(created, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(created AS DATE) END AS created
FROM texts
"""
