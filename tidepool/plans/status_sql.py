"""DuckDB statements that state what the event-feed reports return."""

# Lines that are JSON objects, with the valid id, the string publishedAt and its date.
EVENTS_SQL = """
SELECT value AS line,
  CASE WHEN json_type(js, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(js->>'$.id' AS BIGINT)
       WHEN json_type(js, '$.id') = 'VARCHAR' AND regexp_full_match(js->>'$.id', '[0-9]+') THEN TRY_CAST(js->>'$.id' AS BIGINT) END AS id,
  CASE WHEN json_type(js, '$.publishedAt') = 'VARCHAR' THEN js->>'$.publishedAt' END AS published_raw,
  CASE WHEN json_type(js, '$.publishedAt') = 'VARCHAR' AND regexp_full_match(js->>'$.publishedAt', '[0-9]{8}')
       THEN CAST(TRY(strptime(js->>'$.publishedAt', '%Y%m%d')) AS DATE) END AS published_date,
  js->>'$.data.status' AS status, js->>'$.data.amount' AS amount, js->>'$.data.createdAt' AS created_at
FROM (SELECT value, CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT' THEN CAST(value AS JSON) END AS js FROM status_events)
WHERE js IS NOT NULL
"""

KEPT_EVENTS_SQL = f"""
SELECT * FROM ({EVENTS_SQL}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_date DESC NULLS LAST, line DESC) = 1
"""

STATUS_LATEST_PER_ID_SQL = f"SELECT id, status, amount, published_date FROM ({KEPT_EVENTS_SQL})"

STATUS_PUBLISHED_DATES_SQL = f"SELECT DISTINCT published_raw, published_date FROM ({EVENTS_SQL}) WHERE published_raw IS NOT NULL"

STATUS_AMOUNT_BY_STATUS_SQL = f"""
SELECT lower(trim(status)) AS status,
  CASE WHEN regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(created_at AS DATE) END AS created_day,
  count(*) AS n_events, CAST(sum(TRY_CAST(amount AS DECIMAL(20, 2))) AS DECIMAL(20, 2)) AS total_amount
FROM ({KEPT_EVENTS_SQL}) GROUP BY 1, 2
"""

STATUS_EVENTS_FLATTEN_SQL = """
SELECT js->>'$.data.amount' AS amount, js->>'$.data.createdAt' AS createdAt, js->>'$.data.note' AS note,
  js->>'$.data.percentage' AS percentage, js->>'$.data.status' AS status
FROM (SELECT CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT' THEN CAST(value AS JSON) END AS js
      FROM status_events WHERE trim(value, ' ' || chr(9) || chr(13) || chr(10)) <> '')
"""
