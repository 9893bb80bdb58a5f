"""DuckDB statements that state what the tag-set reports return (match code ``aa``)."""

TAG_MEMBER_FLAG_SQL = """
SELECT tag_set_id, CASE WHEN column_match IS NULL THEN NULL
  WHEN list_contains(column_match, 'aa') THEN true
  WHEN list_count(column_match) < len(column_match) THEN NULL
  ELSE false END AS has_item
FROM tag_sets
"""

TAG_TYPE_WHEN_MEMBER_SQL = """
SELECT tag_set_id, CASE WHEN coalesce(list_contains(column_match, 'aa'), false) THEN parameter_type ELSE 'not found' END AS output
FROM tag_sets
"""

TAG_CODES_EXPLODE_SQL = """
SELECT tag_set_id, CAST(generate_subscripts(codes, 1) - 1 AS INTEGER) AS pos, unnest(codes) AS code FROM tag_sets
"""

TAG_MATCH_COUNTS_SQL = """
SELECT parameter_type, count(*) AS n_sets, count(*) FILTER (WHERE coalesce(list_contains(column_match, 'aa'), false)) AS n_match
FROM tag_sets GROUP BY 1
"""

TAG_CODE_REPEATS_SQL = """
SELECT tag_set_id, code, CAST(count(*) AS INTEGER) AS n, CAST(min(pos) AS INTEGER) AS first_pos
FROM (SELECT line, tag_set_id, generate_subscripts(codes, 1) - 1 AS pos, unnest(codes) AS code
      FROM (SELECT row_number() OVER () AS line, tag_set_id, codes FROM tag_sets))
GROUP BY line, tag_set_id, code
"""
