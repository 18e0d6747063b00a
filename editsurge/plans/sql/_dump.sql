WITH s AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS l FROM dump_lines
),
f AS (
  SELECT file_name, line_no, l, CASE WHEN length(l) = 0 THEN 0 ELSE len(string_split(l, chr(9))) END AS field_count,
    string_split(l, chr(9)) AS parts
  FROM s
),
c AS (
  SELECT *,
    nullif(parts[4], '') AS ts_text, nullif(parts[26], '') AS pid_text, nullif(parts[57], '') AS rid_text
  FROM f
),
k AS (
  SELECT *,
    field_count = 0 AS is_empty,
    field_count > 0 AND field_count < 74 AS is_short,
    field_count > 74 AS is_long,
    field_count > 0 AND NOT coalesce(regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
      AND try_cast(ts_text AS TIMESTAMP) IS NOT NULL, false) AS bad_time,
    field_count > 0 AND NOT (
      (pid_text IS NULL OR (regexp_matches(pid_text, '^[+-]?\d+$') AND try_cast(pid_text AS BIGINT) IS NOT NULL))
      AND (rid_text IS NULL OR (regexp_matches(rid_text, '^[+-]?\d+$') AND try_cast(rid_text AS BIGINT) IS NOT NULL))) AS bad_id
  FROM c
)
