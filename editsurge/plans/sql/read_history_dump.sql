{{dump}}
SELECT file_name, line_no, field_count::INTEGER AS field_count,
  nullif(parts[2], '') AS event_entity,
  CAST(ts_text || '+00' AS TIMESTAMPTZ) AS event_timestamp,
  nullif(parts[7], '') AS event_user_text_historical,
  CASE WHEN regexp_matches(pid_text, '^[+-]?\d+$') THEN try_cast(pid_text AS BIGINT) END AS page_id,
  nullif(parts[28], '') AS page_title,
  CASE WHEN regexp_matches(nullif(parts[31], ''), '^[+-]?\d+$') THEN try_cast(parts[31] AS INTEGER) END AS page_namespace,
  CASE WHEN regexp_matches(rid_text, '^[+-]?\d+$') THEN try_cast(rid_text AS BIGINT) END AS revision_id,
  CASE parts[59] WHEN 'true' THEN true WHEN 'false' THEN false END AS revision_minor_edit,
  CASE WHEN regexp_matches(nullif(parts[62], ''), '^[+-]?\d+$') THEN try_cast(parts[62] AS BIGINT) END AS revision_text_bytes,
  CASE WHEN regexp_matches(nullif(parts[63], ''), '^[+-]?\d+$') THEN try_cast(parts[63] AS BIGINT) END AS revision_text_bytes_diff,
  CASE parts[72] WHEN 'true' THEN true WHEN 'false' THEN false END AS revision_is_identity_revert,
  nullif(parts[74], '') AS revision_tags
FROM k WHERE NOT is_empty AND NOT bad_time AND NOT bad_id
