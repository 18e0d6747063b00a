{{dump}}
SELECT file_name, count(*)::BIGINT AS lines,
  (count(*) FILTER (WHERE is_empty))::BIGINT AS empty, (count(*) FILTER (WHERE is_short))::BIGINT AS short,
  (count(*) FILTER (WHERE is_long))::BIGINT AS long, (count(*) FILTER (WHERE bad_time))::BIGINT AS bad_time,
  (count(*) FILTER (WHERE bad_id))::BIGINT AS bad_id,
  (count(*) FILTER (WHERE bad_time OR bad_id))::BIGINT AS quarantined
FROM k GROUP BY 1
