{{feeds}},
t AS (
  SELECT feed, CASE WHEN feed = 'recentchange' THEN meta_dt ELSE rev_timestamp END AS et FROM good
)
SELECT feed, (count(*) FILTER (WHERE et >= TIMESTAMPTZ '2026-04-15 07:30:00+00'))::BIGINT AS kept,
  (count(*) FILTER (WHERE NOT coalesce(et >= TIMESTAMPTZ '2026-04-15 07:30:00+00', false)))::BIGINT AS dropped,
  min(et) FILTER (WHERE et >= TIMESTAMPTZ '2026-04-15 07:30:00+00') AS earliest_kept
FROM t GROUP BY 1
