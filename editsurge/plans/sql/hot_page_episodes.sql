WITH {{ctes}},
hot_cells AS (SELECT page_title, event_timestamp, rev_cnt FROM pha WHERE rev_cnt >= 15 AND user_cnt >= 2),
-- An episode starts at a hot hour whose hour before is not hot, and lasts to the next such start.
starts AS (
  SELECT * FROM hot_cells h WHERE NOT EXISTS (
    SELECT 1 FROM hot_cells b WHERE b.page_title = h.page_title AND epoch(b.event_timestamp) = epoch(h.event_timestamp) - 3600)
),
member AS (
  SELECT h.*, (SELECT max(s.event_timestamp) FROM starts s
               WHERE s.page_title = h.page_title AND s.event_timestamp <= h.event_timestamp) AS start_hour
  FROM hot_cells h
)
SELECT page_title, start_hour, max(event_timestamp) AS end_hour, count(*)::BIGINT AS hot_hours, sum(rev_cnt)::BIGINT AS rev_cnt,
  (SELECT count(DISTINCT u."user") FROM puh u JOIN member v USING (page_title, event_timestamp)
   WHERE v.page_title = m.page_title AND v.start_hour = m.start_hour)::BIGINT AS user_cnt,
  arg_max(event_timestamp, (rev_cnt, -epoch(event_timestamp))) AS peak_hour, max(rev_cnt)::BIGINT AS peak_rev_cnt
FROM member m
GROUP BY page_title, start_hour
