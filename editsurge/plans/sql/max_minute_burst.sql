WITH {{ctes}}
SELECT a.page_title, a.event_timestamp, max(b.s)::BIGINT AS max_burst_cur
FROM (SELECT DISTINCT page_title, event_timestamp FROM mins) a
JOIN (
  SELECT m.page_title, m.event_timestamp, m.minute,
    (SELECT sum(o.edits) FROM mins o
     WHERE o.page_title = m.page_title AND o.event_timestamp = m.event_timestamp
       AND o.minute BETWEEN m.minute - 9 AND m.minute) AS s
  FROM (SELECT page_title, event_timestamp, i AS minute FROM (SELECT DISTINCT page_title, event_timestamp FROM mins), range(60) r(i)) m
) b USING (page_title, event_timestamp)
GROUP BY 1, 2
