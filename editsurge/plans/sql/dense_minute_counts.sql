WITH {{ctes}},
cells AS (
  SELECT DISTINCT page_title, event_timestamp FROM hot
  WHERE page_title IS NOT NULL
    AND event_timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND event_timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
)
SELECT c.page_title, c.event_timestamp, r.i::INTEGER AS minute, coalesce(m.edits, 0)::BIGINT AS edits
FROM cells c CROSS JOIN range(60) r(i)
LEFT JOIN mins m ON m.page_title = c.page_title AND m.event_timestamp = c.event_timestamp AND m.minute = r.i
