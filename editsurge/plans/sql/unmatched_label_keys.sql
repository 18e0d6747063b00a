WITH {{ctes}}
SELECT t.sheet_row, t.event_timestamp, t.page_title, t.label
FROM targets t
WHERE NOT EXISTS (
  SELECT 1 FROM month m
  WHERE m.page_title = t.page_title AND m.event_timestamp >= t.event_timestamp
    AND m.event_timestamp < t.event_timestamp + INTERVAL 1 HOUR
)
