WITH {{ctes}}
SELECT event_timestamp, page_id,
  (row_number() OVER (ORDER BY event_timestamp, page_id NULLS FIRST) - 1)::BIGINT AS counts_row
FROM counts
