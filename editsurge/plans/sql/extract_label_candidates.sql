WITH {{ctes}},
numbered AS (
  SELECT *, (row_number() OVER (ORDER BY event_timestamp, page_id NULLS FIRST) - 1)::BIGINT AS counts_row FROM counts
),
prev AS (
  SELECT event_timestamp, page_title, label, second_class, comment
  FROM label_sheet WHERE sheet_version = 'v2'
  QUALIFY row_number() OVER (PARTITION BY event_timestamp, page_title ORDER BY sheet_row DESC) = 1
)
SELECT n.counts_row, n.event_timestamp, n.page_id, n.page_title, n.revision_count, n.page_is_deleted,
  n.num_unique_users,
  'https://en.wikinet.example/w/index.php?title=' || n.page_title || '&action=history&offset=&limit=500' AS page_url,
  coalesce(p.label, '') AS label, coalesce(p.second_class, '') AS second_class, coalesce(p.comment, '') AS comment
FROM numbered n LEFT JOIN prev p ON p.event_timestamp = n.event_timestamp AND p.page_title = n.page_title
WHERE n.revision_count >= 15 AND n.num_unique_users >= 2
