{{feeds}}
SELECT f.page_title, coalesce(m.title, replace(f.page_title, '_', ' ')) AS title, m.description, m.thumbnail,
  'https://en.wikinet.example/wiki/' || f.page_title AS url,
  strftime(f.event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00:00' AS event_timestamp
FROM lfirst f LEFT JOIN page_meta m ON m.page_title = f.page_title
