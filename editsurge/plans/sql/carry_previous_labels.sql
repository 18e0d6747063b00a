WITH {{ctes}},
prev AS (
  SELECT event_timestamp, page_title, arg_max(label, sheet_row) AS label,
    arg_max(second_class, sheet_row) AS second_class, arg_max(comment, sheet_row) AS comment
  FROM (SELECT * FROM label_sheet WHERE sheet_version = 'v2'
        QUALIFY row_number() OVER (PARTITION BY event_timestamp, page_title ORDER BY sheet_row DESC) = 1)
  GROUP BY 1, 2
)
SELECT h.event_timestamp, h.page_id, h.page_title,
  coalesce(p.label, '') AS label, coalesce(p.second_class, '') AS second_class, coalesce(p.comment, '') AS comment
FROM hot h LEFT JOIN prev p ON p.event_timestamp = h.event_timestamp AND p.page_title = h.page_title
