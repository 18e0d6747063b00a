WITH {{ctes}}
SELECT event_timestamp, page_title FROM label_sheet WHERE sheet_version = 'v2' AND page_title IS NOT NULL
INTERSECT
SELECT event_timestamp, page_title FROM hot WHERE page_title IS NOT NULL
