WITH {{ctes}}
SELECT revision_id, event_timestamp, page_title FROM month
WHERE page_title IN (SELECT page_title FROM targets WHERE page_title IS NOT NULL)
