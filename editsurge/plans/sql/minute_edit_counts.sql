WITH {{ctes}}
SELECT page_title, event_timestamp, minute, edits FROM mins
