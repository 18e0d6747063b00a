WITH {{ctes}}
SELECT sheet_row, event_timestamp, page_title, label, target::INTEGER AS target FROM targets
