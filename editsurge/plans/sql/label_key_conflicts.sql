SELECT sheet_version, event_timestamp, page_title, count(*)::BIGINT AS n_rows,
  count(DISTINCT label)::BIGINT AS n_labels, count(DISTINCT label) > 1 AS conflicting
FROM label_sheet
GROUP BY 1, 2, 3
HAVING count(*) >= 2
