WITH {{ctes}},
pages AS (SELECT DISTINCT page_title FROM pha WHERE page_title IN (SELECT page_title FROM targets))
SELECT p.page_title, h.event_timestamp,
  coalesce(a.rev_cnt, 0)::BIGINT AS rev_cnt, coalesce(a.user_cnt, 0)::BIGINT AS user_cnt,
  coalesce(a.max_cnt_user, 0)::BIGINT AS max_cnt_user, coalesce(a.user_ent, 0.0) AS user_ent,
  coalesce(a.revert_cnt, 0)::BIGINT AS revert_cnt, coalesce(a.perm_cnt, 0)::BIGINT AS perm_cnt,
  coalesce(a.minor_cnt, 0)::BIGINT AS minor_cnt, coalesce(a.mob_edits, 0)::BIGINT AS mob_edits,
  coalesce(a.web_mob_edits, 0)::BIGINT AS web_mob_edits,
  coalesce(a.rev_diff_bytes_total, 0)::BIGINT AS rev_diff_bytes_total,
  coalesce(a.rev_bytes_total, 0)::BIGINT AS rev_bytes_total
FROM pages p CROSS JOIN hours h
LEFT JOIN pha a ON a.page_title = p.page_title AND a.event_timestamp = h.event_timestamp
