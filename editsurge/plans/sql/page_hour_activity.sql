WITH {{ctes}}
SELECT event_timestamp, page_title, rev_cnt, user_cnt, max_cnt_user, user_ent, perm_cnt, revert_cnt, minor_cnt,
  mob_edits, web_mob_edits, rev_diff_bytes_total, rev_bytes_total
FROM pha
