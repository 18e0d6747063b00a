WITH {{ctes}}
SELECT a.event_timestamp, a.page_title,
  a.perm_cnt::DOUBLE / a.rev_cnt AS perm_revs_pct,
  a.revert_cnt::DOUBLE / a.rev_cnt AS revert_revs_pct,
  a.minor_cnt::DOUBLE / a.rev_cnt AS minor_revs_pct,
  a.web_mob_edits::DOUBLE / a.rev_cnt AS web_mob_revs_pct,
  a.mob_edits::DOUBLE / a.rev_cnt AS mob_revs_pct,
  a.rev_diff_bytes_total::DOUBLE / a.rev_cnt AS rev_diff_avg_bytes,
  a.rev_bytes_total::DOUBLE / a.rev_cnt AS rev_avg_bytes_tot,
  a.rev_cnt::DOUBLE / g.rev_vol AS page_share_cur,
  g.rev_vol::DOUBLE / g.num_pages AS avg_rev_per_page_cur
FROM pha a JOIN gha g USING (event_timestamp)
