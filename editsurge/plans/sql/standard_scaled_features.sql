{{scaled}},
stats AS (
  SELECT
    avg(num_pages_cur) AS m_num_pages_cur, CASE WHEN coalesce(stddev_pop(num_pages_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(num_pages_cur) END AS s_num_pages_cur,
    avg(page_ent_cur) AS m_page_ent_cur, CASE WHEN coalesce(stddev_pop(page_ent_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(page_ent_cur) END AS s_page_ent_cur,
    avg(rev_vol_cur) AS m_rev_vol_cur, CASE WHEN coalesce(stddev_pop(rev_vol_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(rev_vol_cur) END AS s_rev_vol_cur,
    avg(avg_rev_per_page_cur) AS m_avg_rev_per_page_cur, CASE WHEN coalesce(stddev_pop(avg_rev_per_page_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(avg_rev_per_page_cur) END AS s_avg_rev_per_page_cur,
    avg(rev_cnt_cur) AS m_rev_cnt_cur, CASE WHEN coalesce(stddev_pop(rev_cnt_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(rev_cnt_cur) END AS s_rev_cnt_cur,
    avg(user_count_cur) AS m_user_count_cur, CASE WHEN coalesce(stddev_pop(user_count_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(user_count_cur) END AS s_user_count_cur,
    avg(user_ent_cur) AS m_user_ent_cur, CASE WHEN coalesce(stddev_pop(user_ent_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(user_ent_cur) END AS s_user_ent_cur,
    avg(max_user_edits_cur) AS m_max_user_edits_cur, CASE WHEN coalesce(stddev_pop(max_user_edits_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(max_user_edits_cur) END AS s_max_user_edits_cur,
    avg(perm_revs_pct) AS m_perm_revs_pct, CASE WHEN coalesce(stddev_pop(perm_revs_pct), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(perm_revs_pct) END AS s_perm_revs_pct,
    avg(revert_revs_pct) AS m_revert_revs_pct, CASE WHEN coalesce(stddev_pop(revert_revs_pct), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(revert_revs_pct) END AS s_revert_revs_pct,
    avg(minor_revs_pct) AS m_minor_revs_pct, CASE WHEN coalesce(stddev_pop(minor_revs_pct), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(minor_revs_pct) END AS s_minor_revs_pct,
    avg(web_mob_revs_pct) AS m_web_mob_revs_pct, CASE WHEN coalesce(stddev_pop(web_mob_revs_pct), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(web_mob_revs_pct) END AS s_web_mob_revs_pct,
    avg(mob_revs_pct) AS m_mob_revs_pct, CASE WHEN coalesce(stddev_pop(mob_revs_pct), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(mob_revs_pct) END AS s_mob_revs_pct,
    avg(rev_diff_avg_bytes) AS m_rev_diff_avg_bytes, CASE WHEN coalesce(stddev_pop(rev_diff_avg_bytes), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(rev_diff_avg_bytes) END AS s_rev_diff_avg_bytes,
    avg(rev_avg_bytes_tot) AS m_rev_avg_bytes_tot, CASE WHEN coalesce(stddev_pop(rev_avg_bytes_tot), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(rev_avg_bytes_tot) END AS s_rev_avg_bytes_tot,
    avg(page_share_cur) AS m_page_share_cur, CASE WHEN coalesce(stddev_pop(page_share_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(page_share_cur) END AS s_page_share_cur,
    avg(cur_yr_in_title) AS m_cur_yr_in_title, CASE WHEN coalesce(stddev_pop(cur_yr_in_title), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(cur_yr_in_title) END AS s_cur_yr_in_title,
    avg(ema_count_mean) AS m_ema_count_mean, CASE WHEN coalesce(stddev_pop(ema_count_mean), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(ema_count_mean) END AS s_ema_count_mean,
    avg(ema_count_var) AS m_ema_count_var, CASE WHEN coalesce(stddev_pop(ema_count_var), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(ema_count_var) END AS s_ema_count_var,
    avg(count_1hr_slope) AS m_count_1hr_slope, CASE WHEN coalesce(stddev_pop(count_1hr_slope), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(count_1hr_slope) END AS s_count_1hr_slope,
    avg(count_2hr_slope) AS m_count_2hr_slope, CASE WHEN coalesce(stddev_pop(count_2hr_slope), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(count_2hr_slope) END AS s_count_2hr_slope,
    avg(count_3hr_slope) AS m_count_3hr_slope, CASE WHEN coalesce(stddev_pop(count_3hr_slope), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(count_3hr_slope) END AS s_count_3hr_slope,
    avg(count_1hr_lag) AS m_count_1hr_lag, CASE WHEN coalesce(stddev_pop(count_1hr_lag), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(count_1hr_lag) END AS s_count_1hr_lag,
    avg(count_2hr_lag) AS m_count_2hr_lag, CASE WHEN coalesce(stddev_pop(count_2hr_lag), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(count_2hr_lag) END AS s_count_2hr_lag,
    avg(count_3hr_lag) AS m_count_3hr_lag, CASE WHEN coalesce(stddev_pop(count_3hr_lag), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(count_3hr_lag) END AS s_count_3hr_lag,
    avg(roll_count_mean) AS m_roll_count_mean, CASE WHEN coalesce(stddev_pop(roll_count_mean), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(roll_count_mean) END AS s_roll_count_mean,
    avg(roll_count_var) AS m_roll_count_var, CASE WHEN coalesce(stddev_pop(roll_count_var), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(roll_count_var) END AS s_roll_count_var,
    avg(roll_count_skew) AS m_roll_count_skew, CASE WHEN coalesce(stddev_pop(roll_count_skew), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(roll_count_skew) END AS s_roll_count_skew,
    avg(roll_count_kurt) AS m_roll_count_kurt, CASE WHEN coalesce(stddev_pop(roll_count_kurt), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(roll_count_kurt) END AS s_roll_count_kurt,
    avg(roll_user_ent_mean) AS m_roll_user_ent_mean, CASE WHEN coalesce(stddev_pop(roll_user_ent_mean), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(roll_user_ent_mean) END AS s_roll_user_ent_mean,
    avg(roll_user_count_mean) AS m_roll_user_count_mean, CASE WHEN coalesce(stddev_pop(roll_user_count_mean), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(roll_user_count_mean) END AS s_roll_user_count_mean,
    avg(roll_revert_count_mean) AS m_roll_revert_count_mean, CASE WHEN coalesce(stddev_pop(roll_revert_count_mean), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(roll_revert_count_mean) END AS s_roll_revert_count_mean,
    avg(max_burst_cur) AS m_max_burst_cur, CASE WHEN coalesce(stddev_pop(max_burst_cur), 0) < 2.220446049250313e-15 THEN 1.0 ELSE stddev_pop(max_burst_cur) END AS s_max_burst_cur
  FROM rows WHERE split = 'train'
)
SELECT r.sheet_row,
  (r.num_pages_cur - s.m_num_pages_cur) / s.s_num_pages_cur AS num_pages_cur,
  (r.page_ent_cur - s.m_page_ent_cur) / s.s_page_ent_cur AS page_ent_cur,
  (r.rev_vol_cur - s.m_rev_vol_cur) / s.s_rev_vol_cur AS rev_vol_cur,
  (r.avg_rev_per_page_cur - s.m_avg_rev_per_page_cur) / s.s_avg_rev_per_page_cur AS avg_rev_per_page_cur,
  (r.rev_cnt_cur - s.m_rev_cnt_cur) / s.s_rev_cnt_cur AS rev_cnt_cur,
  (r.user_count_cur - s.m_user_count_cur) / s.s_user_count_cur AS user_count_cur,
  (r.user_ent_cur - s.m_user_ent_cur) / s.s_user_ent_cur AS user_ent_cur,
  (r.max_user_edits_cur - s.m_max_user_edits_cur) / s.s_max_user_edits_cur AS max_user_edits_cur,
  (r.perm_revs_pct - s.m_perm_revs_pct) / s.s_perm_revs_pct AS perm_revs_pct,
  (r.revert_revs_pct - s.m_revert_revs_pct) / s.s_revert_revs_pct AS revert_revs_pct,
  (r.minor_revs_pct - s.m_minor_revs_pct) / s.s_minor_revs_pct AS minor_revs_pct,
  (r.web_mob_revs_pct - s.m_web_mob_revs_pct) / s.s_web_mob_revs_pct AS web_mob_revs_pct,
  (r.mob_revs_pct - s.m_mob_revs_pct) / s.s_mob_revs_pct AS mob_revs_pct,
  (r.rev_diff_avg_bytes - s.m_rev_diff_avg_bytes) / s.s_rev_diff_avg_bytes AS rev_diff_avg_bytes,
  (r.rev_avg_bytes_tot - s.m_rev_avg_bytes_tot) / s.s_rev_avg_bytes_tot AS rev_avg_bytes_tot,
  (r.page_share_cur - s.m_page_share_cur) / s.s_page_share_cur AS page_share_cur,
  (r.cur_yr_in_title - s.m_cur_yr_in_title) / s.s_cur_yr_in_title AS cur_yr_in_title,
  (r.ema_count_mean - s.m_ema_count_mean) / s.s_ema_count_mean AS ema_count_mean,
  (r.ema_count_var - s.m_ema_count_var) / s.s_ema_count_var AS ema_count_var,
  (r.count_1hr_slope - s.m_count_1hr_slope) / s.s_count_1hr_slope AS count_1hr_slope,
  (r.count_2hr_slope - s.m_count_2hr_slope) / s.s_count_2hr_slope AS count_2hr_slope,
  (r.count_3hr_slope - s.m_count_3hr_slope) / s.s_count_3hr_slope AS count_3hr_slope,
  (r.count_1hr_lag - s.m_count_1hr_lag) / s.s_count_1hr_lag AS count_1hr_lag,
  (r.count_2hr_lag - s.m_count_2hr_lag) / s.s_count_2hr_lag AS count_2hr_lag,
  (r.count_3hr_lag - s.m_count_3hr_lag) / s.s_count_3hr_lag AS count_3hr_lag,
  (r.roll_count_mean - s.m_roll_count_mean) / s.s_roll_count_mean AS roll_count_mean,
  (r.roll_count_var - s.m_roll_count_var) / s.s_roll_count_var AS roll_count_var,
  (r.roll_count_skew - s.m_roll_count_skew) / s.s_roll_count_skew AS roll_count_skew,
  (r.roll_count_kurt - s.m_roll_count_kurt) / s.s_roll_count_kurt AS roll_count_kurt,
  (r.roll_user_ent_mean - s.m_roll_user_ent_mean) / s.s_roll_user_ent_mean AS roll_user_ent_mean,
  (r.roll_user_count_mean - s.m_roll_user_count_mean) / s.s_roll_user_count_mean AS roll_user_count_mean,
  (r.roll_revert_count_mean - s.m_roll_revert_count_mean) / s.s_roll_revert_count_mean AS roll_revert_count_mean,
  (r.max_burst_cur - s.m_max_burst_cur) / s.s_max_burst_cur AS max_burst_cur
FROM rows r CROSS JOIN stats s
