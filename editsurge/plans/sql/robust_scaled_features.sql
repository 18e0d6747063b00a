{{scaled}},
stats AS (
  SELECT
    quantile_cont(num_pages_cur, 0.5) AS m_num_pages_cur, CASE WHEN abs(quantile_cont(num_pages_cur, 0.75) - quantile_cont(num_pages_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(num_pages_cur, 0.75)), abs(quantile_cont(num_pages_cur, 0.25))) THEN 1.0 ELSE quantile_cont(num_pages_cur, 0.75) - quantile_cont(num_pages_cur, 0.25) END AS s_num_pages_cur,
    quantile_cont(page_ent_cur, 0.5) AS m_page_ent_cur, CASE WHEN abs(quantile_cont(page_ent_cur, 0.75) - quantile_cont(page_ent_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(page_ent_cur, 0.75)), abs(quantile_cont(page_ent_cur, 0.25))) THEN 1.0 ELSE quantile_cont(page_ent_cur, 0.75) - quantile_cont(page_ent_cur, 0.25) END AS s_page_ent_cur,
    quantile_cont(rev_vol_cur, 0.5) AS m_rev_vol_cur, CASE WHEN abs(quantile_cont(rev_vol_cur, 0.75) - quantile_cont(rev_vol_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(rev_vol_cur, 0.75)), abs(quantile_cont(rev_vol_cur, 0.25))) THEN 1.0 ELSE quantile_cont(rev_vol_cur, 0.75) - quantile_cont(rev_vol_cur, 0.25) END AS s_rev_vol_cur,
    quantile_cont(avg_rev_per_page_cur, 0.5) AS m_avg_rev_per_page_cur, CASE WHEN abs(quantile_cont(avg_rev_per_page_cur, 0.75) - quantile_cont(avg_rev_per_page_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(avg_rev_per_page_cur, 0.75)), abs(quantile_cont(avg_rev_per_page_cur, 0.25))) THEN 1.0 ELSE quantile_cont(avg_rev_per_page_cur, 0.75) - quantile_cont(avg_rev_per_page_cur, 0.25) END AS s_avg_rev_per_page_cur,
    quantile_cont(rev_cnt_cur, 0.5) AS m_rev_cnt_cur, CASE WHEN abs(quantile_cont(rev_cnt_cur, 0.75) - quantile_cont(rev_cnt_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(rev_cnt_cur, 0.75)), abs(quantile_cont(rev_cnt_cur, 0.25))) THEN 1.0 ELSE quantile_cont(rev_cnt_cur, 0.75) - quantile_cont(rev_cnt_cur, 0.25) END AS s_rev_cnt_cur,
    quantile_cont(user_count_cur, 0.5) AS m_user_count_cur, CASE WHEN abs(quantile_cont(user_count_cur, 0.75) - quantile_cont(user_count_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(user_count_cur, 0.75)), abs(quantile_cont(user_count_cur, 0.25))) THEN 1.0 ELSE quantile_cont(user_count_cur, 0.75) - quantile_cont(user_count_cur, 0.25) END AS s_user_count_cur,
    quantile_cont(user_ent_cur, 0.5) AS m_user_ent_cur, CASE WHEN abs(quantile_cont(user_ent_cur, 0.75) - quantile_cont(user_ent_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(user_ent_cur, 0.75)), abs(quantile_cont(user_ent_cur, 0.25))) THEN 1.0 ELSE quantile_cont(user_ent_cur, 0.75) - quantile_cont(user_ent_cur, 0.25) END AS s_user_ent_cur,
    quantile_cont(max_user_edits_cur, 0.5) AS m_max_user_edits_cur, CASE WHEN abs(quantile_cont(max_user_edits_cur, 0.75) - quantile_cont(max_user_edits_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(max_user_edits_cur, 0.75)), abs(quantile_cont(max_user_edits_cur, 0.25))) THEN 1.0 ELSE quantile_cont(max_user_edits_cur, 0.75) - quantile_cont(max_user_edits_cur, 0.25) END AS s_max_user_edits_cur,
    quantile_cont(perm_revs_pct, 0.5) AS m_perm_revs_pct, CASE WHEN abs(quantile_cont(perm_revs_pct, 0.75) - quantile_cont(perm_revs_pct, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(perm_revs_pct, 0.75)), abs(quantile_cont(perm_revs_pct, 0.25))) THEN 1.0 ELSE quantile_cont(perm_revs_pct, 0.75) - quantile_cont(perm_revs_pct, 0.25) END AS s_perm_revs_pct,
    quantile_cont(revert_revs_pct, 0.5) AS m_revert_revs_pct, CASE WHEN abs(quantile_cont(revert_revs_pct, 0.75) - quantile_cont(revert_revs_pct, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(revert_revs_pct, 0.75)), abs(quantile_cont(revert_revs_pct, 0.25))) THEN 1.0 ELSE quantile_cont(revert_revs_pct, 0.75) - quantile_cont(revert_revs_pct, 0.25) END AS s_revert_revs_pct,
    quantile_cont(minor_revs_pct, 0.5) AS m_minor_revs_pct, CASE WHEN abs(quantile_cont(minor_revs_pct, 0.75) - quantile_cont(minor_revs_pct, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(minor_revs_pct, 0.75)), abs(quantile_cont(minor_revs_pct, 0.25))) THEN 1.0 ELSE quantile_cont(minor_revs_pct, 0.75) - quantile_cont(minor_revs_pct, 0.25) END AS s_minor_revs_pct,
    quantile_cont(web_mob_revs_pct, 0.5) AS m_web_mob_revs_pct, CASE WHEN abs(quantile_cont(web_mob_revs_pct, 0.75) - quantile_cont(web_mob_revs_pct, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(web_mob_revs_pct, 0.75)), abs(quantile_cont(web_mob_revs_pct, 0.25))) THEN 1.0 ELSE quantile_cont(web_mob_revs_pct, 0.75) - quantile_cont(web_mob_revs_pct, 0.25) END AS s_web_mob_revs_pct,
    quantile_cont(mob_revs_pct, 0.5) AS m_mob_revs_pct, CASE WHEN abs(quantile_cont(mob_revs_pct, 0.75) - quantile_cont(mob_revs_pct, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(mob_revs_pct, 0.75)), abs(quantile_cont(mob_revs_pct, 0.25))) THEN 1.0 ELSE quantile_cont(mob_revs_pct, 0.75) - quantile_cont(mob_revs_pct, 0.25) END AS s_mob_revs_pct,
    quantile_cont(rev_diff_avg_bytes, 0.5) AS m_rev_diff_avg_bytes, CASE WHEN abs(quantile_cont(rev_diff_avg_bytes, 0.75) - quantile_cont(rev_diff_avg_bytes, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(rev_diff_avg_bytes, 0.75)), abs(quantile_cont(rev_diff_avg_bytes, 0.25))) THEN 1.0 ELSE quantile_cont(rev_diff_avg_bytes, 0.75) - quantile_cont(rev_diff_avg_bytes, 0.25) END AS s_rev_diff_avg_bytes,
    quantile_cont(rev_avg_bytes_tot, 0.5) AS m_rev_avg_bytes_tot, CASE WHEN abs(quantile_cont(rev_avg_bytes_tot, 0.75) - quantile_cont(rev_avg_bytes_tot, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(rev_avg_bytes_tot, 0.75)), abs(quantile_cont(rev_avg_bytes_tot, 0.25))) THEN 1.0 ELSE quantile_cont(rev_avg_bytes_tot, 0.75) - quantile_cont(rev_avg_bytes_tot, 0.25) END AS s_rev_avg_bytes_tot,
    quantile_cont(page_share_cur, 0.5) AS m_page_share_cur, CASE WHEN abs(quantile_cont(page_share_cur, 0.75) - quantile_cont(page_share_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(page_share_cur, 0.75)), abs(quantile_cont(page_share_cur, 0.25))) THEN 1.0 ELSE quantile_cont(page_share_cur, 0.75) - quantile_cont(page_share_cur, 0.25) END AS s_page_share_cur,
    quantile_cont(cur_yr_in_title, 0.5) AS m_cur_yr_in_title, CASE WHEN abs(quantile_cont(cur_yr_in_title, 0.75) - quantile_cont(cur_yr_in_title, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(cur_yr_in_title, 0.75)), abs(quantile_cont(cur_yr_in_title, 0.25))) THEN 1.0 ELSE quantile_cont(cur_yr_in_title, 0.75) - quantile_cont(cur_yr_in_title, 0.25) END AS s_cur_yr_in_title,
    quantile_cont(ema_count_mean, 0.5) AS m_ema_count_mean, CASE WHEN abs(quantile_cont(ema_count_mean, 0.75) - quantile_cont(ema_count_mean, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(ema_count_mean, 0.75)), abs(quantile_cont(ema_count_mean, 0.25))) THEN 1.0 ELSE quantile_cont(ema_count_mean, 0.75) - quantile_cont(ema_count_mean, 0.25) END AS s_ema_count_mean,
    quantile_cont(ema_count_var, 0.5) AS m_ema_count_var, CASE WHEN abs(quantile_cont(ema_count_var, 0.75) - quantile_cont(ema_count_var, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(ema_count_var, 0.75)), abs(quantile_cont(ema_count_var, 0.25))) THEN 1.0 ELSE quantile_cont(ema_count_var, 0.75) - quantile_cont(ema_count_var, 0.25) END AS s_ema_count_var,
    quantile_cont(count_1hr_slope, 0.5) AS m_count_1hr_slope, CASE WHEN abs(quantile_cont(count_1hr_slope, 0.75) - quantile_cont(count_1hr_slope, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(count_1hr_slope, 0.75)), abs(quantile_cont(count_1hr_slope, 0.25))) THEN 1.0 ELSE quantile_cont(count_1hr_slope, 0.75) - quantile_cont(count_1hr_slope, 0.25) END AS s_count_1hr_slope,
    quantile_cont(count_2hr_slope, 0.5) AS m_count_2hr_slope, CASE WHEN abs(quantile_cont(count_2hr_slope, 0.75) - quantile_cont(count_2hr_slope, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(count_2hr_slope, 0.75)), abs(quantile_cont(count_2hr_slope, 0.25))) THEN 1.0 ELSE quantile_cont(count_2hr_slope, 0.75) - quantile_cont(count_2hr_slope, 0.25) END AS s_count_2hr_slope,
    quantile_cont(count_3hr_slope, 0.5) AS m_count_3hr_slope, CASE WHEN abs(quantile_cont(count_3hr_slope, 0.75) - quantile_cont(count_3hr_slope, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(count_3hr_slope, 0.75)), abs(quantile_cont(count_3hr_slope, 0.25))) THEN 1.0 ELSE quantile_cont(count_3hr_slope, 0.75) - quantile_cont(count_3hr_slope, 0.25) END AS s_count_3hr_slope,
    quantile_cont(count_1hr_lag, 0.5) AS m_count_1hr_lag, CASE WHEN abs(quantile_cont(count_1hr_lag, 0.75) - quantile_cont(count_1hr_lag, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(count_1hr_lag, 0.75)), abs(quantile_cont(count_1hr_lag, 0.25))) THEN 1.0 ELSE quantile_cont(count_1hr_lag, 0.75) - quantile_cont(count_1hr_lag, 0.25) END AS s_count_1hr_lag,
    quantile_cont(count_2hr_lag, 0.5) AS m_count_2hr_lag, CASE WHEN abs(quantile_cont(count_2hr_lag, 0.75) - quantile_cont(count_2hr_lag, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(count_2hr_lag, 0.75)), abs(quantile_cont(count_2hr_lag, 0.25))) THEN 1.0 ELSE quantile_cont(count_2hr_lag, 0.75) - quantile_cont(count_2hr_lag, 0.25) END AS s_count_2hr_lag,
    quantile_cont(count_3hr_lag, 0.5) AS m_count_3hr_lag, CASE WHEN abs(quantile_cont(count_3hr_lag, 0.75) - quantile_cont(count_3hr_lag, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(count_3hr_lag, 0.75)), abs(quantile_cont(count_3hr_lag, 0.25))) THEN 1.0 ELSE quantile_cont(count_3hr_lag, 0.75) - quantile_cont(count_3hr_lag, 0.25) END AS s_count_3hr_lag,
    quantile_cont(roll_count_mean, 0.5) AS m_roll_count_mean, CASE WHEN abs(quantile_cont(roll_count_mean, 0.75) - quantile_cont(roll_count_mean, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(roll_count_mean, 0.75)), abs(quantile_cont(roll_count_mean, 0.25))) THEN 1.0 ELSE quantile_cont(roll_count_mean, 0.75) - quantile_cont(roll_count_mean, 0.25) END AS s_roll_count_mean,
    quantile_cont(roll_count_var, 0.5) AS m_roll_count_var, CASE WHEN abs(quantile_cont(roll_count_var, 0.75) - quantile_cont(roll_count_var, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(roll_count_var, 0.75)), abs(quantile_cont(roll_count_var, 0.25))) THEN 1.0 ELSE quantile_cont(roll_count_var, 0.75) - quantile_cont(roll_count_var, 0.25) END AS s_roll_count_var,
    quantile_cont(roll_count_skew, 0.5) AS m_roll_count_skew, CASE WHEN abs(quantile_cont(roll_count_skew, 0.75) - quantile_cont(roll_count_skew, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(roll_count_skew, 0.75)), abs(quantile_cont(roll_count_skew, 0.25))) THEN 1.0 ELSE quantile_cont(roll_count_skew, 0.75) - quantile_cont(roll_count_skew, 0.25) END AS s_roll_count_skew,
    quantile_cont(roll_count_kurt, 0.5) AS m_roll_count_kurt, CASE WHEN abs(quantile_cont(roll_count_kurt, 0.75) - quantile_cont(roll_count_kurt, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(roll_count_kurt, 0.75)), abs(quantile_cont(roll_count_kurt, 0.25))) THEN 1.0 ELSE quantile_cont(roll_count_kurt, 0.75) - quantile_cont(roll_count_kurt, 0.25) END AS s_roll_count_kurt,
    quantile_cont(roll_user_ent_mean, 0.5) AS m_roll_user_ent_mean, CASE WHEN abs(quantile_cont(roll_user_ent_mean, 0.75) - quantile_cont(roll_user_ent_mean, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(roll_user_ent_mean, 0.75)), abs(quantile_cont(roll_user_ent_mean, 0.25))) THEN 1.0 ELSE quantile_cont(roll_user_ent_mean, 0.75) - quantile_cont(roll_user_ent_mean, 0.25) END AS s_roll_user_ent_mean,
    quantile_cont(roll_user_count_mean, 0.5) AS m_roll_user_count_mean, CASE WHEN abs(quantile_cont(roll_user_count_mean, 0.75) - quantile_cont(roll_user_count_mean, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(roll_user_count_mean, 0.75)), abs(quantile_cont(roll_user_count_mean, 0.25))) THEN 1.0 ELSE quantile_cont(roll_user_count_mean, 0.75) - quantile_cont(roll_user_count_mean, 0.25) END AS s_roll_user_count_mean,
    quantile_cont(roll_revert_count_mean, 0.5) AS m_roll_revert_count_mean, CASE WHEN abs(quantile_cont(roll_revert_count_mean, 0.75) - quantile_cont(roll_revert_count_mean, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(roll_revert_count_mean, 0.75)), abs(quantile_cont(roll_revert_count_mean, 0.25))) THEN 1.0 ELSE quantile_cont(roll_revert_count_mean, 0.75) - quantile_cont(roll_revert_count_mean, 0.25) END AS s_roll_revert_count_mean,
    quantile_cont(max_burst_cur, 0.5) AS m_max_burst_cur, CASE WHEN abs(quantile_cont(max_burst_cur, 0.75) - quantile_cont(max_burst_cur, 0.25)) <= 1e-12 * greatest(abs(quantile_cont(max_burst_cur, 0.75)), abs(quantile_cont(max_burst_cur, 0.25))) THEN 1.0 ELSE quantile_cont(max_burst_cur, 0.75) - quantile_cont(max_burst_cur, 0.25) END AS s_max_burst_cur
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
