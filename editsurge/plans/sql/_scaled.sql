{{features}},
comp AS (
  SELECT sheet_row, event_timestamp, page_title,
    ln(1 + num_pages_cur) AS num_pages_cur,
    page_ent_cur AS page_ent_cur,
    ln(1 + rev_vol_cur) AS rev_vol_cur,
    ln(1 + avg_rev_per_page_cur) AS avg_rev_per_page_cur,
    rev_cnt_cur AS rev_cnt_cur,
    ln(1 + user_count_cur) AS user_count_cur,
    user_ent_cur AS user_ent_cur,
    ln(1 + max_user_edits_cur) AS max_user_edits_cur,
    perm_revs_pct AS perm_revs_pct,
    revert_revs_pct AS revert_revs_pct,
    minor_revs_pct AS minor_revs_pct,
    web_mob_revs_pct AS web_mob_revs_pct,
    mob_revs_pct AS mob_revs_pct,
    tanh(rev_diff_avg_bytes) AS rev_diff_avg_bytes,
    rev_avg_bytes_tot AS rev_avg_bytes_tot,
    ln(1 + page_share_cur) AS page_share_cur,
    cur_yr_in_title::INTEGER::DOUBLE AS cur_yr_in_title,
    ln(1 + ema_count_mean) AS ema_count_mean,
    ln(1 + ema_count_var) AS ema_count_var,
    tanh(count_1hr_slope) AS count_1hr_slope,
    tanh(count_2hr_slope) AS count_2hr_slope,
    tanh(count_3hr_slope) AS count_3hr_slope,
    ln(1 + count_1hr_lag) AS count_1hr_lag,
    ln(1 + count_2hr_lag) AS count_2hr_lag,
    ln(1 + count_3hr_lag) AS count_3hr_lag,
    ln(1 + roll_count_mean) AS roll_count_mean,
    ln(1 + roll_count_var) AS roll_count_var,
    CASE WHEN roll_count_skew > -1 THEN ln(1 + roll_count_skew) ELSE 0.0 END AS roll_count_skew,
    CASE WHEN roll_count_kurt > -1 THEN ln(1 + roll_count_kurt) ELSE 0.0 END AS roll_count_kurt,
    roll_user_ent_mean AS roll_user_ent_mean,
    ln(1 + roll_user_count_mean) AS roll_user_count_mean,
    ln(1 + roll_revert_count_mean) AS roll_revert_count_mean,
    max_burst_cur AS max_burst_cur
  FROM training
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY event_timestamp, page_title, sheet_row) - 1 AS p, count(*) OVER () AS n
  FROM comp
),
rows AS (
  SELECT *, CASE WHEN p >= n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM ordered
)
