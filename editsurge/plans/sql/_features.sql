WITH {{ctes}},
win AS (
  SELECT *,
    sum(x) OVER w6 AS s6, avg(x) OVER w6 AS m6, var_samp(x) OVER w6 AS v6,
    skewness(x) OVER w6 AS sk6, kurtosis(x) OVER w6 AS ku6, max(x) OVER w6 = min(x) OVER w6 AS flat6,
    avg(ue) OVER w6 AS uem6, avg(y) OVER w6 AS ucm6, avg(rvt) OVER w6 AS rcm6,
    lag(x, 1) OVER w AS l1, lag(x, 2) OVER w AS l2, lag(x, 3) OVER w AS l3
  FROM dense
  WINDOW w AS (PARTITION BY page_title ORDER BY t),
         w6 AS (PARTITION BY page_title ORDER BY t ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
),
cells AS (
  SELECT a.page_title, a.event_timestamp, h.t, a.rev_cnt AS x FROM pha a JOIN hours h USING (event_timestamp)
),
ewm AS (
  SELECT page_title, event_timestamp, t, wx / v1 AS em,
    greatest(0.0, (wxx / v1 - (wx / v1) * (wx / v1)) * v1 * v1 / (v1 * v1 - v2)) AS ev
  FROM (
    SELECT c.page_title, c.event_timestamp, c.t,
      sum(pow(5.0 / 7.0, c.t - o.t) * o.x) AS wx, sum(pow(5.0 / 7.0, c.t - o.t) * o.x * o.x) AS wxx,
      (1 - pow(5.0 / 7.0, c.t + 1)) / (1 - 5.0 / 7.0) AS v1,
      (1 - pow(5.0 / 7.0, 2 * (c.t + 1))) / (1 - 25.0 / 49.0) AS v2
    FROM cells c JOIN cells o ON o.page_title = c.page_title AND o.t <= c.t
    GROUP BY 1, 2, 3
  )
),
burst AS (
  SELECT m.page_title, m.event_timestamp, max(
    (SELECT sum(o.edits) FROM mins o WHERE o.page_title = m.page_title AND o.event_timestamp = m.event_timestamp
       AND o.minute BETWEEN m.minute - 9 AND m.minute)) AS max_burst
  FROM mins m GROUP BY 1, 2
),
feat AS (
  SELECT k.sheet_row, k.event_timestamp, k.page_title, k.target,
    g.num_pages::DOUBLE AS num_pages_cur, g.page_ent AS page_ent_cur, g.rev_vol::DOUBLE AS rev_vol_cur,
    g.rev_vol::DOUBLE / g.num_pages AS avg_rev_per_page_cur,
    a.rev_cnt::DOUBLE AS rev_cnt_cur, a.user_cnt::DOUBLE AS user_count_cur, a.user_ent AS user_ent_cur,
    a.max_cnt_user::DOUBLE AS max_user_edits_cur,
    a.perm_cnt::DOUBLE / a.rev_cnt AS perm_revs_pct, a.revert_cnt::DOUBLE / a.rev_cnt AS revert_revs_pct,
    a.minor_cnt::DOUBLE / a.rev_cnt AS minor_revs_pct, a.web_mob_edits::DOUBLE / a.rev_cnt AS web_mob_revs_pct,
    a.mob_edits::DOUBLE / a.rev_cnt AS mob_revs_pct,
    a.rev_diff_bytes_total::DOUBLE / a.rev_cnt AS rev_diff_avg_bytes,
    a.rev_bytes_total::DOUBLE / a.rev_cnt AS rev_avg_bytes_tot,
    a.rev_cnt::DOUBLE / g.rev_vol AS page_share_cur,
    coalesce(contains(k.page_title, CAST(year(k.event_timestamp AT TIME ZONE 'UTC') AS VARCHAR)), false) AS cur_yr_in_title,
    CASE WHEN e.t >= 5 THEN e.em END AS ema_count_mean, CASE WHEN e.t >= 5 THEN e.ev END AS ema_count_var,
    (wn.x - wn.l1)::DOUBLE / 1 AS count_1hr_slope, (wn.x - wn.l2)::DOUBLE / 2 AS count_2hr_slope,
    (wn.x - wn.l3)::DOUBLE / 3 AS count_3hr_slope,
    wn.l1::DOUBLE AS count_1hr_lag, wn.l2::DOUBLE AS count_2hr_lag, wn.l3::DOUBLE AS count_3hr_lag,
    CASE WHEN wn.t >= 5 THEN wn.m6 END AS roll_count_mean,
    CASE WHEN wn.t >= 5 THEN (CASE WHEN wn.flat6 THEN 0.0 ELSE wn.v6 END) END AS roll_count_var,
    CASE WHEN wn.t >= 5 THEN (CASE WHEN wn.flat6 THEN 0.0 ELSE wn.sk6 END) END AS roll_count_skew,
    CASE WHEN wn.t >= 5 THEN (CASE WHEN wn.flat6 THEN -3.0 ELSE wn.ku6 END) END AS roll_count_kurt,
    CASE WHEN wn.t >= 5 THEN wn.uem6 END AS roll_user_ent_mean,
    CASE WHEN wn.t >= 5 THEN wn.ucm6 END AS roll_user_count_mean,
    CASE WHEN wn.t >= 5 THEN wn.rcm6 END AS roll_revert_count_mean,
    b.max_burst::DOUBLE AS max_burst_cur
  FROM targets k
  JOIN pha a ON a.event_timestamp = k.event_timestamp AND a.page_title = k.page_title
  JOIN gha g ON g.event_timestamp = k.event_timestamp
  JOIN win wn ON wn.event_timestamp = k.event_timestamp AND wn.page_title = k.page_title
  JOIN ewm e ON e.event_timestamp = k.event_timestamp AND e.page_title = k.page_title
  JOIN burst b ON b.event_timestamp = k.event_timestamp AND b.page_title = k.page_title
),
training AS (
  SELECT * FROM feat WHERE COLUMNS(*) IS NOT NULL
)
