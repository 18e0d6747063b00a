WITH {{ctes}},
rw AS (
  SELECT *,
    sum(x) OVER w AS s, avg(x) OVER w AS m, var_samp(x) OVER w AS v,
    skewness(x) OVER w AS sk, kurtosis(x) OVER w AS ku,
    max(x) OVER w = min(x) OVER w AS flat,
    avg(ue) OVER w AS uem, avg(y) OVER w AS ucm, avg(rvt) OVER w AS rcm
  FROM dense
  WINDOW w AS (PARTITION BY page_title ORDER BY t ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT page_title, event_timestamp,
  CASE WHEN t >= 5 THEN s::DOUBLE END AS roll_count_sum,
  CASE WHEN t >= 5 THEN m END AS roll_count_mean,
  CASE WHEN t >= 5 THEN (CASE WHEN flat THEN 0.0 ELSE v END) END AS roll_count_var,
  CASE WHEN t >= 5 THEN (CASE WHEN flat THEN 0.0 ELSE sk END) END AS roll_count_skew,
  CASE WHEN t >= 5 THEN (CASE WHEN flat THEN -3.0 ELSE ku END) END AS roll_count_kurt,
  CASE WHEN t >= 5 THEN uem END AS roll_user_ent_mean,
  CASE WHEN t >= 5 THEN ucm END AS roll_user_count_mean,
  CASE WHEN t >= 5 THEN rcm END AS roll_revert_count_mean
FROM rw WHERE active
