WITH {{ctes}},
rw AS (
  SELECT *,
    covar_samp(x, y) OVER w AS cxy, stddev_samp(x) OVER w AS sx, stddev_samp(y) OVER w AS sy,
    max(x) OVER w = min(x) OVER w AS flatx, max(y) OVER w = min(y) OVER w AS flaty,
    var_samp(x) OVER w AS vx
  FROM dense
  WINDOW w AS (PARTITION BY page_title ORDER BY t ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT page_title, event_timestamp,
  CASE WHEN t >= 5 THEN cxy END AS roll_cov,
  CASE WHEN t >= 5 AND NOT flatx AND NOT flaty THEN greatest(-1.0, least(1.0, cxy / (sx * sy))) END AS roll_corr,
  CASE WHEN t >= 5 THEN (CASE WHEN flatx THEN 0.0 ELSE vx END) END AS roll_self_cov,
  CASE WHEN t >= 5 AND NOT flatx THEN 1.0 END AS roll_self_corr
FROM rw WHERE active
