WITH {{ctes}},
cells AS (
  SELECT a.page_title, a.event_timestamp, h.t, a.rev_cnt AS x
  FROM pha a JOIN hours h USING (event_timestamp)
),
sums AS (
  SELECT c.page_title, c.event_timestamp, c.t,
    sum(pow(5.0 / 7.0, c.t - o.t) * o.x) AS wx, sum(pow(5.0 / 7.0, c.t - o.t) * o.x * o.x) AS wxx
  FROM cells c JOIN cells o ON o.page_title = c.page_title AND o.t <= c.t
  GROUP BY 1, 2, 3
),
mom AS (
  SELECT *, (1 - pow(5.0 / 7.0, t + 1)) / (1 - 5.0 / 7.0) AS v1,
    (1 - pow(5.0 / 7.0, 2 * (t + 1))) / (1 - 25.0 / 49.0) AS v2
  FROM sums
),
est AS (
  SELECT *, wx / v1 AS mean, greatest(0.0, (wxx / v1 - (wx / v1) * (wx / v1)) * v1 * v1 / (v1 * v1 - v2)) AS var
  FROM mom
)
SELECT page_title, event_timestamp,
  CASE WHEN t >= 5 THEN mean END AS ema_count_mean,
  CASE WHEN t >= 5 THEN var END AS ema_count_var,
  CASE WHEN t >= 5 THEN sqrt(var) END AS ema_count_std
FROM est
