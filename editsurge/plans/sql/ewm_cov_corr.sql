WITH {{ctes}},
cells AS (
  SELECT a.page_title, a.event_timestamp, h.t, a.rev_cnt AS x, a.user_cnt AS y
  FROM pha a JOIN hours h USING (event_timestamp)
),
sums AS (
  SELECT c.page_title, c.event_timestamp, c.t,
    sum(pow(5.0 / 7.0, c.t - o.t) * o.x) AS wx, sum(pow(5.0 / 7.0, c.t - o.t) * o.y) AS wy,
    sum(pow(5.0 / 7.0, c.t - o.t) * o.x * o.x) AS wxx, sum(pow(5.0 / 7.0, c.t - o.t) * o.y * o.y) AS wyy,
    sum(pow(5.0 / 7.0, c.t - o.t) * o.x * o.y) AS wxy
  FROM cells c JOIN cells o ON o.page_title = c.page_title AND o.t <= c.t
  GROUP BY 1, 2, 3
),
mom AS (
  SELECT *, (1 - pow(5.0 / 7.0, t + 1)) / (1 - 5.0 / 7.0) AS v1,
    (1 - pow(5.0 / 7.0, 2 * (t + 1))) / (1 - 25.0 / 49.0) AS v2
  FROM sums
),
est AS (
  SELECT *, v1 * v1 / (v1 * v1 - v2) AS b,
    wxy / v1 - (wx / v1) * (wy / v1) AS cxy, wxx / v1 - (wx / v1) * (wx / v1) AS cxx,
    wyy / v1 - (wy / v1) * (wy / v1) AS cyy
  FROM mom
)
SELECT page_title, event_timestamp,
  CASE WHEN t >= 5 THEN cxy * b END AS ewm_cov,
  CASE WHEN t >= 5 AND cxx > 1e-12 AND cyy > 1e-12 THEN greatest(-1.0, least(1.0, cxy / sqrt(cxx * cyy))) END AS ewm_corr
FROM est
