WITH {{ctes}},
lg AS (
  SELECT *,
    lag(x, 1) OVER w AS l1, lag(x, 2) OVER w AS l2, lag(x, 3) OVER w AS l3,
    lag(x, 4) OVER w AS l4, lag(x, 5) OVER w AS l5, lag(x, 6) OVER w AS l6
  FROM dense WINDOW w AS (PARTITION BY page_title ORDER BY t)
)
SELECT page_title, event_timestamp,
  l1::BIGINT AS count_1hr_lag, l2::BIGINT AS count_2hr_lag, l3::BIGINT AS count_3hr_lag,
  l4::BIGINT AS count_4hr_lag, l5::BIGINT AS count_5hr_lag, l6::BIGINT AS count_6hr_lag,
  (x - l1)::DOUBLE / 1 AS count_1hr_slope, (x - l2)::DOUBLE / 2 AS count_2hr_slope,
  (x - l3)::DOUBLE / 3 AS count_3hr_slope, (x - l4)::DOUBLE / 4 AS count_4hr_slope,
  (x - l5)::DOUBLE / 5 AS count_5hr_slope, (x - l6)::DOUBLE / 6 AS count_6hr_slope
FROM lg WHERE active
