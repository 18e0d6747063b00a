{{features}},
o AS (SELECT sheet_row, row_number() OVER (ORDER BY event_timestamp, page_title, sheet_row) - 1 AS p,
        count(*) OVER () AS n FROM training),
s AS (SELECT *, ceil(n * (CAST(0.2 AS DOUBLE) + CAST(0.1 AS DOUBLE))) AS h FROM o)
SELECT sheet_row,
  CASE WHEN p >= n - ceil(h * (CAST(0.1 AS DOUBLE) / (CAST(0.2 AS DOUBLE) + CAST(0.1 AS DOUBLE)))) THEN 'test'
       WHEN p >= n - h THEN 'validation' ELSE 'train' END AS split
FROM s
