{{features}},
o AS (SELECT sheet_row, row_number() OVER (ORDER BY event_timestamp, page_title, sheet_row) - 1 AS p,
        count(*) OVER () AS n FROM training)
SELECT sheet_row, CASE WHEN p >= n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM o
