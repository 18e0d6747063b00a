{{features}},
o AS (SELECT sheet_row, row_number() OVER (ORDER BY event_timestamp, page_title, sheet_row) - 1 AS p,
        count(*) OVER () AS n FROM training),
tr AS (SELECT sheet_row, p, count(*) OVER () AS nn FROM o WHERE p < n - ceil(0.2 * n)),
f AS (SELECT tr.*, i AS fold, nn - (5 - i) * (nn // 6) AS st, nn // 6 AS m FROM tr, range(5) r(i))
SELECT fold::INTEGER AS fold, sheet_row, CASE WHEN p >= st AND p < st + m THEN 'test' ELSE 'train' END AS role
FROM f WHERE p < st + m
