{{feeds}}
SELECT event_timestamp, count(*)::BIGINT AS num_pages, sum(n)::BIGINT AS rev_vol,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE -sum((n::DOUBLE / s) * ln(n::DOUBLE / s)) END AS page_ent
FROM (SELECT *, sum(n) OVER (PARTITION BY event_timestamp) AS s
      FROM (SELECT hr AS event_timestamp, page_title, count(*) AS n FROM live_hr WHERE page_title IS NOT NULL GROUP BY 1, 2))
GROUP BY 1
