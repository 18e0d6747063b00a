WITH {{ctes}},
pairs AS (
  SELECT page_title_historical, page_title, count(*)::BIGINT AS revisions, count(DISTINCT page_id)::BIGINT AS pages,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
  FROM art WHERE page_title_historical <> page_title
  GROUP BY 1, 2
)
SELECT *, (SELECT count(*) FROM pairs q WHERE q.page_title_historical = p.page_title_historical)::BIGINT AS candidates,
  EXISTS (SELECT 1 FROM art a WHERE a.page_title = p.page_title_historical) AS still_in_use
FROM pairs p
