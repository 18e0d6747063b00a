-- Article revisions: main namespace revision events, junk titles removed, exact repeats once.
art AS (
  SELECT DISTINCT * FROM wiki_history
  WHERE event_entity = 'revision' AND page_namespace = 0
    AND NOT coalesce(contains(page_title, '/sandbox') OR page_title IN ('Sandbox', 'Undefined/junk', 'Wiki'), false)
),
art_hr AS (
  SELECT *, to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS hr FROM art
),
-- The dump month, both bounds inclusive.
month AS (
  SELECT * FROM art_hr
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    AND event_timestamp <= TIMESTAMPTZ '2026-03-31 23:59:59+00'
),
puh AS (
  SELECT hr AS event_timestamp, page_title, event_user_text_historical AS "user",
    count(*)::BIGINT AS edits,
    (count(*) FILTER (WHERE coalesce(event_user_is_permanent, false)))::BIGINT AS perm_edits,
    (count(*) FILTER (WHERE coalesce(revision_is_identity_revert, false)))::BIGINT AS revert_edits,
    (count(*) FILTER (WHERE coalesce(revision_minor_edit, false)))::BIGINT AS minor_edits,
    (count(*) FILTER (WHERE coalesce(contains(revision_tags, 'mobile edit'), false)))::BIGINT AS mob_edits,
    (count(*) FILTER (WHERE coalesce(contains(revision_tags, 'mobile web edit'), false)))::BIGINT AS web_mob_edits,
    coalesce(sum(revision_text_bytes_diff), 0)::BIGINT AS diff_bytes,
    coalesce(sum(revision_text_bytes), 0)::BIGINT AS bytes
  FROM month
  WHERE page_title IS NOT NULL AND event_user_text_historical IS NOT NULL
  GROUP BY 1, 2, 3
),
pha AS (
  SELECT event_timestamp, page_title,
    sum(edits)::BIGINT AS rev_cnt, count(*)::BIGINT AS user_cnt, max(edits)::BIGINT AS max_cnt_user,
    CASE WHEN count(*) = 1 THEN 0.0 ELSE -sum(p * ln(p)) END AS user_ent,
    sum(perm_edits)::BIGINT AS perm_cnt, sum(revert_edits)::BIGINT AS revert_cnt,
    sum(minor_edits)::BIGINT AS minor_cnt, sum(mob_edits)::BIGINT AS mob_edits,
    sum(web_mob_edits)::BIGINT AS web_mob_edits,
    sum(diff_bytes)::BIGINT AS rev_diff_bytes_total, sum(bytes)::BIGINT AS rev_bytes_total
  FROM (SELECT *, edits::DOUBLE / sum(edits) OVER (PARTITION BY event_timestamp, page_title) AS p FROM puh)
  GROUP BY 1, 2
),
gha AS (
  SELECT event_timestamp, count(*)::BIGINT AS num_pages, sum(n)::BIGINT AS rev_vol,
    CASE WHEN count(*) = 1 THEN 0.0 ELSE -sum((n::DOUBLE / s) * ln(n::DOUBLE / s)) END AS page_ent
  FROM (
    SELECT *, sum(n) OVER (PARTITION BY event_timestamp) AS s
    FROM (SELECT hr AS event_timestamp, page_title, count(*) AS n FROM month
          WHERE page_title IS NOT NULL GROUP BY 1, 2)
  )
  GROUP BY 1
),
mins AS (
  SELECT page_title, hr AS event_timestamp,
    CAST(floor((epoch(event_timestamp) - epoch(hr)) / 60) AS INTEGER) AS minute, count(*)::BIGINT AS edits
  FROM month WHERE page_title IS NOT NULL
  GROUP BY 1, 2, 3
),
-- Every hour of the month for every page of the panel, t = hours since the month start.
hours AS (
  SELECT to_timestamp(epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00') + i * 3600) AS event_timestamp, i AS t
  FROM range(744) r(i)
),
dense AS (
  SELECT p.page_title, h.event_timestamp, h.t,
    coalesce(a.rev_cnt, 0) AS x, coalesce(a.user_cnt, 0) AS y, coalesce(a.user_ent, 0.0) AS ue,
    coalesce(a.revert_cnt, 0) AS rvt, a.rev_cnt IS NOT NULL AS active
  FROM (SELECT DISTINCT page_title FROM pha) p
  CROSS JOIN hours h
  LEFT JOIN pha a ON a.page_title = p.page_title AND a.event_timestamp = h.event_timestamp
),
-- The labelling counts table per (hour, page_id), no time filter.
counts AS (
  SELECT hr AS event_timestamp, page_id, count(*)::BIGINT AS revision_count,
    arg_min(page_title, (epoch_us(event_timestamp), revision_id)) FILTER (WHERE page_title IS NOT NULL) AS page_title,
    arg_max(page_is_deleted, (epoch_us(event_timestamp), revision_id)) FILTER (WHERE page_is_deleted IS NOT NULL) AS page_is_deleted,
    count(DISTINCT coalesce(event_user_text_historical, ''))::BIGINT AS num_unique_users
  FROM art_hr
  GROUP BY 1, 2
),
hot AS (
  SELECT * FROM counts WHERE revision_count >= 15 AND num_unique_users >= 2
),
-- Valid targets of the later label sheet.
targets AS (
  SELECT sheet_row, event_timestamp, page_title, label, CASE WHEN label = 'EVENT' THEN 1 ELSE 0 END AS target
  FROM label_sheet
  WHERE sheet_version = 'v3' AND label IN ('EVENT', 'EDIT_WAR', 'VANDALISM', 'NONE', 'MOVED_OR_DELETED')
)
