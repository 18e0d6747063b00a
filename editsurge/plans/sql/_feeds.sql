WITH raw AS (
  SELECT 'recentchange' AS feed, * FROM rc_feed
  UNION ALL SELECT 'revision-create' AS feed, * FROM revcreate_feed
  UNION ALL SELECT 'revision-tags-change' AS feed, * FROM tagchange_feed
),
checked AS (
  SELECT *,
    CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(payload, '$.meta'), 'NULL') <> 'OBJECT' THEN 'no_meta' END AS reason
  FROM raw
),
good AS (
  SELECT feed, log_offset, received_at, payload,
    json_extract_string(payload, '$.meta.id') AS meta_id,
    json_extract_string(payload, '$.meta.domain') AS meta_domain,
    CAST(json_extract_string(payload, '$.meta.dt') AS TIMESTAMPTZ) AS meta_dt,
    CAST(json_extract_string(payload, '$.rev_timestamp') AS TIMESTAMPTZ) AS rev_timestamp
  FROM checked WHERE reason IS NULL
),
rc AS (
  SELECT DISTINCT ON (meta_id) * FROM (
    SELECT g.meta_id, g.meta_dt,
      CAST(json_extract(payload, '$.revision.new') AS BIGINT) AS revision_new,
      CAST(json_extract(payload, '$.length.old') AS BIGINT) AS length_old,
      CAST(json_extract(payload, '$.length.new') AS BIGINT) AS length_new
    FROM good g
    WHERE feed = 'recentchange' AND meta_domain = 'en.wikinet.example'
      AND CAST(json_extract(payload, '$.namespace') AS INTEGER) = 0
      AND NOT coalesce(CAST(json_extract(payload, '$.bot') AS BOOLEAN), false)
      AND json_extract_string(payload, '$.type') IN ('edit', 'new')
  ) ORDER BY meta_id
),
cr AS (
  SELECT DISTINCT ON (meta_id) * FROM (
    SELECT g.meta_id, g.rev_timestamp,
      CAST(json_extract(payload, '$.rev_id') AS BIGINT) AS rev_id,
      CAST(json_extract(payload, '$.page_id') AS BIGINT) AS page_id,
      json_extract_string(payload, '$.page_title') AS page_title,
      json_extract_string(payload, '$.performer.user_text') AS user_text,
      CASE WHEN json_type(payload, '$.performer.user_groups') = 'ARRAY'
           THEN json_extract_string(payload, '$.performer.user_groups[*]') END AS user_groups,
      CAST(json_extract(payload, '$.rev_minor_edit') AS BOOLEAN) AS rev_minor_edit,
      CAST(json_extract(payload, '$.rev_len') AS BIGINT) AS rev_len
    FROM good g
    WHERE feed = 'revision-create' AND meta_domain = 'en.wikinet.example'
      AND CAST(json_extract(payload, '$.page_namespace') AS INTEGER) = 0
      AND NOT coalesce(CAST(json_extract(payload, '$.performer.user_is_bot') AS BOOLEAN), false)
  ) ORDER BY meta_id
),
tg AS (
  SELECT DISTINCT ON (meta_id) * FROM (
    SELECT g.meta_id,
      CAST(json_extract(payload, '$.rev_id') AS BIGINT) AS rev_id,
      json_extract_string(payload, '$.page_title') AS page_title,
      CASE WHEN json_type(payload, '$.tags') = 'ARRAY' THEN json_extract_string(payload, '$.tags[*]') END AS tags,
      CASE WHEN json_type(payload, '$.prior_state.tags') = 'ARRAY'
           THEN json_extract_string(payload, '$.prior_state.tags[*]') END AS prior_state_tags
    FROM good g
    WHERE feed = 'revision-tags-change' AND meta_domain = 'en.wikinet.example'
      AND CAST(json_extract(payload, '$.page_namespace') AS INTEGER) = 0
  ) ORDER BY meta_id
),
merged AS (
  SELECT rev_id,
    coalesce(list_sort(list_distinct(flatten(list(tags) FILTER (WHERE tags IS NOT NULL)))), []) AS tags,
    coalesce(list_sort(list_distinct(flatten(list(prior_state_tags) FILTER (WHERE prior_state_tags IS NOT NULL)))), []) AS prior_tags,
    count(*)::BIGINT AS n_events
  FROM tg GROUP BY rev_id
),
lens AS (
  SELECT DISTINCT ON (revision_new) revision_new, length_old, length_new FROM rc
  WHERE revision_new IS NOT NULL ORDER BY revision_new, meta_dt, meta_id
),
live AS (
  SELECT c.rev_id AS revision_id, c.rev_timestamp AS event_timestamp, c.page_id, c.page_title,
    c.user_text AS event_user_text_historical,
    coalesce(NOT list_contains(c.user_groups, 'temp'), false) AS is_permanent,
    coalesce(len(list_filter(m.tags, lambda x: contains(x, 'mw-undo') OR contains(x, 'mw-rollback') OR contains(x, 'mw-manual-revert'))) > 0, false) AS is_revert,
    coalesce(len(list_filter(m.tags, lambda x: contains(x, 'mobile edit'))) > 0, false) AS mobile,
    coalesce(len(list_filter(m.tags, lambda x: contains(x, 'mobile web edit'))) > 0, false) AS mobile_web,
    c.rev_minor_edit AS revision_minor_edit, c.rev_len AS revision_text_bytes,
    l.length_new - l.length_old AS revision_text_bytes_diff, m.tags
  FROM (SELECT DISTINCT ON (rev_id) * FROM cr ORDER BY rev_id, meta_id) c
  LEFT JOIN merged m ON m.rev_id = c.rev_id
  LEFT JOIN lens l ON l.revision_new = c.rev_id
  WHERE c.rev_timestamp >= TIMESTAMPTZ '2026-04-15 07:30:00+00' AND c.rev_timestamp < TIMESTAMPTZ '2026-04-15 23:30:00+00'
),
live_hr AS (
  SELECT *, to_timestamp(floor(epoch(event_timestamp) / 3600) * 3600) AS hr FROM live
),
lthc AS (
  SELECT hr AS event_timestamp, page_title, count(*)::BIGINT AS rev_cnt,
    count(DISTINCT event_user_text_historical)::BIGINT AS user_cnt,
    arg_min(page_id, (epoch_us(event_timestamp), revision_id)) AS page_id
  FROM live_hr WHERE page_title IS NOT NULL GROUP BY 1, 2
),
lhot AS (
  SELECT page_title, count(*)::BIGINT AS n_hot_hours, max(rev_cnt)::BIGINT AS max_rev_cnt
  FROM lthc WHERE rev_cnt >= 15 AND user_cnt >= 2 GROUP BY 1
),
lpanel AS (
  SELECT hr AS event_timestamp, page_title, count(*)::BIGINT AS rev_cnt,
    count(DISTINCT event_user_text_historical)::BIGINT AS user_cnt
  FROM live_hr
  WHERE page_title IN (SELECT page_title FROM lhot) AND event_user_text_historical IS NOT NULL
  GROUP BY 1, 2
),
lbounds AS (
  SELECT min(event_timestamp) AS grid_start, max(event_timestamp) AS grid_end,
    coalesce(CAST((epoch(max(event_timestamp)) - epoch(min(event_timestamp))) / 3600 AS BIGINT) + 1, 0) AS n_hours
  FROM lpanel
),
lfirst AS (
  SELECT p.page_title, p.event_timestamp, p.rev_cnt, p.user_cnt,
    CAST((epoch(p.event_timestamp) - epoch(b.grid_start)) / 3600 AS BIGINT) AS hour_index
  FROM (SELECT * FROM lpanel WHERE rev_cnt >= 15 AND user_cnt >= 2
        QUALIFY row_number() OVER (PARTITION BY page_title ORDER BY event_timestamp) = 1) p, lbounds b
)
