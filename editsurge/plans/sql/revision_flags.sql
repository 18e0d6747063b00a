WITH {{ctes}}
SELECT revision_id,
  coalesce(event_user_is_permanent, false) AS is_permanent,
  coalesce(contains(revision_tags, 'mobile edit'), false) AS mobile,
  coalesce(contains(revision_tags, 'mobile web edit'), false) AS mobile_web,
  coalesce(revision_is_identity_revert, false) AS is_revert,
  coalesce(contains(page_title, CAST(year(event_timestamp AT TIME ZONE 'UTC') AS VARCHAR)), false) AS year_in_title
FROM art
