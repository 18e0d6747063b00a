WITH {{ctes}}
SELECT revision_id, event_timestamp, page_id, page_title, event_user_text_historical, event_user_is_permanent,
  revision_minor_edit, revision_text_bytes, revision_text_bytes_diff, revision_is_identity_revert, revision_tags
FROM month
