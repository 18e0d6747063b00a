WITH {{ctes}}
SELECT event_timestamp, page_id, revision_count, page_title, page_is_deleted, num_unique_users FROM hot
