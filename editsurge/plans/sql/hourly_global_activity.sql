WITH {{ctes}}
SELECT event_timestamp, num_pages, rev_vol, page_ent FROM gha
