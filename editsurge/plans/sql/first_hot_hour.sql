{{feeds}}
SELECT page_title, event_timestamp, rev_cnt, user_cnt, hour_index FROM lfirst
