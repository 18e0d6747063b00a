{{feeds}}
SELECT event_timestamp, page_title, rev_cnt, user_cnt, page_id FROM lthc
