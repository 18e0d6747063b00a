{{feeds}}
SELECT rev_id, tags, prior_tags, n_events FROM merged
