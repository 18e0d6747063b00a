{{feeds}}
SELECT meta_id, rev_id, page_title,
  CASE WHEN tags IS NULL THEN NULL ELSE to_json(tags)::VARCHAR END AS tags,
  CASE WHEN prior_state_tags IS NULL THEN NULL ELSE to_json(prior_state_tags)::VARCHAR END AS prior_state_tags
FROM tg
