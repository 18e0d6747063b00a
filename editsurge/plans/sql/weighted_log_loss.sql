SELECT run_id, split,
  avg(3.0 * target * (greatest(-logit, 0) + ln(1 + exp(-abs(logit))))
      + (1 - target) * (greatest(logit, 0) + ln(1 + exp(-abs(logit))))) AS loss,
  count(*)::BIGINT AS "rows"
FROM cv_predictions GROUP BY 1, 2
