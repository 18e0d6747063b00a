SELECT prediction_id, 1.0 / (1.0 + exp(-logit)) AS probability,
  (CASE WHEN logit >= 0 THEN 1 ELSE 0 END)::INTEGER AS predicted,
  (CASE WHEN logit >= 0 THEN 1 ELSE 0 END) = target AS correct
FROM cv_predictions
