{{cv}}
SELECT model_family, run_id, max_depth, n_estimators, c,
  CASE WHEN model_family = 'random_forest' THEN 'accuracy' ELSE 'f1' END AS metric_name,
  CASE WHEN model_family = 'random_forest' THEN mean_accuracy ELSE mean_f1 END AS cv_score,
  test_accuracy, test_f1
FROM ranked WHERE rank = 1
