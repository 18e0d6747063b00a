{{cv}}
SELECT run_id, model_family, max_depth, n_estimators, c, n_folds, mean_precision, std_precision, mean_recall,
  std_recall, mean_fpr, std_fpr, mean_tpr, std_tpr, mean_f1, std_f1, mean_accuracy, std_accuracy, rank,
  test_accuracy, test_f1
FROM ranked
