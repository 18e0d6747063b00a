WITH pred AS (
  SELECT *, CASE WHEN logit >= 0 THEN 1 ELSE 0 END AS predicted FROM cv_predictions
),
cm AS (
  SELECT run_id, split, fold,
    count(*) FILTER (WHERE target = 0 AND predicted = 0)::BIGINT AS tn,
    count(*) FILTER (WHERE target = 0 AND predicted = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE target = 1 AND predicted = 0)::BIGINT AS fn,
    count(*) FILTER (WHERE target = 1 AND predicted = 1)::BIGINT AS tp
  FROM pred GROUP BY 1, 2, 3
),
bm AS (
  SELECT run_id, split, fold,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
    CASE WHEN fp + tn = 0 THEN NULL ELSE fp::DOUBLE / (fp + tn) END AS fpr,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS tpr,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
    (tp + tn)::DOUBLE / (tp + tn + fp + fn) AS accuracy
  FROM cm
),
runs AS (
  SELECT run_id, any_value(model_family) AS model_family, any_value(params) AS params FROM cv_predictions GROUP BY 1
),
summ AS (
  SELECT r.run_id, r.model_family, r.params.max_depth AS max_depth, r.params.n_estimators AS n_estimators,
    r.params.c AS c, count(*)::BIGINT AS n_folds,
    avg(precision) AS mean_precision, stddev_pop(precision) AS std_precision,
    avg(recall) AS mean_recall, stddev_pop(recall) AS std_recall,
    avg(fpr) AS mean_fpr, stddev_pop(fpr) AS std_fpr,
    avg(tpr) AS mean_tpr, stddev_pop(tpr) AS std_tpr,
    avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1,
    avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy
  FROM runs r JOIN bm b ON b.run_id = r.run_id AND b.split = 'validation'
  GROUP BY r.run_id, r.model_family, r.params
),
ranked AS (
  SELECT s.*,
    (row_number() OVER (PARTITION BY model_family
       ORDER BY (CASE WHEN model_family = 'random_forest' THEN mean_accuracy ELSE mean_f1 END) DESC NULLS LAST, s.run_id))::INTEGER AS rank,
    t.accuracy AS test_accuracy, t.f1 AS test_f1
  FROM summ s LEFT JOIN bm t ON t.run_id = s.run_id AND t.split = 'test'
)
