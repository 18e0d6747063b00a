"""Jobs over logged predictions of past model searches: thresholds, confusion counts,
metrics, weighted loss and cross-validation summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editsurge.ml import metrics as M
from editsurge.sources.tables import read_table

# The metric each model family is ranked by in its search.
FAMILY_METRIC = {"random_forest": "accuracy", "boosted_trees": "f1", "linear_svc": "f1", "mlp": "f1"}

RUN_GROUP = ["run_id", "split", "fold"]


def _predictions(spark: SparkSession, tables: str) -> DataFrame:
    return M.threshold_scores(read_table(spark, tables, "cv_predictions"))


def threshold_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Probability, 0/1 prediction and correctness of every logged logit."""
    return _predictions(spark, tables).select("prediction_id", "probability", "predicted", "correct")


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """tn, fp, fn, tp per run, split and fold."""
    return M.confusion_counts(_predictions(spark, tables), RUN_GROUP).select(*RUN_GROUP, "tn", "fp", "fn", "tp")


def binary_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Six metrics per run, split and fold."""
    return M.binary_metrics(_predictions(spark, tables), RUN_GROUP).select(*RUN_GROUP, *M.METRICS)


def weighted_log_loss(spark: SparkSession, tables: str, pos_weight: float = 3.0) -> DataFrame:
    """Mean class-weighted logistic loss per run and split."""
    return M.weighted_log_loss(read_table(spark, tables, "cv_predictions"), ["run_id", "split"], pos_weight)


def cv_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: fold means and population deviations of the metrics, rank within the
    family by the family's metric (ties to the smaller run id), and the test scores."""
    preds = _predictions(spark, tables)
    runs = preds.groupBy("run_id").agg(F.first("model_family").alias("model_family"),
                                       F.first("params").alias("params"))
    per_fold = M.binary_metrics(preds, RUN_GROUP)
    val = per_fold.where(F.col("split") == "validation")
    aggs = [F.count(F.lit(1)).alias("n_folds")]
    for m in M.METRICS:
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_pop(m).alias(f"std_{m}")]
    summary = val.groupBy("run_id").agg(*aggs)
    test = (per_fold.where(F.col("split") == "test").groupBy("run_id")
            .agg(F.first("accuracy").alias("test_accuracy"), F.first("f1").alias("test_f1")))
    s = runs.join(summary, "run_id", "left").fillna(0, ["n_folds"]).join(test, "run_id", "left")
    metric = F.lit(None).cast("double")
    for fam, m in FAMILY_METRIC.items():
        metric = F.when(F.col("model_family") == fam, F.col(f"mean_{m}")).otherwise(metric)
    s = s.withColumn("_score", F.coalesce(metric, F.col("mean_f1")))
    w = Window.partitionBy("model_family").orderBy(F.col("_score").desc_nulls_last(), F.col("run_id"))
    s = s.withColumn("rank", F.row_number().over(w).cast("int"))
    return s.select("run_id", "model_family", F.col("params.max_depth").alias("max_depth"),
                    F.col("params.n_estimators").alias("n_estimators"), F.col("params.c").alias("c"),
                    "n_folds", *[f"{p}_{m}" for m in M.METRICS for p in ("mean", "std")],
                    "rank", "test_accuracy", "test_f1")


def cv_best_runs(spark: SparkSession, tables: str) -> DataFrame:
    """The best run of each model family, its parameters, CV score and test scores."""
    s = cv_summary(spark, tables).where(F.col("rank") == 1)
    name = F.lit("f1")
    for fam, m in FAMILY_METRIC.items():
        name = F.when(F.col("model_family") == fam, F.lit(m)).otherwise(name)
    s = s.withColumn("metric_name", name)
    score = F.when(F.col("metric_name") == "accuracy", F.col("mean_accuracy")).otherwise(F.col("mean_f1"))
    return s.select("model_family", "run_id", "max_depth", "n_estimators", "c", "metric_name",
                    score.alias("cv_score"), "test_accuracy", "test_f1")
