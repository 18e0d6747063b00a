"""Model jobs: searches for the four families, the small neural net, importances,
saved-model scoring, and the shared store of refitted models."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.ml import metrics as M
from editsurge.ml import search, splits
from editsurge.ml.models import fit_model, load_model
from editsurge.plans import config as C
from editsurge.plans.training_set import training_features
from editsurge.session import fresh_dir, materialize, path_exists, stable_dir, table_version
from editsurge.sources.tables import table_path

FOREST_GRID = {"max_depth": ("lin", 1, 10, 10, int), "n_estimators": ("lin", 100, 500, 5, int)}
BOOSTED_GRID = {"max_depth": ("lin", 1, 10, 10, int)}
SVC_GRID = {"c": ("geom", 0.001, 100, 6, float)}
NET = {"hidden": 2, "width": 8, "passes": 10, "batch_size": 64, "pos_weight": 3}
#: Candidates for serving, in the order that settles ties.
CANDIDATES = [
    ("random_forest", {"max_depth": 5, "n_estimators": 100}),
    ("boosted_trees", {"max_depth": 3, "n_estimators": 100}),
    *[("linear_svc", {"c": 0.1, "scale": scale, "loss": loss}) for scale in ("standard", "robust") for loss in ("hinge", "squared_hinge")],
    *[("mlp", {**NET, "scale": scale, "loss": "log_loss"}) for scale in ("standard", "robust")],
]
FOLDS = 5


def _split_training(spark: SparkSession, tables: str, test: float = 0.2):
    feats = materialize(training_features(spark, tables), "training-set")
    part = materialize(splits.holdout_split(feats, test), "training-split")
    train = part.where(F.col("split") == "train")
    test_rows = part.where(F.col("split") == "test")
    return part, train, test_rows


def _run(spark, tables, family, grid_spec, metric, seed, folds="kfold", save_to=None):
    part, train, test_rows = _split_training(spark, tables)
    grid = search.expand_grid(grid_spec)
    if folds == "kfold":
        assignment = materialize(splits.kfold_assign(train, FOLDS, seed), "folds")
        tables_ = search.kfold_tables(train, assignment, FOLDS)
    else:
        assignment = materialize(splits.time_series_folds(train, FOLDS), "folds")
        tables_ = search.role_tables(train, assignment, FOLDS)
    result = search.grid_search(train, test_rows, family, grid, tables_, metric, seed)
    path = save_to or fresh_dir(spark, f"models/{family}")
    result.model.save(path)
    result.fold_scores.write.mode("overwrite").parquet(f"{path}/fold_scores")
    return result


def _summary(spark, result, param_schema: str, rank_name: str) -> DataFrame:
    grid = search.grid_table(spark, result.grid, param_schema)
    s = result.summary.join(grid, "grid_point")
    first = F.col("rank") == 1
    s = s.withColumn("test_accuracy", F.when(first, F.lit(result.test_scores.get("accuracy"))))
    s = s.withColumn("test_f1", F.when(first, F.lit(result.test_scores.get("f1"))))
    return s.withColumnRenamed("rank", rank_name)


def model_key(spark: SparkSession, tables: str, family: str) -> str:
    """Name of a family's saved model for the training tables as they are now; new data means a new model."""
    version = table_version(spark, table_path(tables, "wiki_history"), table_path(tables, "label_sheet"))
    return hashlib.sha256(f"{family}\n{version}".encode()).hexdigest()[:16]


def train_random_forest_search(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest over depth 1-10 x 100-500 trees by shuffled 5-fold CV, ranked by accuracy."""
    path = stable_dir(spark, "models/random_forest", model_key(spark, tables, "random_forest"))
    r = _run(spark, tables, "random_forest", FOREST_GRID, "accuracy", C.FOREST_SEED, save_to=path)
    s = _summary(spark, r, "max_depth int, n_estimators int", "rank_accuracy")
    return s.select("max_depth", "n_estimators", "mean_accuracy", "std_accuracy", "mean_precision", "mean_recall",
                    "mean_f1", "mean_fpr", "mean_tpr", "rank_accuracy", "test_accuracy", "test_f1")


def train_boosted_trees_search(spark: SparkSession, tables: str) -> DataFrame:
    """Gradient-boosted trees over depth 1-10 by shuffled 5-fold CV, ranked by F1."""
    path = stable_dir(spark, "models/boosted_trees", model_key(spark, tables, "boosted_trees"))
    r = _run(spark, tables, "boosted_trees", BOOSTED_GRID, "f1", C.OTHER_SEED, save_to=path)
    s = _summary(spark, r, "max_depth int", "rank_f1")
    return s.select("max_depth", "mean_accuracy", "std_accuracy", "mean_precision", "mean_recall", "mean_f1",
                    "std_f1", "mean_fpr", "mean_tpr", "rank_f1", "test_accuracy", "test_f1")


def train_linear_svc_search(spark: SparkSession, tables: str) -> DataFrame:
    """Squared-hinge linear SVM on compressed, fold-standardised features for six C values."""
    path = stable_dir(spark, "models/linear_svc", model_key(spark, tables, "linear_svc"))
    r = _run(spark, tables, "linear_svc", SVC_GRID, "f1", C.OTHER_SEED, save_to=path)
    s = _summary(spark, r, "c double", "rank_f1")
    return s.select("c", "mean_accuracy", "mean_precision", "mean_recall", "mean_f1", "std_f1", "mean_fpr",
                    "mean_tpr", "rank_f1", "test_accuracy", "test_f1")


def train_time_series_cv_search(spark: SparkSession, tables: str) -> DataFrame:
    """The random forest grid with expanding-window time-series folds."""
    r = _run(spark, tables, "random_forest", FOREST_GRID, "accuracy", C.FOREST_SEED, folds="time")
    s = _summary(spark, r, "max_depth int, n_estimators int", "rank_accuracy")
    return s.select("max_depth", "n_estimators", "mean_accuracy", "std_accuracy", "mean_f1", "mean_fpr",
                    "rank_accuracy", "test_accuracy", "test_f1")


def grid_search_cv(spark: SparkSession, tables: str) -> DataFrame:
    """Generic search: a random forest over depth 1-10 (a linear range) with 100 trees, shuffled
    folds, ranked by accuracy; one row of six metrics per (grid point, fold)."""
    spec = {"max_depth": ("lin", 1, 10, 10, int), "n_estimators": [100]}
    r = _run(spark, tables, "random_forest", spec, "accuracy", C.FOREST_SEED)
    return r.fold_scores.select("grid_point", "fold", *M.METRICS)


def compare_model_families(spark: SparkSession, tables: str) -> DataFrame:
    """All four model families, with their ways of scaling and losses, on the same folds and the same unseen tail.

    The model with the highest mean F1 over the folds is saved with its scaler and feature order.
    """
    _, train, test_rows = _split_training(spark, tables)
    assignment = materialize(splits.kfold_assign(train, FOLDS, C.OTHER_SEED), "folds")
    folds = search.kfold_tables(train, assignment, max(2, min(FOLDS, train.count())))
    result, best = search.compare_families(train, test_rows, CANDIDATES, folds, "f1", C.OTHER_SEED)
    best.save(stable_dir(spark, "models/best_family", model_key(spark, tables, "best_family")))
    names = [(g, family, params.get("scale", "none"), params.get("loss", "none")) for g, (family, params) in enumerate(CANDIDATES)]
    names = spark.createDataFrame(names, "grid_point int, model_family string, scale_type string, loss string")
    return result.join(names, "grid_point").select(
        "model_family", "scale_type", "loss", F.col("mean_f1").alias("cv_f1"), F.col("mean_accuracy").alias("cv_accuracy"),
        "tn", "fp", "fn", "tp", "test_f1", "test_accuracy", F.col("rank").alias("rank_f1"))


def train_event_mlp(spark: SparkSession, tables: str) -> DataFrame:
    """Two hidden layers of 8 on compressed, standardised features, positives weighted 3;
    confusion counts and weighted loss per split."""
    feats = materialize(training_features(spark, tables), "training-set")
    part = materialize(splits.train_val_test_split(feats, 0.2, 0.1), "training-split")
    train = part.where(F.col("split") == "train")
    model = fit_model(train, "mlp", NET, C.OTHER_SEED)
    model.save(fresh_dir(spark, "models/mlp"))
    scored = model.transform(part)
    counts = M.confusion_counts(scored, ["split"], "target", "prediction")
    loss = M.weighted_log_loss(scored, ["split"], 3.0)
    return (counts.join(loss, "split")
            .select("split", F.col("rows").alias("n_rows"), "tn", "fp", "fn", "tp",
                    F.col("loss").alias("weighted_log_loss")))


def saved_model_path(spark: SparkSession, tables: str, family: str = "random_forest") -> str:
    """Path of the refitted model of a family's search, training it if none is saved yet."""
    path = stable_dir(spark, f"models/{family}", model_key(spark, tables, family))
    if not path_exists(spark, f"{path}/meta"):
        {"random_forest": train_random_forest_search, "boosted_trees": train_boosted_trees_search,
         "linear_svc": train_linear_svc_search}[family](spark, tables).collect()
    return path


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Importance of each named feature in the refitted random forest."""
    model = load_model(spark, saved_model_path(spark, tables, "random_forest"))
    imp = model.feature_importances()
    rows = [(i, f, float(v)) for i, (f, v) in enumerate(zip(model.features, imp))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def predict_saved_model(spark: SparkSession, tables: str) -> DataFrame:
    """Score the training feature set with the saved random forest, in its saved order."""
    model = load_model(spark, saved_model_path(spark, tables, "random_forest"))
    feats = training_features(spark, tables)
    return model.transform(feats).select("event_timestamp", "page_title", "prediction", "probability")

