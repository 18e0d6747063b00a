"""Grid search over fold assignments, with every metric recorded per fold.

Every fit is a distributed MLlib (or NumPy-in-tasks) job on written fold tables, one for each
fold and grid point, or one for each fold and all random forests inside the largest; fits run concurrently from a small thread pool, and each is scored by one
aggregate of confusion counts. Only those counts (four numbers per fit) reach the
driver, where they become a DataFrame of fold scores.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editsurge.ml.forest import nested_counts
from editsurge.ml.metrics import METRICS, metrics_from_counts
from editsurge.ml.models import SCALED_FAMILIES, Model, feature_array, fit_model, fit_scaler
from editsurge.session import materialize


def param_range(kind: str, start: float, end: float, count: int, cast=float) -> list:
    """``lin`` or ``geom`` range of ``count`` values from ``start`` to ``end`` inclusive."""
    values = np.linspace(start, end, count) if kind == "lin" else np.geomspace(start, end, count)
    if cast is int:
        return [int(v) for v in values]
    return [float(cast(v)) for v in values]


def expand_grid(spec: dict) -> list[dict]:
    """Parameter sets of a grid: each value is a list, or a ``(kind, start, end, count[, cast])``
    range. Order: the first parameter varies slowest."""
    axes = {}
    for name, v in spec.items():
        if isinstance(v, tuple):
            kind, start, end, count, *rest = v
            axes[name] = param_range(kind, start, end, count, rest[0] if rest else float)
        else:
            axes[name] = list(v)
    names = list(axes)
    return [dict(zip(names, combo)) for combo in itertools.product(*[axes[n] for n in names])]


def counts_of(scored: DataFrame) -> dict:
    y, p = F.col("target"), F.col("prediction")
    r = scored.agg(F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")).first()
    return {k: int(r[k]) for k in ["tn", "fp", "fn", "tp"]}


@dataclass
class SearchResult:
    grid: list[dict]
    fold_scores: DataFrame
    summary: DataFrame
    best: dict
    model: Model
    test_scores: dict


def kfold_tables(rows: DataFrame, folds: DataFrame, k: int):
    """(fold, train, test) from a (sheet_row, fold) assignment."""
    data = rows.join(folds.select("sheet_row", "fold"), "sheet_row")
    data = materialize(data, "fold-rows")
    return [(f, data.where(F.col("fold") != f), data.where(F.col("fold") == f)) for f in range(k)]


def role_tables(rows: DataFrame, folds: DataFrame, k: int):
    """(fold, train, test) from a (fold, sheet_row, role) assignment."""
    data = rows.join(folds.select("fold", "sheet_row", "role"), "sheet_row")
    data = materialize(data, "fold-rows")
    return [(f, data.where((F.col("fold") == f) & (F.col("role") == "train")),
             data.where((F.col("fold") == f) & (F.col("role") == "test"))) for f in range(k)]


def cross_validate(points: list[tuple[str, dict]], fold_tables, seed: int, parallelism: int = 8) -> list[tuple]:
    """(point, fold, tn, fp, fn, tp) of every (family, parameters) point, fitted on each fold's training rows.

    Scalers are fitted once for each fold and kind of scaling and shared by the points that use them.
    Random forests that differ in depth and number of trees only are scored from one fit of the largest.
    """
    kinds = sorted({params.get("scale", "standard") for family, params in points if family in SCALED_FAMILIES})
    groups: dict[tuple, list[int]] = {}
    for g, (family, params) in enumerate(points):
        # A single tree chooses among all features, so it is no part of a larger forest.
        alone = family != "random_forest" or not {"max_depth", "n_estimators"} <= set(params)
        groups.setdefault((g,) if alone else ("forest", params["n_estimators"] == 1), []).append(g)

    def run(job):
        members, f, train, test = job
        family, params = points[members[0]]
        if len(members) == 1:
            model = fit_model(train, family, params, seed, scaler=scalers.get((f, params.get("scale", "standard"))))
            return [(members[0], f, *counts_of(model.transform(test)).values())]
        sizes = [(points[g][1]["max_depth"], points[g][1]["n_estimators"]) for g in members]
        largest = {"max_depth": max(d for d, _ in sizes), "n_estimators": max(n for _, n in sizes)}
        model = fit_model(train, family, largest, seed)
        return [(g, f, *counts) for g, counts in zip(members, nested_counts(model, test, feature_array(model.features), sizes))]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        wanted = [(f, kind, train) for f, train, _ in fold_tables for kind in kinds]
        scalers = dict(pool.map(lambda w: ((w[0], w[1]), fit_scaler(w[2], w[1])), wanted))
        jobs = [(members, f, train, test) for members in groups.values() for f, train, test in fold_tables]
        return sorted(itertools.chain.from_iterable(pool.map(run, jobs)))


def rank_points(fold_scores: DataFrame, metric: str) -> DataFrame:
    """Mean and population deviation of each metric over the folds, and the rank by ``metric`` (ties to the earlier point)."""
    aggs = []
    for m in METRICS:
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_pop(m).alias(f"std_{m}")]
    order = Window.orderBy(F.col(f"mean_{metric}").desc_nulls_last(), F.col("grid_point"))  # one row for each point
    return fold_scores.groupBy("grid_point").agg(*aggs).withColumn("rank", F.row_number().over(order).cast("int"))


def fold_metrics(spark, results: list[tuple]) -> DataFrame:
    counts = spark.createDataFrame(results, "grid_point int, fold int, tn long, fp long, fn long, tp long")
    return metrics_from_counts(counts).select("grid_point", "fold", *METRICS)


def grid_search(train_rows: DataFrame, test_rows: DataFrame | None, family: str, grid: list[dict], fold_tables,
                metric: str, seed: int, parallelism: int = 8) -> SearchResult:
    """Fit every grid point on every fold's training rows, score its test rows with all six
    metrics, rank the grid points by the fold mean of ``metric`` (ties to the earlier
    point), refit the best on all training rows and score the held-out rows."""
    results = cross_validate([(family, params) for params in grid], fold_tables, seed, parallelism)
    fold_scores = fold_metrics(train_rows.sparkSession, results)
    summary = rank_points(fold_scores, metric)
    best = grid[summary.where(F.col("rank") == 1).first()["grid_point"]]
    model = fit_model(train_rows, family, best, seed)
    test_scores = binary_scores(counts_of(model.transform(test_rows))) if test_rows is not None else {}
    return SearchResult(grid, fold_scores, summary, best, model, test_scores)


def compare_families(train_rows: DataFrame, test_rows: DataFrame, points: list[tuple[str, dict]], fold_tables, metric: str,
                     seed: int, parallelism: int = 8) -> tuple[DataFrame, Model]:
    """Rank models of different families on the same folds, and score each on the same held-out rows.

    Returns one row for each point (the columns of ``rank_points`` and ``tn``, ``fp``, ``fn``, ``tp``,
    ``test_f1``, ``test_accuracy`` after refitting on all training rows) and the model ranked first.
    The held-out rows take no part in fitting or ranking.
    """
    spark = train_rows.sparkSession
    summary = rank_points(fold_metrics(spark, cross_validate(points, fold_tables, seed, parallelism)), metric)
    summary = spark.createDataFrame(summary.collect(), summary.schema)  # one row for each point
    models: dict[int, Model] = {}

    def refit(g: int) -> tuple:
        family, params = points[g]
        models[g] = fit_model(train_rows, family, params, seed, scaler=scalers.get(params.get("scale", "standard")))
        counts = counts_of(models[g].transform(test_rows))
        scores = binary_scores(counts)
        return (g, *counts.values(), scores["f1"], scores["accuracy"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        kinds = sorted({params.get("scale", "standard") for family, params in points if family in SCALED_FAMILIES})
        scalers = dict(zip(kinds, pool.map(lambda kind: fit_scaler(train_rows, kind), kinds)))
        tested = list(pool.map(refit, range(len(points))))
    tested = spark.createDataFrame(tested, "grid_point int, tn long, fp long, fn long, tp long, test_f1 double, test_accuracy double")
    return summary.join(tested, "grid_point"), models[summary.where("rank = 1").first()["grid_point"]]


def binary_scores(c: dict) -> dict:
    """The six metrics of one confusion count (same rules as ``metrics_from_counts``)."""
    tn, fp, fn, tp = c["tn"], c["fp"], c["fn"], c["tp"]

    def ratio(a, b):
        return a / b if b else 0.0

    return {"precision": ratio(tp, tp + fp), "recall": ratio(tp, tp + fn),
            "fpr": (fp / (fp + tn)) if (fp + tn) else None, "tpr": ratio(tp, tp + fn),
            "f1": ratio(2 * tp, 2 * tp + fp + fn), "accuracy": ratio(tp + tn, tp + tn + fp + fn)}


def grid_table(spark, grid: list[dict], schema: str) -> DataFrame:
    """The grid as a DataFrame with its ``grid_point`` index (driver-side parameter lists)."""
    names = [s.split()[0] for s in schema.split(",")]
    rows = [(i, *[g.get(n) for n in names]) for i, g in enumerate(grid)]
    return spark.createDataFrame(rows, f"grid_point int, {schema}")
