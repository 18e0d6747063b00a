"""Trees grown inside tasks, against those of MLlib and against each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from editsurge.ml import models, trees
from editsurge.ml.models import fit_model, load_model

NAMES = ["a", "b", "c"]


def _table(spark, n=300):
    """Three features of 20 values each, the target a noisy function of two of them."""
    rng = np.random.default_rng(4)
    x = rng.integers(0, 20, (n, 3)) / 4
    y = (x[:, 0] + rng.normal(0, 0.7, n) > x[:, 1]).astype(int)
    return spark.createDataFrame([(i, *map(float, v), int(t)) for i, (v, t) in enumerate(zip(x, y))], "id int, a double, b double, c double, target int").coalesce(1).cache()


def _probabilities(model, df):
    return [r.probability for r in model.transform(df).orderBy("id").collect()]


@pytest.mark.parametrize("params", [{"max_depth": 3, "n_estimators": 12}, {"max_depth": 2, "n_estimators": 8, "learning_rate": 0.1}])
def test_tasks_grow_the_boosted_trees_of_mllib(spark, monkeypatch, params):
    df = _table(spark)
    grown = fit_model(df, "boosted_trees", params, 1, NAMES)
    monkeypatch.setattr(trees, "TASK_ROWS", 299)
    fitted = fit_model(df, "boosted_trees", params, 1, NAMES)
    assert isinstance(grown, models.NodeTableModel) and isinstance(fitted, models.TreeModel)
    assert _probabilities(grown, df) == pytest.approx(_probabilities(fitted, df), abs=1e-9)
    assert grown.feature_importances() == pytest.approx(fitted.feature_importances(), abs=1e-9)


@pytest.mark.parametrize("family", ["boosted_trees", "random_forest"])
def test_a_fit_takes_few_jobs_whatever_its_trees(spark, family):
    df, sc = _table(spark), spark.sparkContext
    df.count()
    sc.setJobGroup(f"fit {family}", "one fit")
    fit_model(df, family, {"max_depth": 4, "n_estimators": 60}, 1, NAMES)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(f"fit {family}")) <= 6


def test_a_forest_begins_with_the_smaller_forest(spark):
    df = _table(spark)
    small, large = (fit_model(df, "random_forest", {"max_depth": 3, "n_estimators": n}, 9, NAMES).nodes for n in (20, 70))
    assert large.slice(0, small.num_rows).equals(small) and len(set(large["tree"].to_pylist())) == 70


def test_missing_and_endless_values_are_scored_as_in_fitting(spark, tmp_path):
    df = _table(spark).withColumn("a", F.when(F.col("id") % 7 == 0, F.lit(float("nan"))).when(F.col("id") % 7 == 1, F.lit(float("inf"))).when(F.col("id") % 7 > 2, F.col("a")))
    df = df.withColumn("target", (F.col("id") % 7 < 2).cast("int"))
    model = fit_model(df, "boosted_trees", {"max_depth": 2, "n_estimators": 5}, 1, NAMES)
    assert model.transform(df).where("prediction <> target").count() == 0
    model.save(str(tmp_path / "saved"))
    assert _probabilities(load_model(spark, str(tmp_path / "saved")), df) == _probabilities(model, df)
    assert model.transform(df.limit(0)).count() == 0


def test_thresholds_share_out_the_rows():
    assert trees.thresholds(np.array([3.0, 1.0, 1.0, 2.0])).tolist() == [1.5, 2.5] and not len(trees.thresholds(np.ones(5)))
    cuts = trees.thresholds(np.arange(3200.0))
    shares = np.bincount(np.searchsorted(cuts, np.arange(3200.0)))
    assert len(cuts) == 31 and shares.min() >= 99 and shares.max() <= 101
