"""Model invariants on a small learnable table built by the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from editsurge.ml import net, search, svm
from editsurge.ml.models import fit_model, load_model
from editsurge.operators.features import FEATURES


def _table(spark, n=120, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.random(len(FEATURES))
        target = int(x[FEATURES.index("revert_revs_pct")] < 0.35)
        vals = [bool(v > 0.5) if c == "cur_yr_in_title" else float(v) for c, v in zip(FEATURES, x)]
        rows.append((i, target, *vals))
    schema = "sheet_row long, target int, " + ", ".join(
        f"{c} {'boolean' if c == 'cur_yr_in_title' else 'double'}" for c in FEATURES)
    return spark.createDataFrame(rows, schema)


def _accuracy(model, df):
    r = model.transform(df).agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    return r


@pytest.mark.parametrize("family,params", [
    ("random_forest", {"max_depth": 4, "n_estimators": 20}),
    ("boosted_trees", {"max_depth": 2, "n_estimators": 10}),
    ("linear_svc", {"c": 1.0}),
    ("linear_svc", {"c": 1.0, "loss": "hinge", "scale": "robust"}),
    ("mlp", {"passes": 30, "batch_size": 8, "dropout": 0.0, "pos_weight": 1.0}),
])
def test_beats_majority_and_round_trips(spark, family, params, tmp_path):
    df = _table(spark).cache()
    train, test = df.where(F.col("sheet_row") < 90), df.where(F.col("sheet_row") >= 90)
    model = fit_model(train, family, params, seed=1)
    majority = max(test.agg(F.avg("target")).first()[0], 1 - test.agg(F.avg("target")).first()[0])
    assert _accuracy(model, test) > majority
    model.save(str(tmp_path / family))
    back = load_model(spark, str(tmp_path / family))
    a = sorted((r["sheet_row"], r["prediction"]) for r in model.transform(test).collect())
    b = sorted((r["sheet_row"], r["prediction"]) for r in back.transform(test.select(*reversed(test.columns))).collect())
    assert a == b


def test_smaller_forests_are_scored_from_one_fit_of_the_largest(spark, monkeypatch):
    df = _table(spark, 200).withColumn("target", F.when(F.col("sheet_row") % 5 == 0, 1 - F.col("target")).otherwise(F.col("target"))).cache()
    train, test = df.where("sheet_row < 120").coalesce(1), df.where("sheet_row >= 120")
    # One tree sees all rows and features, so a fit with each depth is the same tree, cut.
    grid = [{"max_depth": d, "n_estimators": 1} for d in (1, 2, 4, 6)]
    alone = [tuple(search.counts_of(fit_model(train, "random_forest", p, 7).transform(test)).values()) for p in grid]
    fits = []
    monkeypatch.setattr(search, "fit_model", lambda *a, **k: fits.append(a[2]) or fit_model(*a, **k))
    found = search.cross_validate([("random_forest", p) for p in grid], [(0, train, test)], 7)
    assert found == [(g, 0, *counts) for g, counts in enumerate(alone)] and len(set(alone)) > 1 and fits == [grid[-1]]
    larger = [{"max_depth": d, "n_estimators": n} for d in (2, 5) for n in (5, 20)]
    found = search.cross_validate([("random_forest", p) for p in larger], [(0, train, test)], 7)
    whole = search.counts_of(fit_model(train, "random_forest", larger[-1], 7).transform(test))
    assert found[-1] == (3, 0, *whole.values()) and [sum(r[2:]) for r in found] == [80] * 4 and len(fits) == 2


def test_importances_sum_to_one_and_skip_constants(spark):
    df = _table(spark).withColumn("page_ent_cur", F.lit(0.5))
    model = fit_model(df, "random_forest", {"max_depth": 3, "n_estimators": 10}, seed=1)
    imp = dict(zip(model.features, model.feature_importances()))
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert imp["page_ent_cur"] == 0.0


def test_squared_hinge_matches_local_newton(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 3))
    y = (x[:, 0] - 0.5 * x[:, 1] + 0.2 * rng.normal(size=60) > 0).astype(int)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, target int")
    w = svm.fit_svm(df, ["a", "b", "c"], "target", c=0.5)
    xa = np.hstack([x, np.ones((60, 1))])
    ys = np.where(y == 1, 1.0, -1.0)

    def objective(v):
        m = np.maximum(0, 1 - ys * (xa @ v))
        return 0.5 * v @ v + 0.5 * np.sum(m * m)

    # Brute-force check: no small perturbation improves the objective.
    base = objective(w)
    for d in np.eye(4):
        for s in (1e-3, -1e-3):
            assert objective(w + s * d) >= base - 1e-9


def least_hinge_objective(x, y, c):
    """The optimum by coordinate descent on the dual, one row at a time."""
    alpha, w = np.zeros(len(y)), np.zeros(x.shape[1])
    for _ in range(5000):
        for i in range(len(y)):
            new = np.clip(alpha[i] + (1 - y[i] * (x[i] @ w)) / (x[i] @ x[i]), 0, c)
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return 0.5 * w @ w + c * np.maximum(0, 1 - y * (x @ w)).sum()


@pytest.mark.parametrize("c", [0.05, 2.0])
def test_hinge_reaches_the_least_objective(spark, c):
    rng = np.random.default_rng(2)
    x = np.hstack([rng.normal(size=(40, 2)), np.ones((40, 1))])
    y = np.where(x[:, 0] + 0.7 * rng.normal(size=40) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(float(a), float(b), int(t > 0)) for (a, b, _), t in zip(x, y)], "a double, b double, target int")
    w = svm.fit_svm(df, ["a", "b"], c=c, loss="hinge")
    assert 0.5 * w @ w + c * np.maximum(0, 1 - y * (x @ w)).sum() == pytest.approx(least_hinge_objective(x, y, c), rel=1e-2, abs=c * 40 * 5e-4)


@pytest.mark.parametrize("loss", ["hinge", "squared_hinge"])
def test_svm_takes_the_same_steps_in_one_task_and_in_many(spark, monkeypatch, loss):
    df, sc = spark.range(60).selectExpr("id % 7 / 7 AS a", "id % 5 / 5 AS b", "int(id % 7 + id % 3 > 4) AS target"), spark.sparkContext
    sc.setJobGroup(f"svm {loss}", "one fit")
    one = svm.fit_svm(df, ["a", "b"], loss=loss)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(f"svm {loss}")) <= 4
    monkeypatch.setattr(svm, "TASK_ROWS", 59)
    assert svm.fit_svm(df, ["a", "b"], loss=loss) == pytest.approx(one, abs=1e-6)


def test_net_gradient_is_the_slope_of_its_loss():
    rng, sizes = np.random.default_rng(0), [3, 4, 4, 1]
    w, x, y = net.starting_weights(sizes, 1), rng.normal(size=(9, 3)), rng.integers(0, 2, 9).astype(float)
    gradient = net.loss_and_gradient(w, sizes, x, y, 3.0)[1]
    for k in range(len(w)):
        d = np.eye(len(w))[k] * 1e-6
        slope = (net.loss_and_gradient(w + d, sizes, x, y, 3.0)[0] - net.loss_and_gradient(w - d, sizes, x, y, 3.0)[0]) / 2e-6
        assert gradient[k] == pytest.approx(slope, abs=1e-5)


@pytest.mark.parametrize("shard_rows", [1000, 30])
def test_net_depends_on_the_seed_not_on_partitions(spark, shard_rows):
    df = spark.range(100).select(F.array(F.col("id") % 7 / 7.0, F.col("id") % 3 / 3.0).alias("x"), (F.col("id") % 7 > 3).cast("int").alias("y"))
    fit = lambda rows, seed: net.fit_net(rows, F.col("x"), F.col("y"), 2, seed, passes=2, batch_size=16, shard_rows=shard_rows)
    first = fit(df.repartition(1), 5)
    assert np.array_equal(first, fit(df.repartition(6), 5)) and not np.array_equal(first, fit(df, 6))


def test_families_are_ranked_on_folds_and_scored_on_the_tail(spark):
    """Two folds with known members and two candidates for each of two families."""
    df = _table(spark, n=90).persist()
    train, test = df.where("sheet_row < 60"), df.where("sheet_row >= 60")
    folds = [(f, train.where(F.col("sheet_row") % 2 != f), train.where(F.col("sheet_row") % 2 == f)) for f in (0, 1)]
    points = [("random_forest", {"max_depth": 1, "n_estimators": 1}), ("random_forest", {"max_depth": 4, "n_estimators": 10}),
              ("linear_svc", {"c": 0.1, "scale": "robust"}), ("linear_svc", {"c": 0.1, "scale": "standard"})]
    table, best = search.compare_families(train, test, points, folds, "f1", seed=3)
    got = {r.grid_point: r for r in table.collect()}
    assert sorted(r["rank"] for r in got.values()) == [1, 2, 3, 4]
    order = sorted(got, key=lambda g: (-got[g].mean_f1, g))
    assert [got[g]["rank"] for g in order] == [1, 2, 3, 4]
    for g, (family, params) in enumerate(points):
        by_hand = [search.binary_scores(search.counts_of(fit_model(a, family, params, 3).transform(b)))["f1"] for _, a, b in folds]
        assert got[g].mean_f1 == pytest.approx(np.mean(by_hand))
    assert best.family == points[order[0]][0]
    counts = search.counts_of(best.transform(test))
    assert counts == {c: got[order[0]][c] for c in counts} and sum(counts.values()) == 30
