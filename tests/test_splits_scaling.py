"""Splits and scalers against brute-force versions on small rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from editsurge.ml import scaling, splits
from editsurge.operators.labels import row_index


def test_row_index_is_a_bijection_in_order(spark):
    rows = [(h % 7, (h * 37) % 101) for h in range(300)]
    df = spark.createDataFrame(rows, "b long, k long").repartition(5)
    got = row_index(df, "b", ["k"], "i").collect()
    assert sorted(r["i"] for r in got) == list(range(300))
    ordered = sorted(got, key=lambda r: (r["b"], r["k"], r["i"]))
    assert [r["i"] for r in ordered] == list(range(300))


def test_kfold_sizes_and_determinism(spark):
    df = spark.range(103).withColumnRenamed("id", "sheet_row")
    a = {r["sheet_row"]: r["fold"] for r in splits.kfold_assign(df, 5, seed=7).collect()}
    b = {r["sheet_row"]: r["fold"] for r in splits.kfold_assign(df.repartition(7).orderBy(F.rand(3)), 5, seed=7).collect()}
    c = {r["sheet_row"]: r["fold"] for r in splits.kfold_assign(df, 5, seed=8).collect()}
    assert a == b and a != c and len(a) == 103
    sizes = np.bincount(list(a.values()))
    assert sizes.max() - sizes.min() <= 1


def test_holdout_tail(spark):
    df = spark.range(11).select(F.timestamp_seconds(F.col("id") * 3600).alias("event_timestamp"),
                                F.lit("p").alias("page_title"), F.col("id").alias("sheet_row"))
    got = {r["sheet_row"]: r["split"] for r in splits.holdout_split(df, 0.2).collect()}
    assert [k for k, v in sorted(got.items()) if v == "test"] == [8, 9, 10]


def test_shuffled_three_way_split(spark):
    df = spark.range(50).withColumnRenamed("id", "sheet_row")
    split = lambda rows, seed: {r.sheet_row: r.split for r in splits.train_val_test_split(rows, 0.2, 0.1, shuffle_seed=seed).collect()}
    first = split(df, 1)
    # In doubles 0.2 + 0.1 exceeds 0.3, so 16 of 50 rows are held out, as in the split that is not shuffled.
    assert sorted(first.values()) == ["test"] * 6 + ["train"] * 34 + ["validation"] * 10
    assert first == split(df.repartition(3), 1) != split(df, 2)


@pytest.mark.parametrize("bins", [2, 256])
def test_exact_quantiles_match_numpy(spark, bins):
    rng = np.random.default_rng(5)
    columns = {"mixed": np.concatenate([rng.integers(0, 20, 500).astype(float), rng.normal(0, 1, 300)]), "ties": np.repeat([1.0, 2.0, 2.0, 7.0], 200),
               "same": np.full(800, 0.1), "wide": rng.choice([-1.7e308, -1e-300, 0.0, 3e-7, 1.7e308], 800) * rng.random(800)}
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values())] + [(None,) * 4], ", ".join(f"{c} double" for c in columns))
    got = scaling.exact_quantiles(df, columns, [0.0, 0.25, 0.5, 0.75, 0.999], bins)
    for c, v in columns.items():
        for q in got[c]:
            assert got[c][q] == pytest.approx(float(np.quantile(v, q)), rel=1e-12), (c, q)
    assert scaling.exact_quantiles(df.limit(0), ["same"], [0.5]) == {"same": {0.5: None}}


def test_approx_quantiles_within_rank_bound(spark):
    xs = np.arange(5000, dtype=float)
    df = spark.createDataFrame([(float(a),) for a in xs], "x double")
    got = scaling.approx_quantiles(df, ["x"], [0.25, 0.5, 0.75])
    for q in (0.25, 0.5, 0.75):
        assert abs(got["x"][q] - np.quantile(xs, q)) <= 0.001 * len(xs) + 1
        assert got["x"][q] in set(xs)


def test_standard_scale_uses_train_rows_only(spark):
    df = spark.createDataFrame([(1.0, "train"), (3.0, "train"), (100.0, "test")], "x double, split string")
    out = scaling.standard_scale(df, ["x"], df.where(F.col("split") == "train"))
    got = sorted(r["x"] for r in out.collect())
    assert got == pytest.approx([-1.0, 1.0, 98.0])
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [r["x"] for r in scaling.standard_scale(const, ["x"], const).collect()] == [0.0, 0.0]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_splits_number_the_rows_that_have_features(spark, data_dir, name):
    from editsurge.plans import training_set

    folder, keys = os.path.join(data_dir, name), ["sheet_row", "event_timestamp", "page_title"]
    rows = training_set.training_rows(spark, folder)
    want = training_set.training_features(spark, folder).select(keys)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, want.collect()))
    assert "Window" not in rows._jdf.queryExecution().optimizedPlan().toString()
