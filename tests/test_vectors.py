"""Hand-computed test vectors for the statistics, thresholds, splits and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from editsurge.ml import metrics as M
from editsurge.ml import splits
from editsurge.operators import activity as act
from editsurge.operators import timeseries as ts
from editsurge.operators.features import compress_features, FEATURES
from editsurge.functions.stats import entropy_from_counts


def panel(spark, xs, page="P"):
    rows = [(page, t, x, x) for t, x in enumerate(xs) if x != 0]
    return spark.createDataFrame(rows, "page_title string, t long, rev_cnt long, user_cnt long")


SERIES = [0, 3, 0, 0, 1, 20, 7, 0]


def by_t(df):
    return {r["t"]: r for r in df.collect()}


def test_rolling_vector(spark):
    p = ts.rolling_columns(panel(spark, SERIES), {"rev_cnt": "count"}, n=6, shape_of="rev_cnt")
    r = by_t(p)
    assert r[1]["roll_count_mean"] is None and r[4]["roll_count_sum"] is None
    assert r[5]["roll_count_sum"] == pytest.approx(24)
    assert r[5]["roll_count_mean"] == pytest.approx(4.0)
    assert r[5]["roll_count_var"] == pytest.approx(62.8)
    assert r[5]["roll_count_skew"] == pytest.approx(2.336499, abs=1e-6)
    assert r[5]["roll_count_kurt"] == pytest.approx(5.532983, abs=1e-6)
    assert r[6]["roll_count_mean"] == pytest.approx(5.166667, abs=1e-6)
    assert r[6]["roll_count_skew"] == pytest.approx(1.890418, abs=1e-6)
    assert r[6]["roll_count_kurt"] == pytest.approx(3.582019, abs=1e-6)


def test_rolling_idle_row_output_matches_dense(spark):
    # t = 7 is idle: densify, then the same expressions give the dense values.
    p = panel(spark, SERIES).withColumn("event_timestamp", F.timestamp_seconds(F.col("t") * 3600))
    dense = ts.densify(p.drop("t"), "1970-01-01 00:00:00", "1970-01-01 07:00:00", ["rev_cnt", "user_cnt"])
    dense = ts.with_bin_index(dense, "1970-01-01 00:00:00")
    r = by_t(ts.rolling_columns(dense, {"rev_cnt": "count"}, n=6, shape_of="rev_cnt"))
    assert r[7]["roll_count_mean"] == pytest.approx(4.666667, abs=1e-6)
    assert r[7]["roll_count_var"] == pytest.approx(63.866667, abs=1e-6)
    assert r[7]["roll_count_skew"] == pytest.approx(1.918231, abs=1e-6)
    assert r[7]["roll_count_kurt"] == pytest.approx(3.516558, abs=1e-6)


def test_constant_window(spark):
    r = by_t(ts.rolling_columns(panel(spark, [2] * 6), {"rev_cnt": "count"}, n=6, shape_of="rev_cnt"))
    assert (r[5]["roll_count_var"], r[5]["roll_count_skew"], r[5]["roll_count_kurt"]) == (0.0, 0.0, -3.0)
    c = by_t(ts.rolling_cov_corr(panel(spark, [2] * 6), "rev_cnt", None, n=6))
    assert c[5]["roll_cov"] == 0.0 and c[5]["roll_corr"] is None


def test_ewm_vector(spark):
    p = panel(spark, SERIES + [0])
    p = spark.createDataFrame([("P", t, x, x) for t, x in enumerate(SERIES)], "page_title string, t long, rev_cnt long, user_cnt long")
    r = by_t(ts.ewm_columns(p, "rev_cnt", span=6, mean_name="m", var_name="v"))
    assert r[4]["m"] is None
    for t, mean, var in [(5, 7.082059, 105.639806), (6, 7.056156, 70.836323), (7, 4.893574, 61.555777)]:
        assert r[t]["m"] == pytest.approx(mean, abs=1e-6)
        assert r[t]["v"] == pytest.approx(var, abs=1e-6)


def test_ewm_sparse_equals_dense(spark):
    dense = spark.createDataFrame([("P", t, x, x) for t, x in enumerate(SERIES)],
                                  "page_title string, t long, rev_cnt long, user_cnt long")
    a = by_t(ts.ewm_columns(dense, "rev_cnt", "user_cnt", span=6, mean_name="m", var_name="v", cov_name="c"))
    b = by_t(ts.ewm_columns(panel(spark, SERIES), "rev_cnt", "user_cnt", span=6, mean_name="m", var_name="v",
                            cov_name="c"))
    for t in b:
        assert b[t]["m"] == pytest.approx(a[t]["m"]) if a[t]["m"] is not None else b[t]["m"] is None
        if a[t]["c"] is not None:
            assert b[t]["c"] == pytest.approx(a[t]["c"])
            assert b[t]["c"] == pytest.approx(b[t]["v"])


def test_lags_and_slopes(spark):
    r = by_t(ts.lags_and_slopes(panel(spark, SERIES), "rev_cnt", ks=range(1, 4)))
    assert [r[5][f"count_{k}hr_lag"] for k in (1, 2, 3)] == [1, 0, 0]
    assert [r[5][f"count_{k}hr_slope"] for k in (1, 2, 3)] == pytest.approx([19, 10, 6.666667], abs=1e-6)
    assert r[1]["count_2hr_lag"] is None and r[1]["count_1hr_lag"] == 0


def test_entropy_vector(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("b", 1), ("c", 2), ("c", 1), ("c", 1)], "g string, n long")
    got = {r["g"]: r["h"] for r in df.groupBy("g").agg(entropy_from_counts(F.col("n")).alias("h")).collect()}
    assert got["a"] == 0.0
    assert got["b"] == pytest.approx(0.693147, abs=1e-6)
    assert got["c"] == pytest.approx(1.039721, abs=1e-6)


def test_burst_vector(spark):
    rows = [("P", 0, m, 1) for m in (0, 9, 9, 10, 10, 59)] + [("P", 1, 0, 1)]
    df = spark.createDataFrame(rows, "page_title string, h long, minute int, edits long") \
        .withColumn("event_timestamp", F.timestamp_seconds(F.col("h") * 3600)).drop("h")
    df = df.groupBy("page_title", "event_timestamp", "minute").agg(F.sum("edits").alias("edits"))
    got = {r["event_timestamp"].hour: r["max_burst_cur"] for r in act.max_burst(df, 10).collect()}
    assert got == {0: 4, 1: 1}


def test_hot_threshold(spark):
    df = spark.createDataFrame([(15, 2), (14, 9), (40, 1)], "revision_count long, num_unique_users long")
    assert [tuple(r) for r in act.filter_hot(df).collect()] == [(15, 2)]


def test_compress_kurtosis_vector(spark):
    kurt = FEATURES.index("roll_count_kurt")
    rows = []
    for k in (-3.0, -1.0, 1.0):
        row = [0.0] * len(FEATURES)
        row[kurt] = k
        rows.append(tuple(row))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES))
    got = sorted(r["roll_count_kurt"] for r in compress_features(df).collect())
    assert got == pytest.approx([0.0, 0.0, 0.693147], abs=1e-6)


def test_three_way_split_vector(spark):
    df = spark.range(100).select(F.lit(0).cast("timestamp").alias("event_timestamp"),
                                 F.lit("p").alias("page_title"), F.col("id").alias("sheet_row"))
    got = {r["split"]: r["n"] for r in splits.train_val_test_split(df).groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert got == {"train": 69, "validation": 20, "test": 11}


def test_time_series_fold_vector(spark):
    df = spark.range(10).select(F.col("id").alias("position"), F.col("id").alias("sheet_row"))
    out = splits.time_series_folds(df, k=3).collect()
    tests = {f: sorted(r["sheet_row"] for r in out if r["fold"] == f and r["role"] == "test") for f in range(3)}
    trains = {f: sorted(r["sheet_row"] for r in out if r["fold"] == f and r["role"] == "train") for f in range(3)}
    assert tests == {0: [4, 5], 1: [6, 7], 2: [8, 9]}
    assert trains == {0: [0, 1, 2, 3], 1: list(range(6)), 2: list(range(8))}


def test_metrics_vector(spark):
    counts = spark.createDataFrame([(4, 1, 2, 3)], "tn long, fp long, fn long, tp long")
    r = M.metrics_from_counts(counts).first()
    assert (r["precision"], r["recall"], r["fpr"]) == pytest.approx((0.75, 0.6, 0.2))
    assert r["f1"] == pytest.approx(0.666667, abs=1e-6) and r["accuracy"] == pytest.approx(0.7)
    none_neg = M.metrics_from_counts(spark.createDataFrame([(0, 0, 0, 0)], "tn long, fp long, fn long, tp long")).first()
    assert none_neg["fpr"] is None and none_neg["precision"] == 0.0


def test_weighted_loss_vector(spark):
    df = spark.createDataFrame([("r", 1, 0.0), ("r", 0, 0.0)], "run_id string, target int, logit double")
    r = M.weighted_log_loss(df, ["run_id"], 3.0).first()
    assert r["loss"] == pytest.approx(1.386294, abs=1e-6) and r["rows"] == 2
    big = spark.createDataFrame([("r", 1, -800.0), ("r", 0, 800.0)], "run_id string, target int, logit double")
    assert math.isfinite(M.weighted_log_loss(big, ["run_id"], 3.0).first()["loss"])


def test_threshold_tie_is_positive(spark):
    df = spark.createDataFrame([(0.0, 1), (-1e-9, 0)], "logit double, target int")
    got = [r["predicted"] for r in M.threshold_scores(df).collect()]
    assert got == [1, 0]
