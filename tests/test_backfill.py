"""Month-wide features and scores, feature drift, title moves and files handed in from outside."""

import bz2
import datetime as dt
import os

import numpy as np
import pytest

from editsurge.ml.models import fit_model
from editsurge.operators.distributions import feature_drift
from editsurge.operators.features import FEATURES
from editsurge.operators.titles import rekey_labels
from editsurge.plans import backfill, training_set
from editsurge.session import fresh_dir
from editsurge.sources import dump, labels


@pytest.fixture(scope="module")
def month(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return folder, training_set.training_features(spark, folder).cache()


def test_labelled_cells_have_their_training_features(spark, month):
    folder, training = month
    every = {(r.event_timestamp, r.page_title): r for r in backfill.hot_page_hour_features_all(spark, folder).collect()}
    shared = [r for r in training.collect() if (r.event_timestamp, r.page_title) in every]
    assert shared and len(every) > len({(r.event_timestamp, r.page_title) for r in shared})
    for r in shared:
        other = every[r.event_timestamp, r.page_title]
        assert np.allclose([float(r[f]) for f in FEATURES], [float(other[f]) for f in FEATURES])


def test_every_hot_hour_is_scored_as_the_saved_model_scores_it(spark, month):
    folder, training = month
    path = fresh_dir(spark, "models/test")
    model = fit_model(training, "random_forest", {"max_depth": 3, "n_estimators": 5}, 1)
    model.save(path)
    items = backfill.score_month_backfill(spark, folder, path).collect()
    feats = backfill.hot_page_hour_features_all(spark, folder)
    want = {(f"{r.event_timestamp:%Y-%m-%d %H:%M:%S}+00:00", r.page_title): r.probability
            for r in model.transform(feats).select("event_timestamp", "page_title", "probability").collect()}
    assert {(r.event_timestamp, r.page_title): r.probability for r in items} == pytest.approx(want)
    assert all(r.url.endswith(r.page_title) and r.title and r.prediction == (r.probability > 0.5) for r in items)


def test_drift_is_the_largest_gap_between_distributions(spark):
    rng = np.random.default_rng(5)
    a = [(1.0, float(x)) for x in rng.integers(0, 40, 300)]
    b = [(2.0, float(x)) for x in rng.integers(5, 60, 170)]
    frames = [spark.createDataFrame(x, "apart double, mixed double") for x in (a, b)]
    got = {r.feature: r for r in feature_drift(*frames, ["apart", "mixed"]).collect()}
    x, y = np.array(a)[:, 1], np.array(b)[:, 1]
    assert got["apart"].drift == 1 and (got["apart"].a_rows, got["apart"].b_rows) == (300, 170)
    assert got["mixed"].drift == pytest.approx(max(abs((x <= v).mean() - (y <= v).mean()) for v in range(60)))
    assert got["mixed"].a_mean == pytest.approx(x.mean()) and got["mixed"].b_mean == pytest.approx(y.mean())


def test_drift_against_an_empty_table(spark):
    some = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    row = feature_drift(some, some.limit(0), ["x"]).first()
    assert (row.a_rows, row.b_rows, row.a_mean, row.b_mean, row.drift) == (2, 0, 1.5, None, None)
    row = feature_drift(some.limit(0), some.limit(0), ["x"]).first()
    assert (row.a_rows, row.b_rows, row.drift) == (0, 0, None)


def test_labels_follow_their_page_only_within_the_hour(spark):
    at = lambda h, m=0: dt.datetime(2026, 3, 1, h, m)
    revs = spark.createDataFrame([
        (at(1, 5), "Old", "New"), (at(1, 9), "Old", "New"), (at(2, 1), "Old", "Other"), (at(2, 2), "Old", "New"),
        (at(3, 1), "Old", "Old"), (at(3, 2), "Old", "New"), (at(4, 1), None, "New"), (at(4, 1), "Old", None)],
        "event_timestamp timestamp, page_title_historical string, page_title string")
    sheet = spark.createDataFrame([(n, at(h), t) for n, (h, t) in enumerate([(1, "Old"), (2, "Old"), (3, "Old"), (4, "Old"), (1, "old"), (1, None), (1, "Old")])],
                                  "sheet_row int, event_timestamp timestamp, sheet_title string")
    got = [(r.status, r.page_title) for r in rekey_labels(sheet, revs).orderBy("sheet_row").collect()]
    assert got == [("renamed", "New"), ("ambiguous", "Old"), ("current", "Old"), ("unmatched", "Old"), ("unmatched", "old"),
                   ("unmatched", None), ("renamed", "New")]


def test_hand_made_sheets_in_any_column_order(spark, tmp_path):
    # Made-up sheets: an unnamed index, extra columns, quoted text with line breaks.
    head = f'"{labels.CLASS_HEADER}"'
    (tmp_path / "a.csv").write_text(f',page_title,{head},event_timestamp,COMMENT,SECOND_CLASS\n7,NaN, EVENT,2026-03-01 05:00:00,"a ""b"",\nc",\n')
    (tmp_path / "b.csv").write_text(f',COMMENT,extra,event_timestamp,page_title,SECOND_CLASS,{head}\n0,,x,2026-03-02 00:00:00,"É, é",NONE,None\n')
    got = labels.read_hand_sheets(spark, {"a": str(tmp_path / "a.csv"), "b": str(tmp_path / "b.csv")}).orderBy("sheet_version").collect()
    assert [tuple(r) for r in got] == [("a", 7, dt.datetime(2026, 3, 1, 5), "NaN", " EVENT", "", 'a "b",\nc'),
                                       ("b", 0, dt.datetime(2026, 3, 2), "É, é", "None", "NONE", "")]


@pytest.mark.parametrize("compressed", [True, False])
def test_lines_keep_their_number_when_a_file_is_read_in_blocks(spark, tmp_path, compressed):
    lines = [f"line {i}\rrest" if i % 7 else "" for i in range(3000)]
    for name in ("x.tsv", "y z.tsv"):
        text = "".join(x + "\n" for x in lines).encode()
        (tmp_path / (name + ".bz2" * compressed)).write_bytes(bz2.compress(text) if compressed else text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = dump.read_numbered_lines(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [tuple(r) for r in got] == [(name, i, x) for name in ("x.tsv", "y z.tsv") for i, x in enumerate(lines)]
