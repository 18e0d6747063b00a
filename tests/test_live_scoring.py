"""Live scoring on a small made-up feed with known features and items."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from editsurge.ml.models import fit_model
from editsurge.plans import live
from editsurge.sources.tables import read_table
from editsurge.streaming import jobs, landing
from tests.test_models import _table
from tests.test_streaming import _message

NOW = "2026-04-15 15:00:00"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One page with an edit at 8:00 and 20 edits by three editors from 14:00 on; another page with too few."""
    at = lambda hour, minute: dt.datetime(2026, 4, 15, hour, minute, tzinfo=dt.timezone.utc)
    edits = [(at(8, 0), "Quiet_town", "u0")] + [(at(14, 2 * m), "Quiet_town", f"u{m % 3}") for m in range(20)]
    edits += [(at(14, m), "Other_page", "u9") for m in range(10)]
    messages = [(k, 0, ts, _message(k, ts, title, user)) for k, (ts, title, user) in enumerate(edits)]
    messages.append((len(messages), 0, at(14, 59), messages[5][3]))  # a redelivery
    path = str(tmp_path_factory.mktemp("feeds"))
    spark.createDataFrame(messages, landing.RAW_SCHEMA).write.parquet(f"{path}/revcreate_feed.parquet")
    for silent in ("rc_feed", "tagchange_feed"):
        spark.createDataFrame([], landing.RAW_SCHEMA).write.parquet(f"{path}/{silent}.parquet")
    spark.createDataFrame([("Other_page", "Other page", None, None)],
                          "page_title string, title string, description string, thumbnail struct<url string, width int, height int>").write.parquet(f"{path}/page_meta.parquet")
    return path


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    fit_model(_table(spark, 40), "random_forest", {"max_depth": 2, "n_estimators": 3}, seed=1).save(path)
    return path


def test_features_of_the_first_hot_hour(spark, folder):
    (row,) = live.LivePanel(live.live_revisions(spark, folder, NOW)).features().collect()
    assert (row.page_title, row.event_timestamp.hour) == ("Quiet_town", 14)
    known = {"num_pages_cur": 2, "rev_vol_cur": 30, "rev_cnt_cur": 20, "user_count_cur": 3, "max_user_edits_cur": 7, "page_share_cur": 20 / 30,
             "count_1hr_lag": 0, "count_1hr_slope": 20, "roll_count_mean": 20 / 6, "max_burst_cur": 5, "perm_revs_pct": 1}
    assert {c: row[c] for c in known} == pytest.approx(known)


def test_items_and_their_rescoring_on_a_stream(spark, folder, model_path):
    (item,) = live.score_recent_pages(spark, folder, NOW, model_path=model_path).collect()
    assert (item.page_title, item.title, item.event_timestamp) == ("Quiet_town", "Quiet town", "2026-04-15 14:00:00+00:00")
    (streamed,) = jobs.stream_rescore_horizon(spark, folder, model_path=model_path).collect()
    assert all(streamed[c] == item[c] for c in ("page_title", "title", "prediction", "url", "event_timestamp"))


def test_live_revisions_filter_on_time_before_they_are_deduplicated(spark, folder):
    assert read_table(spark, folder, "revcreate_feed").count() == 32
    revs = live.live_revisions(spark, folder, NOW)
    assert revs.count() == 31 and revs.where(F.col("event_timestamp") >= NOW).isEmpty()
