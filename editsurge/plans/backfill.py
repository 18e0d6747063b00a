"""Jobs over every hot page-hour of the dump month: features, scores, and drift against live pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.ml.models import load_model
from editsurge.operators import activity as act
from editsurge.operators import feeds as fd
from editsurge.operators import revisions as rv
from editsurge.operators.distributions import feature_drift
from editsurge.operators.features import FEATURES, assemble_features, finalize_features
from editsurge.plans import config as C
from editsurge.plans.history import shared_month_revisions
from editsurge.plans.live import live_hot_features
from editsurge.plans.models import saved_model_path
from editsurge.plans.training_set import training_features
from editsurge.session import fresh_dir, materialize
from editsurge.sources import featureset as fs
from editsurge.sources.items import read_items, write_items
from editsurge.sources.tables import read_table


def hot_page_hour_features_all(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The 33 features of every hot page-hour of the month, labelled or not, as a written feature set.

    Windows see all active hours of a page, so the panel is cut to the pages with a hot hour
    before they are computed, not to the hot hours. Hours without a full window drop out.
    """
    revs = shared_month_revisions(spark, tables)
    panel = materialize(act.page_activity(act.page_user_activity(revs)), "month-panel")
    hot = act.filter_hot(panel, C.MIN_EDITS, C.MIN_USERS, "rev_cnt", "user_cnt").select("event_timestamp", "page_title")
    pages = rv.distinct_pages(hot)
    minutes = act.minute_counts(rv.restrict_to_pages(revs, pages)).join(hot, ["event_timestamp", "page_title"], "left_semi")
    feats = finalize_features(assemble_features(
        hot, rv.restrict_to_pages(panel, pages), act.global_activity(revs), act.max_burst(minutes, C.BURST_WIDTH),
        C.MONTH_START, span=C.SPAN, window=C.WINDOW))
    path = f"{out_dir or fresh_dir(spark, 'feature-set')}/features"
    fs.write_feature_set(feats, path)
    return fs.read_feature_set(spark, path).select("event_timestamp", "page_title", *FEATURES)


def score_month_backfill(spark: SparkSession, tables: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every hot page-hour of the month with the saved random forest and publish the items."""
    model = load_model(spark, model_path or saved_model_path(spark, tables))
    scored = model.transform(hot_page_hour_features_all(spark, tables)).select(
        "page_title", "event_timestamp", F.col("prediction").cast("int").alias("prediction"), "probability")
    path = f"{out_dir or fresh_dir(spark, 'items')}/items"
    write_items(fd.enrich_pages(scored, read_table(spark, tables, "page_meta"), C.WIKI_BASE), path)
    return read_items(spark, path, probability=True).select(
        "page_title", "event_timestamp", "prediction", "probability", "title", "description", "url", "thumbnail")


def live_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far each feature of the pages now being scored has moved from the training rows."""
    drift = feature_drift(training_features(spark, tables).select(*FEATURES), live_hot_features(spark, tables).select(*FEATURES), FEATURES)
    return drift.select("feature", F.col("a_rows").alias("train_rows"), F.col("b_rows").alias("live_rows"),
                        F.col("a_mean").alias("train_mean"), F.col("b_mean").alias("live_mean"), "drift")
