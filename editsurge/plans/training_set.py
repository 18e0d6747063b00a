"""Label-sheet jobs and the training feature set built from the dump and the later sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.functions.edits import history_url
from editsurge.functions.time import utc_literal
from editsurge.ml import scaling, splits
from editsurge.operators import activity as act
from editsurge.operators import labels as lab
from editsurge.operators import revisions as rv
from editsurge.operators import timeseries as ts
from editsurge.operators.features import FEATURES, assemble_features, compress_features, finalize_features
from editsurge.plans import config as C
from editsurge.plans.history import all_time_revisions, month_revisions, page_hour_counts, shared_month_revisions
from editsurge.session import fresh_dir, materialize
from editsurge.sources import featureset as fs
from editsurge.sources import labels as sheets
from editsurge.sources.tables import read_table

PANEL_ORDER = ["rev_cnt", "user_cnt", "max_cnt_user", "user_ent", "revert_cnt", "perm_cnt", "minor_cnt",
               "mob_edits", "web_mob_edits", "rev_diff_bytes_total", "rev_bytes_total"]


def label_sheet(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "label_sheet")


def labelled_targets(spark: SparkSession, tables: str, version: str = C.CURRENT_SHEET) -> DataFrame:
    """Binary targets of the later sheet; blank or unknown classes dropped, EVENT positive."""
    t = lab.encode_labels(lab.sheet_version(label_sheet(spark, tables), version))
    return t.select("sheet_row", "event_timestamp", "page_title", "label", "target")


def label_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Keys labelled more than once within a sheet, and whether their classes disagree."""
    return lab.label_key_conflicts(label_sheet(spark, tables)).select(
        "sheet_version", "event_timestamp", "page_title", "n_rows", "n_labels", "conflicting")


def unmatched_label_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled page-hours of the later sheet with no article activity in the dump month."""
    cells = month_revisions(spark, tables).select(
        act.hour_floor("event_timestamp").alias("event_timestamp"), "page_title")
    return lab.unmatched_label_keys(labelled_targets(spark, tables), cells).select(
        "sheet_row", "event_timestamp", "page_title", "label")


def hot_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return act.filter_hot(page_hour_counts(spark, tables), C.MIN_EDITS, C.MIN_USERS)


def carry_previous_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Hot candidates with the earlier sheet's class, second class and comment, or ''."""
    prev = lab.sheet_version(label_sheet(spark, tables), C.PREVIOUS_SHEET)
    out = lab.carry_labels(hot_candidates(spark, tables), prev)
    return out.select("event_timestamp", "page_id", "page_title", "label", "second_class", "comment")


def surviving_label_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys of the earlier sheet that are still hot candidates in the current dump."""
    prev = lab.sheet_version(label_sheet(spark, tables), C.PREVIOUS_SHEET)
    return lab.surviving_label_keys(prev, hot_candidates(spark, tables))


def label_candidates(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(full counts table with positions and URLs, hot candidate sheet with carried labels).

    The counts are written once: their positions and the sheet are derived from the written table.
    """
    counts = materialize(act.page_bin_counts(all_time_revisions(spark, tables)), "page-hour-counts")
    counts = lab.row_index(counts, "event_timestamp", ["page_id"], "counts_row")
    counts = counts.withColumn("page_url", history_url(C.WIKI_BASE, F.col("page_title")))
    counts = counts.select("counts_row", "event_timestamp", "page_id", "page_title", "revision_count",
                           "page_is_deleted", "num_unique_users", "page_url")
    hot = act.filter_hot(counts, C.MIN_EDITS, C.MIN_USERS)
    prev = lab.sheet_version(label_sheet(spark, tables), C.PREVIOUS_SHEET)
    sheet = lab.carry_labels(hot, prev)
    return counts, sheet.select(*counts.columns, "label", "second_class", "comment")


def extract_label_candidates(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Hot page-hours for hand labelling, with earlier labels carried over.

    Writes the full counts table and the candidate sheet under ``out_dir`` (a fresh folder
    of the work root by default) and returns the sheet as read back from disk.
    """
    out_dir = out_dir or fresh_dir(spark, "label-candidates")
    counts, sheet = label_candidates(spark, tables)
    sheets.write_counts_table(counts, f"{out_dir}/counts")
    sheets.write_label_sheet(sheet, f"{out_dir}/sheet")
    return sheets.read_label_sheet(spark, f"{out_dir}/sheet")


def label_sheet_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the candidate sheet as CSV and read it back unchanged."""
    back = extract_label_candidates(spark, tables)
    return back.select("counts_row", "event_timestamp", "page_id", "page_title", "label", "second_class",
                       "comment")


def restrict_to_labelled_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every article revision of the month for pages that carry a valid label."""
    revs = month_revisions(spark, tables)
    pages = rv.distinct_pages(labelled_targets(spark, tables))
    return rv.restrict_to_pages(revs, pages).select("revision_id", "event_timestamp", "page_title")


def labelled_panel(spark: SparkSession, tables: str, revs: DataFrame | None = None) -> DataFrame:
    revs = revs if revs is not None else month_revisions(spark, tables)
    pages = rv.distinct_pages(labelled_targets(spark, tables))
    return act.page_activity(act.page_user_activity(rv.restrict_to_pages(revs, pages)))


def dense_page_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Zero-filled hourly grid of the labelled pages over the month."""
    return ts.densify(labelled_panel(spark, tables), C.MONTH_START, C.GRID_END, PANEL_ORDER)


def training_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 33 features and the target of every usable labelled page-hour of the month.

    The hourly global series is computed over all pages; the page panel, windows and
    bursts only for the labelled pages (a semi-join reduction before the shuffles).
    """
    revs = shared_month_revisions(spark, tables)
    targets = labelled_targets(spark, tables)
    pages = rv.distinct_pages(targets)
    page_revs = rv.restrict_to_pages(revs, pages)
    panel = act.page_activity(act.page_user_activity(page_revs))
    burst = act.max_burst(act.minute_counts(page_revs), C.BURST_WIDTH)
    glob = act.global_activity(revs)
    keys = targets.select("sheet_row", "event_timestamp", "page_title", "target")
    feats = assemble_features(keys, panel, glob, burst, C.MONTH_START, span=C.SPAN, window=C.WINDOW)
    return finalize_features(feats)


def build_training_features(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Build, write (with column roles) and return the training feature set."""
    out_dir = out_dir or fresh_dir(spark, "feature-set")
    feats = training_features(spark, tables)
    fs.write_feature_set(feats, f"{out_dir}/features", extra=["sheet_row"])
    unmatched_label_keys(spark, tables).write.mode("overwrite").parquet(f"{out_dir}/unmatched_keys")
    back = fs.read_feature_set(spark, f"{out_dir}/features")
    return back.select("sheet_row", "event_timestamp", "page_title", "target", *FEATURES)


def feature_set_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Write the feature set and read its column roles and order back from the files."""
    out_dir = fresh_dir(spark, "feature-set")
    fs.write_feature_set(training_features(spark, tables), f"{out_dir}/features")
    return fs.roles_table(spark, fs.read_feature_set(spark, f"{out_dir}/features"))


def compressed_training_features(spark: SparkSession, tables: str) -> DataFrame:
    return compress_features(training_features(spark, tables))


def compressed_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compressed training features: log1p / tanh squashing, year flag as 0/1, missing as 0."""
    return compressed_training_features(spark, tables).select("event_timestamp", "page_title", "target", *FEATURES)


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The labelled page-hours that have features, found without computing them.

    Those are the hours in which a known editor was active and before which the month has a full window.
    """
    active = month_revisions(spark, tables).where(F.col("event_user_text_historical").isNotNull()).select(
        act.hour_floor("event_timestamp").alias("event_timestamp"), "page_title").distinct()
    warm = utc_literal(C.MONTH_START) + F.expr(f"INTERVAL {max(C.WINDOW, C.SPAN) - 1} HOURS")
    targets = labelled_targets(spark, tables).where(F.col("event_timestamp") >= warm)
    return targets.join(active, ["event_timestamp", "page_title"], "left_semi").select("sheet_row", "event_timestamp", "page_title")


def holdout_split(spark: SparkSession, tables: str, test: float = 0.2) -> DataFrame:
    """Unshuffled split: the last fifth of the training rows in time order is the test set."""
    return splits.holdout_split(training_rows(spark, tables), test).select("sheet_row", "split")


def train_val_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Unshuffled train / validation / test split with validation 0.2 and test 0.1."""
    return splits.train_val_test_split(training_rows(spark, tables), 0.2, 0.1).select("sheet_row", "split")


def _train_positions(spark: SparkSession, tables: str) -> DataFrame:
    return splits.holdout_split(training_rows(spark, tables)).where(F.col("split") == "train")


def kfold_assign(spark: SparkSession, tables: str, k: int = 5, seed: int = C.FOREST_SEED) -> DataFrame:
    """Five shuffled folds of near-equal size over the training rows (test tail excluded)."""
    return splits.kfold_assign(_train_positions(spark, tables), k, seed).select("sheet_row", "fold")


def time_series_folds(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over the training rows in time order."""
    return splits.time_series_folds(_train_positions(spark, tables), k).select("fold", "sheet_row", "role")


def _scaled(spark: SparkSession, tables: str, method: str) -> DataFrame:
    comp = materialize(compressed_training_features(spark, tables), "training-set")
    part = splits.holdout_split(comp.select("sheet_row", "event_timestamp", "page_title")).select("sheet_row", "split")
    rows = materialize(comp.join(part, "sheet_row"), "training-split")
    train = rows.where(F.col("split") == "train")
    if method == "standard":
        out = scaling.standard_scale(rows, FEATURES, train)
    else:
        out = scaling.robust_scale(rows, FEATURES, train, exact=(method == "robust"))
    return out.select("sheet_row", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def standard_scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compressed features standardised with train-split means and population deviations."""
    return _scaled(spark, tables, "standard")


def robust_scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compressed features scaled by the train-split median and interquartile range (exact)."""
    return _scaled(spark, tables, "robust")


def approx_robust_scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Robust scaling with approximate quantiles, for very large training sets."""
    return _scaled(spark, tables, "approx")
