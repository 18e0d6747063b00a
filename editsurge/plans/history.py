"""Jobs over the typed history dump: article revisions, activity panels and window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.operators import activity as act
from editsurge.operators import labels as lab
from editsurge.operators import revisions as rv
from editsurge.operators import titles
from editsurge.operators import timeseries as ts
from editsurge.operators.features import activity_ratios
from editsurge.plans import config as C
from editsurge.session import materialize
from editsurge.sources.tables import read_table


def month_revisions(spark: SparkSession, tables: str, start=C.MONTH_START, end=C.MONTH_END) -> DataFrame:
    """Canonical article revisions of the dump month."""
    history = read_table(spark, tables, "wiki_history")
    return rv.canonical_from_dump(rv.article_revisions(history, start, end))


def shared_month_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Month revisions kept once for jobs that branch into several aggregates.

    Each branch filters differently (null titles, null users), so the filters would be
    pushed below the repeat removal and every branch would scan and shuffle the dump
    again; writing the deduplicated rows makes it one scan and one shuffle.
    """
    return materialize(month_revisions(spark, tables), "month-revisions")


def all_time_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Article revisions with the columns of the labelling counts, no time filter."""
    history = read_table(spark, tables, "wiki_history")
    return rv.article_revisions(history, None, None, columns=[
        "revision_id", "event_timestamp", "page_id", "page_title", "page_is_deleted",
        "event_user_text_historical"])


def article_revisions(spark: SparkSession, tables: str, start=C.MONTH_START, end=C.MONTH_END) -> DataFrame:
    """Article revisions of the main namespace in a closed range, junk titles removed."""
    return rv.article_revisions(read_table(spark, tables, "wiki_history"), start, end)


def revision_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Per-revision permanent, mobile, mobile-web, revert and year-in-title flags."""
    history = read_table(spark, tables, "wiki_history")
    return rv.revision_flags(rv.article_revisions(history, None, None))


def hourly_global_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour: active pages, revisions and the entropy of edits across pages."""
    g = act.global_activity(month_revisions(spark, tables))
    return g.select("event_timestamp", "num_pages", "rev_vol", "page_ent")


def page_user_hour_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per (hour, page, editor): edits, flagged edits and byte sums."""
    return act.page_user_activity(month_revisions(spark, tables))


def page_hour_activity(spark: SparkSession, tables: str) -> DataFrame:
    """The page panel: editor entropy, counts and totals per page-hour."""
    p = act.page_activity(act.page_user_activity(month_revisions(spark, tables)))
    return p.select("event_timestamp", "page_title", *act.PANEL_MEASURES)


def page_hour_ratios(spark: SparkSession, tables: str) -> DataFrame:
    """Per-edit shares and averages of each page-hour, related to the hour's totals."""
    revs = shared_month_revisions(spark, tables)
    panel = act.page_activity(act.page_user_activity(revs))
    g = act.global_activity(revs)
    r = activity_ratios(panel.join(F.broadcast(g), "event_timestamp"))
    return r.select("event_timestamp", "page_title", "perm_revs_pct", "revert_revs_pct", "minor_revs_pct",
                    "web_mob_revs_pct", "mob_revs_pct", "rev_diff_avg_bytes", "rev_avg_bytes_tot",
                    "page_share_cur", "avg_rev_per_page_cur")


def minute_edit_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Edits per page, hour and minute of the hour."""
    return act.minute_counts(month_revisions(spark, tables)).select(
        "page_title", "event_timestamp", "minute", "edits")


def max_minute_burst(spark: SparkSession, tables: str) -> DataFrame:
    """Most edits in any ten consecutive minutes of each page-hour."""
    return act.max_burst(act.minute_counts(month_revisions(spark, tables)), C.BURST_WIDTH)


def page_hour_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The labelling counts table per (hour, page_id), over the whole dump."""
    return act.page_bin_counts(all_time_revisions(spark, tables)).select(
        "event_timestamp", "page_id", "revision_count", "page_title", "page_is_deleted", "num_unique_users")


def hot_page_hours(spark: SparkSession, tables: str, min_edits: int = C.MIN_EDITS,
                   min_users: int = C.MIN_USERS) -> DataFrame:
    """Counts rows with at least ``min_edits`` revisions by ``min_users`` editors."""
    return act.filter_hot(page_hour_counts(spark, tables), min_edits, min_users)


def counts_row_index(spark: SparkSession, tables: str) -> DataFrame:
    """Gap-free 0-based position of every counts row in (hour, page_id) order."""
    counts = page_hour_counts(spark, tables)
    out = lab.row_index(counts, "event_timestamp", ["page_id"], "counts_row")
    return out.select("event_timestamp", "page_id", "counts_row")


def dense_minute_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Zero-filled minute counts for every hot page-hour of the month."""
    hot = hot_page_hours(spark, tables).where(F.col("page_title").isNotNull())
    hot = rv.filter_time_range(hot, C.MONTH_START, C.MONTH_END)
    cells = hot.select("page_title", "event_timestamp").distinct()
    minutes = act.minute_counts(month_revisions(spark, tables))
    return act.dense_minute_counts(cells, minutes)


def month_panel(spark: SparkSession, tables: str) -> DataFrame:
    return act.page_activity(act.page_user_activity(month_revisions(spark, tables)))


def _indexed_panel(spark: SparkSession, tables: str) -> DataFrame:
    return ts.with_bin_index(month_panel(spark, tables), C.MONTH_START)


def rolling_count_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Six-hour trailing sum, mean, variance, skewness and kurtosis of each page's counts."""
    p = ts.rolling_columns(_indexed_panel(spark, tables),
                           {"rev_cnt": "count", "user_ent": "user_ent", "user_cnt": "user_count",
                            "revert_cnt": "revert_count"}, n=C.WINDOW, shape_of="rev_cnt")
    return p.select("page_title", "event_timestamp", "roll_count_sum", "roll_count_mean", "roll_count_var",
                    "roll_count_skew", "roll_count_kurt", "roll_user_ent_mean", "roll_user_count_mean",
                    "roll_revert_count_mean")


def rolling_cov_corr(spark: SparkSession, tables: str) -> DataFrame:
    """Six-hour trailing covariance and correlation of revision and editor counts."""
    p = _indexed_panel(spark, tables)
    p = ts.rolling_cov_corr(p, "rev_cnt", "user_cnt", n=C.WINDOW)
    p = ts.rolling_cov_corr(p, "rev_cnt", None, n=C.WINDOW, cov_name="roll_self_cov", corr_name="roll_self_corr")
    return p.select("page_title", "event_timestamp", "roll_cov", "roll_corr", "roll_self_cov", "roll_self_corr")


def ewm_count_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Exponentially weighted mean, variance and deviation of each page's hourly counts."""
    p = ts.ewm_columns(_indexed_panel(spark, tables), "rev_cnt", span=C.SPAN, mean_name="ema_count_mean",
                       var_name="ema_count_var", std_name="ema_count_std")
    return p.select("page_title", "event_timestamp", "ema_count_mean", "ema_count_var", "ema_count_std")


def ewm_cov_corr(spark: SparkSession, tables: str) -> DataFrame:
    """Exponentially weighted covariance and correlation of revision and editor counts."""
    p = ts.ewm_columns(_indexed_panel(spark, tables), "rev_cnt", "user_cnt", span=C.SPAN,
                       mean_name="_em", var_name="_ev", cov_name="ewm_cov", corr_name="ewm_corr")
    return p.select("page_title", "event_timestamp", "ewm_cov", "ewm_corr")


def hourly_lags_slopes(spark: SparkSession, tables: str) -> DataFrame:
    """Counts one to six hours earlier and the average change per hour over each lag."""
    p = ts.lags_and_slopes(_indexed_panel(spark, tables), "rev_cnt", ks=range(1, 7))
    cols = [f"count_{k}hr_lag" for k in range(1, 7)] + [f"count_{k}hr_slope" for k in range(1, 7)]
    return p.select("page_title", "event_timestamp", *cols)


def page_hour_profile(spark: SparkSession, tables: str, min_edits: int = C.MIN_EDITS,
                      min_users: int = C.MIN_USERS) -> DataFrame:
    """Which pages were busy in which hours, how bursty and how concentrated the editing
    was: the page panel with its ten-minute burst, its share of the hour's edits and a hot
    flag. One row per active page-hour of the month."""
    revs = shared_month_revisions(spark, tables)
    panel = act.page_activity(act.page_user_activity(revs))
    burst = act.max_burst(act.minute_counts(revs), C.BURST_WIDTH)
    g = act.global_activity(revs)
    out = (panel.join(burst, ["page_title", "event_timestamp"], "inner")
           .join(F.broadcast(g.select("event_timestamp", "rev_vol")), "event_timestamp"))
    hot = (F.col("rev_cnt") >= min_edits) & (F.col("user_cnt") >= min_users)
    return out.select("event_timestamp", "page_title", "rev_cnt", "user_cnt", "user_ent", "max_cnt_user",
                      "max_burst_cur", (F.col("rev_cnt") / F.col("rev_vol")).alias("page_share"),
                      hot.alias("is_hot"))


def hot_page_episodes(spark: SparkSession, tables: str, min_edits: int = C.MIN_EDITS,
                      min_users: int = C.MIN_USERS) -> DataFrame:
    """Runs of consecutive hot hours of a page, with their length, edits, editors and peak."""
    editors = materialize(act.page_user_activity(month_revisions(spark, tables))
                          .select("event_timestamp", "page_title", "user", "edits"), "editor-hours")
    cells = editors.groupBy("event_timestamp", "page_title").agg(F.sum("edits").alias("rev_cnt"), F.count("*").alias("user_cnt"))
    hot = act.filter_hot(cells, min_edits, min_users, "rev_cnt", "user_cnt")
    return act.hot_episodes(hot, editors)


def page_rename_map(spark: SparkSession, tables: str) -> DataFrame:
    """Historical titles of articles and the current titles they lead to."""
    return titles.rename_map(rv.article_revisions(read_table(spark, tables, "wiki_history"), None, None, columns=[
        "revision_id", "event_timestamp", "page_id", "page_title_historical", "page_title"]))
