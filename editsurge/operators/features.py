"""The 33 model features of a page-hour, and their compressed form.

Feature order is fixed (``FEATURES``); it is the order written with every feature set
and saved with every model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editsurge.functions.edits import year_in_title
from editsurge.functions.stats import finite_or_zero, safe_div
from editsurge.operators.timeseries import (
    ewm_columns,
    lags_and_slopes,
    rolling_columns,
    with_bin_index,
)

FEATURES = [
    "num_pages_cur", "page_ent_cur", "rev_vol_cur", "avg_rev_per_page_cur", "rev_cnt_cur",
    "user_count_cur", "user_ent_cur", "max_user_edits_cur", "perm_revs_pct", "revert_revs_pct",
    "minor_revs_pct", "web_mob_revs_pct", "mob_revs_pct", "rev_diff_avg_bytes", "rev_avg_bytes_tot",
    "page_share_cur", "cur_yr_in_title", "ema_count_mean", "ema_count_var", "count_1hr_slope",
    "count_2hr_slope", "count_3hr_slope", "count_1hr_lag", "count_2hr_lag", "count_3hr_lag",
    "roll_count_mean", "roll_count_var", "roll_count_skew", "roll_count_kurt", "roll_user_ent_mean",
    "roll_user_count_mean", "roll_revert_count_mean", "max_burst_cur",
]

BOOLEAN_FEATURES = ["cur_yr_in_title"]

# Compression applied before linear and neural models.
LOG1P_FEATURES = [
    "num_pages_cur", "rev_vol_cur", "avg_rev_per_page_cur", "user_count_cur", "max_user_edits_cur",
    "page_share_cur", "ema_count_mean", "ema_count_var", "count_1hr_lag", "count_2hr_lag",
    "count_3hr_lag", "roll_count_mean", "roll_count_var", "roll_count_skew", "roll_count_kurt",
    "roll_user_count_mean", "roll_revert_count_mean",
]
TANH_FEATURES = ["rev_diff_avg_bytes", "count_1hr_slope", "count_2hr_slope", "count_3hr_slope"]


def activity_ratios(panel: DataFrame) -> DataFrame:
    """Per-edit shares and averages of a page-hour, and its relation to the hour's totals.

    Expects the page panel joined to the hourly global activity.
    """
    rc = F.col("rev_cnt")
    return panel.withColumns({
        "perm_revs_pct": safe_div(F.col("perm_cnt"), rc),
        "revert_revs_pct": safe_div(F.col("revert_cnt"), rc),
        "minor_revs_pct": safe_div(F.col("minor_cnt"), rc),
        "web_mob_revs_pct": safe_div(F.col("web_mob_edits"), rc),
        "mob_revs_pct": safe_div(F.col("mob_edits"), rc),
        "rev_diff_avg_bytes": safe_div(F.col("rev_diff_bytes_total"), rc),
        "rev_avg_bytes_tot": safe_div(F.col("rev_bytes_total"), rc),
        "page_share_cur": safe_div(rc, F.col("rev_vol")),
        "avg_rev_per_page_cur": safe_div(F.col("rev_vol"), F.col("num_pages")),
    })


def panel_window_features(panel: DataFrame, start, span: int = 6, window: int = 6) -> DataFrame:
    """Window features of every active cell of a page panel, history starting at ``start``."""
    p = with_bin_index(panel, start)
    p = ewm_columns(p, "rev_cnt", span=span, mean_name="ema_count_mean", var_name="ema_count_var")
    p = lags_and_slopes(p, "rev_cnt", ks=range(1, 4))
    p = rolling_columns(p, {"rev_cnt": "count", "user_ent": "user_ent", "user_cnt": "user_count",
                            "revert_cnt": "revert_count"}, n=window, shape_of="rev_cnt")
    return p


def assemble_features(keys: DataFrame, panel: DataFrame, global_stats: DataFrame, burst: DataFrame,
                      start, year: int | None = None, span: int = 6, window: int = 6,
                      broadcast_global: bool = True) -> DataFrame:
    """Look up the 33 features for each key (event_timestamp, page_title, ...).

    Keys without an active panel cell find no row (inner join). ``global_stats`` has one
    row per hour of the range, a bounded size, so it is broadcast.
    """
    win = panel_window_features(panel, start, span, window)
    g = F.broadcast(global_stats) if broadcast_global else global_stats
    cells = (keys.join(win, ["event_timestamp", "page_title"], "inner")
             .join(burst, ["page_title", "event_timestamp"], "inner")
             .join(g, "event_timestamp", "inner"))
    cells = activity_ratios(cells)
    feats = {
        "num_pages_cur": F.col("num_pages").cast("double"),
        "page_ent_cur": F.col("page_ent").cast("double"),
        "rev_vol_cur": F.col("rev_vol").cast("double"),
        "rev_cnt_cur": F.col("rev_cnt").cast("double"),
        "user_count_cur": F.col("user_cnt").cast("double"),
        "user_ent_cur": F.col("user_ent").cast("double"),
        "max_user_edits_cur": F.col("max_cnt_user").cast("double"),
        "cur_yr_in_title": year_in_title(F.col("page_title"), F.col("event_timestamp"), year),
        "max_burst_cur": F.col("max_burst_cur").cast("double"),
    }
    cells = cells.withColumns(feats)
    key_cols = [c for c in keys.columns]
    out = [F.col(c) if c in BOOLEAN_FEATURES else F.col(c).cast("double").alias(c) for c in FEATURES]
    return cells.select(*key_cols, *out)


def finalize_features(df: DataFrame) -> DataFrame:
    """Drop rows with any missing feature (in practice the warm-up hours)."""
    return df.dropna("any", subset=FEATURES)


def compressed(c: str) -> Column:
    """log1p of a heavy-tailed feature, tanh of a signed one, the year flag as 0/1; any null,
    NaN or infinite result (log1p of a value <= -1 included) becomes 0."""
    x = F.col(c)
    if c in BOOLEAN_FEATURES:
        return F.coalesce(x.cast("int"), F.lit(0))
    if c in LOG1P_FEATURES:
        return finite_or_zero(F.log1p(x.cast("double")))
    if c in TANH_FEATURES:
        return finite_or_zero(F.tanh(x.cast("double")))
    return finite_or_zero(x.cast("double"))


def compress_features(df: DataFrame) -> DataFrame:
    """Every feature squashed by its rule."""
    return df.withColumns({c: compressed(c) for c in FEATURES})
