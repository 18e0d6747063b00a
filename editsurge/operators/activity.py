"""Activity aggregates: per editor, per page-hour, per hour, per minute, and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editsurge.functions.stats import entropy_from_counts
from editsurge.functions.time import bins_between, hour_floor, minute_of_hour, time_bucket

PANEL_MEASURES = [
    "rev_cnt", "user_cnt", "max_cnt_user", "user_ent", "perm_cnt", "revert_cnt", "minor_cnt",
    "mob_edits", "web_mob_edits", "rev_diff_bytes_total", "rev_bytes_total",
]


def page_user_activity(revs: DataFrame, freq: str = "1 hour") -> DataFrame:
    """Per (bin, page, editor): edits and flagged-edit counts, byte sums (nulls add 0).

    Revisions with a null title or a null user are left out. Input is canonical revisions.
    """
    df = revs.where(F.col("page_title").isNotNull() & F.col("event_user_text_historical").isNotNull())
    return (
        df.groupBy(time_bucket("event_timestamp", freq).alias("event_timestamp"),
                   "page_title", F.col("event_user_text_historical").alias("user"))
        .agg(
            F.count(F.lit(1)).alias("edits"),
            F.count_if(F.col("is_permanent")).alias("perm_edits"),
            F.count_if(F.col("is_revert")).alias("revert_edits"),
            F.count_if(F.coalesce(F.col("revision_minor_edit"), F.lit(False))).alias("minor_edits"),
            F.count_if(F.col("mobile")).alias("mob_edits"),
            F.count_if(F.col("mobile_web")).alias("web_mob_edits"),
            F.coalesce(F.sum("revision_text_bytes_diff"), F.lit(0)).cast("long").alias("diff_bytes"),
            F.coalesce(F.sum("revision_text_bytes"), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def page_activity(user_activity: DataFrame) -> DataFrame:
    """Roll editor activity up to each page-bin: the page panel of 11 measures."""
    return user_activity.groupBy("event_timestamp", "page_title").agg(
        F.sum("edits").alias("rev_cnt"),
        F.count(F.lit(1)).alias("user_cnt"),
        F.max("edits").alias("max_cnt_user"),
        entropy_from_counts(F.col("edits")).alias("user_ent"),
        F.sum("perm_edits").alias("perm_cnt"),
        F.sum("revert_edits").alias("revert_cnt"),
        F.sum("minor_edits").alias("minor_cnt"),
        F.sum("mob_edits").alias("mob_edits"),
        F.sum("web_mob_edits").alias("web_mob_edits"),
        F.sum("diff_bytes").alias("rev_diff_bytes_total"),
        F.sum("bytes").alias("rev_bytes_total"),
    )


def global_activity(revs: DataFrame, freq: str = "1 hour") -> DataFrame:
    """Per bin over all pages: active pages, revisions and entropy of edits across pages.

    Null titles are left out; null users are kept. Two-level aggregation, both partial.
    """
    per_page = (
        revs.where(F.col("page_title").isNotNull())
        .groupBy(time_bucket("event_timestamp", freq).alias("event_timestamp"), "page_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_page.groupBy("event_timestamp").agg(
        F.count(F.lit(1)).alias("num_pages"),
        F.sum("n").alias("rev_vol"),
        entropy_from_counts(F.col("n")).alias("page_ent"),
    )


def minute_counts(revs: DataFrame) -> DataFrame:
    """Edits per (page, hour, minute of the hour); idle minutes have no row. Null titles out."""
    return (
        revs.where(F.col("page_title").isNotNull())
        .groupBy("page_title", hour_floor("event_timestamp").alias("event_timestamp"),
                 minute_of_hour("event_timestamp").alias("minute"))
        .agg(F.count(F.lit(1)).alias("edits"))
    )


def dense_minute_counts(cells: DataFrame, minutes: DataFrame, per_bin: int = 60) -> DataFrame:
    """Zero-filled minute counts for the given (page_title, event_timestamp) cells."""
    grid = cells.select("page_title", "event_timestamp",
                        F.explode(F.sequence(F.lit(0), F.lit(per_bin - 1))).alias("minute"))
    return (grid.join(minutes, ["page_title", "event_timestamp", "minute"], "left")
            .select("page_title", "event_timestamp", "minute",
                    F.coalesce(F.col("edits"), F.lit(0)).cast("long").alias("edits")))


def max_burst(minutes: DataFrame, width: int = 10) -> DataFrame:
    """Most edits in any ``width`` consecutive minutes inside each page-hour.

    The best trailing window always ends on a minute with an edit, so the sparse minute
    counts are enough; the frame never leaves its hour.
    """
    w = Window.partitionBy("page_title", "event_timestamp").orderBy("minute").rangeBetween(-(width - 1), 0)
    return (
        minutes.withColumn("_burst", F.sum("edits").over(w))
        .groupBy("page_title", "event_timestamp")
        .agg(F.max("_burst").cast("long").alias("max_burst_cur"))
    )


def page_bin_counts(revs: DataFrame, freq: str = "1 hour") -> DataFrame:
    """The labelling counts table: per (bin, page_id) revisions, first title, latest deletion
    flag and distinct editors, with all null users counted as one editor ``''``.

    "First" and "latest" follow (event_timestamp, revision_id), never file order.
    """
    order = [F.col("event_timestamp"), F.col("revision_id")]
    first_title = F.min(F.when(F.col("page_title").isNotNull(),
                               F.struct(*order, F.col("page_title").alias("v"))))
    last_deleted = F.max(F.when(F.col("page_is_deleted").isNotNull(),
                                F.struct(*order, F.col("page_is_deleted").alias("v"))))
    return (
        revs.groupBy(time_bucket("event_timestamp", freq).alias("event_timestamp"), "page_id")
        .agg(
            F.count(F.lit(1)).alias("revision_count"),
            first_title["v"].alias("page_title"),
            last_deleted["v"].alias("page_is_deleted"),
            F.count_distinct(F.coalesce(F.col("event_user_text_historical"), F.lit(""))).alias("num_unique_users"),
        )
    )


def title_bin_counts(revs: DataFrame, freq: str = "1 hour") -> DataFrame:
    """Per (bin, title): revisions (null users included), distinct named editors, and the
    page id of the bin's earliest revision."""
    first = F.min(F.struct(F.col("event_timestamp"), F.col("revision_id"), F.col("page_id").alias("v")))
    return (
        revs.where(F.col("page_title").isNotNull())
        .groupBy(time_bucket("event_timestamp", freq).alias("event_timestamp"), "page_title")
        .agg(
            F.count(F.lit(1)).alias("rev_cnt"),
            F.count_distinct("event_user_text_historical").alias("user_cnt"),
            first["v"].alias("page_id"),
        )
    )


def filter_hot(counts: DataFrame, min_edits: int = 15, min_users: int = 2,
               edits_col: str = "revision_count", users_col: str = "num_unique_users") -> DataFrame:
    """Keep cells with at least ``min_edits`` edits by at least ``min_users`` editors."""
    return counts.where((F.col(edits_col) >= min_edits) & (F.col(users_col) >= min_users))


def activity_bounds(panel: DataFrame, freq: str = "1 hour") -> DataFrame:
    """Earliest and latest active bin of a panel, and the number of bins between them."""
    agg = panel.agg(F.min("event_timestamp").alias("grid_start"), F.max("event_timestamp").alias("grid_end"))
    n = F.coalesce(bins_between(F.col("grid_start"), F.col("grid_end"), freq) + 1, F.lit(0)).cast("long")
    return agg.select("grid_start", "grid_end", n.alias("n_hours"))


def first_hot_bin(panel: DataFrame, min_edits: int = 15, min_users: int = 2) -> DataFrame:
    """Earliest hot bin of each page, with that cell's counts."""
    hot = filter_hot(panel, min_edits, min_users, "rev_cnt", "user_cnt")
    first = F.min(F.struct("event_timestamp", "rev_cnt", "user_cnt"))
    return hot.groupBy("page_title").agg(first.alias("f")).select(
        "page_title", F.col("f.event_timestamp").alias("event_timestamp"),
        F.col("f.rev_cnt").alias("rev_cnt"), F.col("f.user_cnt").alias("user_cnt"))


def hot_episodes(hot: DataFrame, editors: DataFrame) -> DataFrame:
    """Join hot hours of a page that directly follow each other into one episode.

    ``hot`` has a row for each hot (event_timestamp, page_title) with its ``rev_cnt``;
    ``editors`` one for each editor (``user``) of a page-hour. An editor counts once in an
    episode, and an episode's peak is its busiest hour, the earliest on a tie.
    """
    hour = F.unix_seconds("event_timestamp") / 3600
    # Hours in a row keep the same distance to their position among the page's hot hours.
    run = hour - F.row_number().over(Window.partitionBy("page_title").orderBy("event_timestamp"))
    cells = hot.select("page_title", "event_timestamp", "rev_cnt", run.cast("long").alias("run"))
    users = (editors.join(cells.drop("rev_cnt"), ["page_title", "event_timestamp"])
             .select("page_title", "run", "user").distinct()
             .groupBy("page_title", "run").agg(F.count("*").alias("user_cnt")))
    peak = F.max(F.struct("rev_cnt", (-F.unix_seconds("event_timestamp")).alias("before")))
    runs = cells.groupBy("page_title", "run").agg(
        F.min("event_timestamp").alias("start_hour"), F.max("event_timestamp").alias("end_hour"),
        F.count("*").alias("hot_hours"), F.sum("rev_cnt").alias("rev_cnt"), peak.alias("peak"))
    return runs.join(users, ["page_title", "run"]).select(
        "page_title", "start_hour", "end_hour", "hot_hours", "rev_cnt", "user_cnt",
        F.timestamp_seconds(-F.col("peak.before")).alias("peak_hour"), F.col("peak.rev_cnt").alias("peak_rev_cnt"))
