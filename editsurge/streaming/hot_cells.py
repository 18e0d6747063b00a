"""Incremental hot page-hours from the landed revision stream.

Revisions are deduplicated by ``rev_id`` within the watermark, counted per (event hour,
page, editor), and rolled up per (event hour, page) in a second stateful aggregate, so
distinct editors are exact without holding editor sets. Append mode emits a cell once
its hour is final (the watermark, event time minus the allowed lateness, has passed its
end). When the input ends, the hours still open are final too: they are computed by the
same aggregation in batch and appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.functions.time import hour_floor

HOT_COLUMNS = ["hour", "page_title", "rev_cnt", "user_cnt"]


def hot_cells_stream(revisions: DataFrame, lateness: str = "4 hours", min_edits: int = 15,
                     min_users: int = 2) -> DataFrame:
    r = (revisions.where(F.col("page_title").isNotNull())
         .withWatermark("rev_timestamp", lateness)
         .dropDuplicatesWithinWatermark(["rev_id"]))
    per_user = (r.groupBy(F.window("rev_timestamp", "1 hour").alias("w"), "page_title",
                          F.col("performer_user_text").alias("user"))
                .agg(F.count(F.lit(1)).alias("n")))
    per_page = (per_user.groupBy(F.window(F.col("w"), "1 hour").alias("w2"), "page_title")
                .agg(F.sum("n").alias("rev_cnt"), F.count("user").alias("user_cnt")))
    hot = per_page.where((F.col("rev_cnt") >= min_edits) & (F.col("user_cnt") >= min_users))
    return hot.select(F.col("w2.start").alias("hour"), "page_title", "rev_cnt", "user_cnt")


def hot_cells_batch(revisions: DataFrame, min_edits: int = 15, min_users: int = 2) -> DataFrame:
    r = revisions.where(F.col("page_title").isNotNull()).dropDuplicates(["rev_id"])
    g = (r.groupBy(hour_floor("rev_timestamp").alias("hour"), "page_title")
         .agg(F.count(F.lit(1)).alias("rev_cnt"), F.count_distinct("performer_user_text").alias("user_cnt")))
    return g.where((F.col("rev_cnt") >= min_edits) & (F.col("user_cnt") >= min_users)).select(*HOT_COLUMNS)
