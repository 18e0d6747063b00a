"""Page renames: which current title a historical one leads to, and labels moved along."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.functions.time import hour_floor


def rename_map(revs: DataFrame) -> DataFrame:
    """Pairs of differing historical and current titles, with the revisions that show them.

    ``candidates`` counts the current titles that a historical one leads to;
    ``still_in_use`` tells whether the old title now names a page too.
    """
    old, new = F.col("page_title_historical"), F.col("page_title")
    pairs = revs.where(old != new).groupBy(old, new).agg(
        F.count("*").alias("revisions"), F.count_distinct("page_id").alias("pages"),
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"))
    leads = pairs.groupBy("page_title_historical").agg(F.count("*").alias("candidates"))
    used = revs.where(new.isNotNull()).select(new.alias("page_title_historical"), F.lit(True).alias("used")).distinct()
    return pairs.join(leads, "page_title_historical").join(used, "page_title_historical", "left").select(
        "page_title_historical", "page_title", "revisions", "pages", "first_seen", "last_seen", "candidates",
        F.coalesce("used", F.lit(False)).alias("still_in_use"))


def rekey_labels(sheet: DataFrame, revs: DataFrame) -> DataFrame:
    """Give each labelled hour (``event_timestamp``, ``sheet_title``) its page's current title.

    Only article revisions of the row's own hour count. ``status`` is ``current`` where the
    title is still a page's, ``renamed`` where it leads to one other title, ``ambiguous``
    where it leads to several and ``unmatched`` where it leads to none; the last two keep
    their title.
    """
    named = revs.where("page_title IS NOT NULL").select(
        hour_floor("event_timestamp").alias("hour"), "page_title", "page_title_historical").distinct()
    current = named.select("hour", F.col("page_title").alias("sheet_title"), F.lit(True).alias("is_current")).distinct()
    moved = (named.where("page_title_historical IS NOT NULL").groupBy("hour", F.col("page_title_historical").alias("sheet_title"))
             .agg(F.count("*").alias("titles"), F.min("page_title").alias("new_title")))
    status = (F.when(F.col("is_current"), "current").when(F.col("titles") == 1, "renamed")
              .when(F.col("titles") > 1, "ambiguous").otherwise("unmatched"))
    found = (sheet.withColumn("hour", hour_floor("event_timestamp"))
             .join(current, ["hour", "sheet_title"], "left").join(moved, ["hour", "sheet_title"], "left"))
    return found.withColumn("status", status).select(
        *sheet.columns, F.when(F.col("status") == "renamed", F.col("new_title")).otherwise(F.col("sheet_title")).alias("page_title"),
        "status")
