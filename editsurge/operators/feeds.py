"""Operators on landed feed tables: dedup, retention, tag merging, live revisions, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.functions.edits import (
    MOBILE_TAG,
    MOBILE_WEB_TAG,
    REVERT_TAGS,
    article_url,
    permanent_from_groups,
    tags_array_contains,
)
from editsurge.functions.time import utc_format


def dedup_messages(landed: DataFrame, key: str = "meta_id") -> DataFrame:
    """One row per message id: a redelivery repeats the payload, so any copy will do."""
    return landed.dropDuplicates([key])


def expire_events(df: DataFrame, ts_col: str, cutoff) -> DataFrame:
    """Retention: keep rows whose event time is at or after the cutoff (later events too)."""
    return df.where(F.col(ts_col) >= cutoff)


def merge_revision_tags(tag_events: DataFrame) -> DataFrame:
    """Per revision, the sorted distinct union of current tags and of prior tags over all
    its tag events. A tag removed by a later event stays in the union."""
    return tag_events.groupBy("rev_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("tags"))))).alias("tags"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("prior_state_tags"))))).alias("prior_tags"),
        F.count(F.lit(1)).alias("n_events"),
    )


def revision_lengths(changes: DataFrame) -> DataFrame:
    """Old and new page length per created revision, one row per revision."""
    best = F.min(F.struct(F.col("meta_dt"), F.col("meta_id"), F.col("length_old"), F.col("length_new")))
    return (changes.where(F.col("revision_new").isNotNull()).groupBy(F.col("revision_new").alias("rev_id"))
            .agg(best.alias("b")).select("rev_id", F.col("b.length_old").alias("length_old"),
                                         F.col("b.length_new").alias("length_new")))


def assemble_live_revisions(creates: DataFrame, tags: DataFrame, changes: DataFrame,
                            include_prior_tags: bool = False) -> DataFrame:
    """Canonical revisions from the feeds: each created revision (one per ``rev_id``) with its
    merged tags and its old and new lengths, and the flags the features need."""
    rev = creates.dropDuplicates(["rev_id"])
    merged = merge_revision_tags(tags).select("rev_id", "tags", "prior_tags")
    joined = rev.join(merged, "rev_id", "left").join(revision_lengths(changes), "rev_id", "left")
    tag_list = F.col("tags")
    mobile_tags = F.concat(F.coalesce(tag_list, F.array()), F.coalesce(F.col("prior_tags"), F.array())) \
        if include_prior_tags else tag_list
    return joined.select(
        F.col("rev_id").alias("revision_id"),
        F.col("rev_timestamp").alias("event_timestamp"),
        "page_id", "page_title",
        F.col("performer_user_text").alias("event_user_text_historical"),
        permanent_from_groups(F.col("performer_user_groups")).alias("is_permanent"),
        tags_array_contains(tag_list, REVERT_TAGS).alias("is_revert"),
        tags_array_contains(mobile_tags, MOBILE_TAG).alias("mobile"),
        tags_array_contains(mobile_tags, MOBILE_WEB_TAG).alias("mobile_web"),
        F.col("rev_minor_edit").alias("revision_minor_edit"),
        F.col("rev_len").alias("revision_text_bytes"),
        (F.col("length_new") - F.col("length_old")).alias("revision_text_bytes_diff"),
        F.col("tags"),
    )


def enrich_pages(pages: DataFrame, page_meta: DataFrame, base: str) -> DataFrame:
    """Display title, description, thumbnail and article URL of each page.

    The metadata table is first reduced to the pages at hand with a semi-join, which
    adaptive execution can broadcast when the page list is small, so the dimension
    table is never shuffled in full.
    """
    meta = page_meta.join(pages.select("page_title").distinct(), "page_title", "left_semi")
    out = pages.join(meta.select("page_title", F.col("title").alias("_title"), "description", "thumbnail"),
                     "page_title", "left")
    return out.withColumns({
        "title": F.coalesce(F.col("_title"), F.regexp_replace(F.col("page_title"), "_", " ")),
        "url": article_url(base, F.col("page_title")),
        "event_timestamp": F.concat(utc_format(F.col("event_timestamp"), "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00")),
    }).drop("_title")
