"""Jobs over the landed change feeds: quarantine, redeliveries, retention, and the live
scoring path from landed messages to enriched items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.functions.time import bins_between, utc_literal
from editsurge.operators import activity as act
from editsurge.operators import feeds as fd
from editsurge.operators import revisions as rv
from editsurge.operators.features import FEATURES, assemble_features, finalize_features
from editsurge.plans import config as C
from editsurge.session import fresh_dir, materialize
from editsurge.sources import feeds as sf
from editsurge.sources.tables import read_table


def raw_feed(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    return read_table(spark, tables, sf.FEED_TABLES[feed])


def landed_feed(spark: SparkSession, tables: str, feed: str, domain: str = C.WIKI_DOMAIN) -> DataFrame:
    """Batch landing of a feed: the rows the streaming landing ends with."""
    return fd.dedup_messages(sf.land_rows(raw_feed(spark, tables, feed), feed, domain))


def quarantine_bad_payloads(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Messages of the three feeds that are not JSON objects or lack ``meta``; written to a
    quarantine table and returned from it."""
    parts = [sf.quarantine(raw_feed(spark, tables, f), f) for f in sf.FEEDS]
    q = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    q.write.mode("overwrite").partitionBy("feed").parquet(out_dir)
    return spark.read.parquet(out_dir).select("feed", "log_offset", "received_at", "reason", "payload")


def _good_messages(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    return sf.flatten_structs(sf.parse_feed_json(raw_feed(spark, tables, feed), feed).where(F.col("m").isNotNull()),
                              feed)


def dedup_feed_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Messages delivered more than once: how often, first offset, and how late the repeats came."""
    parts = []
    for f in sf.FEEDS:
        g = (_good_messages(spark, tables, f).where(F.col("meta_id").isNotNull())
             .groupBy("meta_id").agg(F.count(F.lit(1)).alias("deliveries"),
                                     F.min("log_offset").alias("first_offset"),
                                     F.max("received_at").alias("last_received"),
                                     F.min("received_at").alias("_first")))
        parts.append(g.where(F.col("deliveries") >= 2).select(
            F.lit(f).alias("feed"), "meta_id", "deliveries", "first_offset", "last_received",
            ((F.unix_micros("last_received") - F.unix_micros("_first")) / 1e6).alias("max_delay_seconds")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def expire_live_events(spark: SparkSession, tables: str, now: str = C.LIVE_NOW,
                       keep_hours: int = C.HORIZON_HOURS, out_dir: str | None = None) -> DataFrame:
    """Apply the retention to the three feeds, write the retained tables, and report
    kept and dropped messages and the earliest kept event per feed."""
    cutoff = utc_literal(now) - F.expr(f"INTERVAL {keep_hours} HOURS")
    out_dir = out_dir or fresh_dir(spark, "retained")
    parts = []
    for f in sf.FEEDS:
        msgs = _good_messages(spark, tables, f)
        t = F.col(sf.EVENT_TIME[f])
        keep = F.coalesce(t >= cutoff, F.lit(False))
        fd.expire_events(msgs, sf.EVENT_TIME[f], cutoff).write.mode("overwrite").parquet(f"{out_dir}/{f}")
        parts.append(msgs.agg(F.count_if(keep).alias("kept"), F.count_if(~keep).alias("dropped"),
                              F.min(F.when(keep, t)).alias("earliest_kept")).select(F.lit(f).alias("feed"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_landed_flat(spark: SparkSession, tables: str) -> DataFrame:
    """The landed tag-change table with list columns as compact JSON array text."""
    t = landed_feed(spark, tables, sf.TAGS_CHANGE)
    return t.select("meta_id", "rev_id", "page_title", F.to_json("tags").alias("tags"),
                    F.to_json("prior_state_tags").alias("prior_state_tags"))


def merged_revision_tags(spark: SparkSession, tables: str) -> DataFrame:
    """All tag events of each revision merged into current and prior tag sets."""
    return fd.merge_revision_tags(landed_feed(spark, tables, sf.TAGS_CHANGE))


def _window(now: str, hours: int):
    end = utc_literal(now)
    return end - F.expr(f"INTERVAL {hours} HOURS"), end


def live_revisions_from(creates: DataFrame, tags: DataFrame, changes: DataFrame, now: str = C.LIVE_NOW,
                        hours: int = C.HORIZON_HOURS) -> DataFrame:
    start, end = _window(now, hours)
    recent = rv.filter_time_range(creates, start, end, ts="rev_timestamp", closed="left")
    # Tags and lengths of older revisions are dropped before they are merged.
    ids = recent.select("rev_id").distinct()
    tags = tags.join(ids, "rev_id", "left_semi")
    changes = changes.join(ids, changes["revision_new"] == ids["rev_id"], "left_semi")
    return fd.assemble_live_revisions(recent, tags, changes)


def live_revisions(spark: SparkSession, tables: str, now: str = C.LIVE_NOW, hours: int = C.HORIZON_HOURS) -> DataFrame:
    """Canonical revisions of the trailing horizon assembled from the three landed feeds.

    Redelivered messages change nothing here, since revisions are told apart by their id and tags
    and lengths are merged; so only the horizon's revisions are deduplicated, not whole feeds.
    """
    creates, tags, changes = (sf.land_rows(raw_feed(spark, tables, f), f, C.WIKI_DOMAIN)
                              for f in (sf.REVISION_CREATE, sf.TAGS_CHANGE, sf.RECENTCHANGE))
    return live_revisions_from(creates, tags, changes, now, hours)


def live_title_hour_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Revisions and distinct named editors per title and hour of the live horizon."""
    return act.title_bin_counts(live_revisions(spark, tables)).select(
        "event_timestamp", "page_title", "rev_cnt", "user_cnt", "page_id")


def hot_titles(counts: DataFrame, min_edits: int = C.MIN_EDITS, min_users: int = C.MIN_USERS) -> DataFrame:
    hot = act.filter_hot(counts, min_edits, min_users, "rev_cnt", "user_cnt")
    return hot.groupBy("page_title").agg(F.count(F.lit(1)).alias("n_hot_hours"), F.max("rev_cnt").alias("max_rev_cnt"))


def live_hot_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Titles with at least one hot hour in the live horizon."""
    return hot_titles(act.title_bin_counts(live_revisions(spark, tables)))


class LivePanel:
    """The live path from canonical revisions to scored rows, computed once and shared."""

    def __init__(self, revs: DataFrame, min_edits: int = C.MIN_EDITS, min_users: int = C.MIN_USERS):
        # The horizon's revisions feed every branch (hot pages, panel, global series,
        # bursts); they are bounded by the horizon, so they are written once instead of
        # re-parsing the feeds' JSON for each branch.
        self.revs = revs = materialize(revs, "live-revisions")
        self.hot = hot_titles(act.title_bin_counts(revs), min_edits, min_users)
        self.page_revs = rv.restrict_to_pages(revs, self.hot)
        self.panel = act.page_activity(act.page_user_activity(self.page_revs))
        self.bounds = act.activity_bounds(self.panel)
        self.min_edits, self.min_users = min_edits, min_users

    def grid_start(self):
        return self.bounds.first()["grid_start"]

    def first_hot(self) -> DataFrame:
        first = act.first_hot_bin(self.panel, self.min_edits, self.min_users)
        start = self.grid_start()
        if start is None:
            return first.withColumn("hour_index", F.lit(None).cast("long")).where(F.lit(False))
        return first.withColumn("hour_index", bins_between(F.lit(start), F.col("event_timestamp")))

    def features(self) -> DataFrame:
        start = self.grid_start()
        keys = self.first_hot().select("event_timestamp", "page_title")
        if start is None:
            start = F.lit(None).cast("timestamp")
        else:
            start = F.lit(start)
        glob = act.global_activity(self.revs)
        burst = act.max_burst(act.minute_counts(self.page_revs), C.BURST_WIDTH)
        feats = assemble_features(keys, self.panel, glob, burst, start, span=C.SPAN, window=C.WINDOW)
        return finalize_features(feats)


def live_panel(spark: SparkSession, tables: str) -> LivePanel:
    return LivePanel(live_revisions(spark, tables))


def live_activity_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest and latest active hour of the live hot pages."""
    return live_panel(spark, tables).bounds


def first_hot_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Earliest hot hour of each live hot page and its index on the live grid."""
    return live_panel(spark, tables).first_hot().select("page_title", "event_timestamp", "rev_cnt", "user_cnt",
                                                        "hour_index")


def live_global_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour of the live horizon: active pages, revisions and entropy over pages."""
    return act.global_activity(live_revisions(spark, tables)).select("event_timestamp", "num_pages", "rev_vol",
                                                                     "page_ent")


def live_hot_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 33 features of each live hot page at its first hot hour, warm-up rows dropped."""
    return live_panel(spark, tables).features().select("event_timestamp", "page_title", *FEATURES)


def enrich_hot_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Display title, description, thumbnail and link of each live first-hot page."""
    first = live_panel(spark, tables).first_hot().select("page_title", "event_timestamp")
    out = fd.enrich_pages(first, read_table(spark, tables, "page_meta"), C.WIKI_BASE)
    return out.select("page_title", "title", "description", "thumbnail", "url", "event_timestamp")


def retain_feeds(spark: SparkSession, tables: str, now: str, hours: int, out_dir: str,
                 domain: str = C.WIKI_DOMAIN) -> dict:
    """Land the three feeds, apply the retention, write the retained tables and return them."""
    cutoff = utc_literal(now) - F.expr(f"INTERVAL {hours} HOURS")
    out = {}
    for f in sf.FEEDS:
        kept = fd.expire_events(landed_feed(spark, tables, f, domain), sf.EVENT_TIME[f], cutoff)
        kept.write.mode("overwrite").parquet(f"{out_dir}/{f}")
        out[f] = spark.read.parquet(f"{out_dir}/{f}")
    return out


def score_landed(spark: SparkSession, landed: dict, page_meta: DataFrame, model, now: str,
                 hours: int = C.HORIZON_HOURS, min_warmup: int = C.WINDOW - 1) -> DataFrame:
    """Score the pages that turned hot in the horizon and enrich them as items."""
    revs = live_revisions_from(landed[sf.REVISION_CREATE], landed[sf.TAGS_CHANGE], landed[sf.RECENTCHANGE],
                               now, hours)
    lp = LivePanel(revs)
    first = lp.first_hot().where(F.col("hour_index") >= min_warmup).select("page_title", "event_timestamp")
    scored = model.transform(lp.features()).select("page_title", "event_timestamp", "prediction")
    rows = first.join(scored, ["page_title", "event_timestamp"], "inner")
    return fd.enrich_pages(rows, page_meta, C.WIKI_BASE)


def score_recent_pages(spark: SparkSession, tables: str, now: str = C.LIVE_NOW, hours: int = C.HORIZON_HOURS,
                       model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Expire, assemble, score with the saved random forest and publish one item per page.

    Returns the items as read back from the written JSON.
    """
    from editsurge.ml.models import load_model
    from editsurge.plans.models import saved_model_path
    from editsurge.sources.items import read_items, write_items

    out_dir = out_dir or fresh_dir(spark, "items")
    model = load_model(spark, model_path or saved_model_path(spark, tables))
    landed = retain_feeds(spark, tables, now, hours, f"{out_dir}/retained")
    items = score_landed(spark, landed, read_table(spark, tables, "page_meta"), model, now, hours)
    write_items(items, f"{out_dir}/items")
    return read_items(spark, f"{out_dir}/items")
