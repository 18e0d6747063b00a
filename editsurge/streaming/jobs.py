"""Streaming jobs over the landed feed tables.

Each job streams the files of a message table where they lie, runs to the end of the
input, and returns the resulting table read in batch. The query's checkpoint holds which
files have been read, so a later run goes on with the new ones.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.functions.time import utc_format, utc_literal
from editsurge.plans import config as C
from editsurge.session import fresh_dir, path_exists
from editsurge.sources import feeds as sf
from editsurge.sources.tables import read_table, table_path
from editsurge.streaming import hot_cells, landing


def _feed_files(tables: str, feed: str) -> str:
    """The feed's table as a pattern, which a file stream takes for single files and folders alike."""
    path = table_path(tables, sf.FEED_TABLES[feed])
    return f"{path[:-1]}[{path[-1]}]"


def ingest(spark: SparkSession, tables: str, feed: str, domain: str = C.WIKI_DOMAIN) -> DataFrame:
    """Land one feed continuously (to the end of the input) and return the table."""
    root = fresh_dir(spark, f"landing/{feed}")
    src = _feed_files(tables, feed)
    q = landing.start_landing(spark, src, feed, f"{root}/table", f"{root}/checkpoint", domain)
    q.awaitTermination()
    return landing.landed_table(spark, f"{root}/table", feed)


def ingest_recentchange_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Main-wiki article edits and creations from the recentchange stream, 30 flat columns."""
    return ingest(spark, tables, sf.RECENTCHANGE)


def ingest_revisioncreate_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Non-bot main-wiki article revisions from the revision-create stream, 33 flat columns."""
    return ingest(spark, tables, sf.REVISION_CREATE)


def ingest_tagchange_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Main-wiki tag changes from the revision-tags-change stream, 27 flat columns."""
    return ingest(spark, tables, sf.TAGS_CHANGE)


def _wait_batches(q, n: int, timeout_s: float = 300) -> None:
    t0 = time.time()
    while q.isActive and time.time() - t0 < timeout_s:
        if q.lastProgress and q.lastProgress.get("batchId", -1) >= n - 1:
            return
        time.sleep(0.2)


def resume_feed_after_restart(spark: SparkSession, tables: str, now: str = C.LIVE_NOW,
                              backfill_hours: int = C.HORIZON_HOURS, stops: int = 2) -> DataFrame:
    """Land the revision-create feed from a 16-hour backfill, stopping the query after a
    trigger and restarting it from its checkpoint ``stops`` times before running it to
    the end. The landed table holds every kept message once."""
    root = fresh_dir(spark, "resume")
    src = _feed_files(tables, sf.REVISION_CREATE)
    cutoff = utc_literal(now) - F.expr(f"INTERVAL {backfill_hours} HOURS")
    since = spark.range(1).select(utc_format(cutoff, "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    table, ckpt = f"{root}/table", f"{root}/checkpoint"
    for _ in range(stops):
        q = landing.start_landing(spark, src, sf.REVISION_CREATE, table, ckpt, C.WIKI_DOMAIN,
                                  since=since, files_per_trigger=1, available_now=True)
        _wait_batches(q, 1)
        q.stop()
    q = landing.start_landing(spark, src, sf.REVISION_CREATE, table, ckpt, C.WIKI_DOMAIN, since=since)
    q.awaitTermination()
    return spark.read.parquet(table).select("meta_id", "meta_dt", "rev_id")


def stream_hot_pages(spark: SparkSession, tables: str, lateness: str = "4 hours") -> DataFrame:
    """Hot (hour, page) cells of the landed revision stream, emitted once their hour is final."""
    root = fresh_dir(spark, "hot-cells")
    src = _feed_files(tables, sf.REVISION_CREATE)
    rows = landing.landing_stream(spark, src, sf.REVISION_CREATE, C.WIKI_DOMAIN)
    hot = hot_cells.hot_cells_stream(rows, lateness, C.MIN_EDITS, C.MIN_USERS)
    out = f"{root}/hot"
    q = (hot.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    emitted = spark.read.schema("hour timestamp, page_title string, rev_cnt long, user_cnt long").parquet(out)
    # At the end of the input every open hour is final: compute the hours the watermark
    # has not closed yet with the batch twin of the aggregation, and add them.
    batch_rows = sf.land_rows(read_table(spark, tables, sf.FEED_TABLES[sf.REVISION_CREATE]),
                              sf.REVISION_CREATE, C.WIKI_DOMAIN).dropDuplicates(["meta_id"])
    watermark = ((q.lastProgress or {}).get("eventTime") or {}).get("watermark")
    if watermark:
        batch_rows = batch_rows.where(F.col("rev_timestamp") >= landing.hour_floor(F.lit(watermark).cast("timestamp")))
    rest = hot_cells.hot_cells_batch(batch_rows, C.MIN_EDITS, C.MIN_USERS).join(
        emitted.select("hour", "page_title"), ["hour", "page_title"], "left_anti")
    # The stream's sink lists its files in its own log, so the final cells get their own folder.
    rest.write.mode("overwrite").parquet(f"{root}/hot_final")
    final = spark.read.parquet(f"{root}/hot_final").select(*hot_cells.HOT_COLUMNS)
    return emitted.select(*hot_cells.HOT_COLUMNS).unionByName(final)


def stream_rescore_horizon(spark: SparkSession, tables: str, hours: int = C.HORIZON_HOURS, model_path: str | None = None) -> DataFrame:
    """Land the three feeds as one stream; on every trigger rescore the trailing horizon
    (now = latest landed event time) and replace the published items."""
    from editsurge.ml.models import load_model
    from editsurge.plans.live import score_landed
    from editsurge.plans.models import saved_model_path
    from editsurge.sources.items import read_items, write_items

    root = fresh_dir(spark, "rescore")
    model = load_model(spark, model_path or saved_model_path(spark, tables))
    page_meta = read_table(spark, tables, "page_meta")
    parts = []
    for f in sf.FEEDS:
        src = _feed_files(tables, f)
        parts.append(landing.raw_stream(spark, src).withColumn("feed", F.lit(f)))
    stream = parts[0].unionByName(parts[1]).unionByName(parts[2])
    items_dir = f"{root}/items"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        for f in sf.FEEDS:
            rows = sf.land_rows(batch.where(F.col("feed") == f), f, C.WIKI_DOMAIN)
            landing.append_new(rows.withColumn(landing.PARTITION, landing.hour_floor(F.col("meta_dt"))),
                               f"{root}/tables/{f}")
        landed = {}
        for f in sf.FEEDS:
            path = f"{root}/tables/{f}"  # a feed that has been silent so far is an empty table
            landed[f] = (spark.read.parquet(path) if path_exists(spark, path) else
                         sf.land_rows(batch.where("false"), f, C.WIKI_DOMAIN))
        latest = landed[sf.FEEDS[0]].select("meta_dt")
        for f in sf.FEEDS[1:]:
            latest = latest.unionByName(landed[f].select("meta_dt"))
        now = latest.agg(utc_format(F.max("meta_dt"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        if now is None:
            return
        items = score_landed(spark, landed, page_meta, model, now, hours)
        write_items(items, f"{items_dir}/{batch_id:09d}")
        write_items(read_items(spark, f"{items_dir}/{batch_id:09d}"), f"{root}/published")

    q = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_items(spark, f"{root}/published").select("page_title", "prediction", "title", "description", "url",
                                                         "event_timestamp")
