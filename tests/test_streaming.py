"""Streams equal their batch twins across restarts, redeliveries and late messages."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from editsurge.sources import feeds as sf
from editsurge.streaming import hot_cells, landing

DOMAIN = "en.wikinet.example"


def _message(i, ts, title="Page_A", user="u1", domain=DOMAIN, bot=False):
    # A revision-create message made up for the test.
    return json.dumps({
        "$schema": "/mediawiki/revision/create/2.0.0",
        "meta": {"id": f"m{i}", "domain": domain, "dt": ts.isoformat().replace("+00:00", "Z"), "stream": "rc"},
        "page_id": 1, "page_title": title, "page_namespace": 0, "rev_id": 1000 + i,
        "rev_timestamp": ts.isoformat().replace("+00:00", "Z"),
        "performer": {"user_text": user, "user_groups": ["user"], "user_is_bot": bot},
    })


def _raw_rows():
    t0 = dt.datetime(2026, 4, 15, 8, 0, tzinfo=dt.timezone.utc)
    rows, off = [], 0
    for i in range(40):
        ts = t0 + dt.timedelta(minutes=3 * i)
        rows.append((off, 0, ts, _message(i, ts, user=f"u{i % 3}")))
        off += 1
    rows.append((off, 0, t0 + dt.timedelta(hours=3), _message(5, t0 + dt.timedelta(minutes=15), user="u2")))
    off += 1
    rows.append((off, 0, t0 + dt.timedelta(hours=3), '{"meta": {"id": "broken"'))
    off += 1
    rows.append((off, 0, t0 + dt.timedelta(hours=3), _message(99, t0, domain="de.wikinet.example")))
    off += 1
    late = t0 + dt.timedelta(minutes=20)
    rows.append((off, 0, t0 + dt.timedelta(hours=2), _message(100, late, user="u7")))
    return rows


def _raw(spark):
    return spark.createDataFrame(_raw_rows(), landing.RAW_SCHEMA)


def _write_log(raw, path, files):
    """The messages as files in the order of their offsets, each appended after the one before."""
    n = raw.count()
    for k in range(files):
        part = raw.where((F.col("log_offset") * files >= k * n) & (F.col("log_offset") * files < (k + 1) * n))
        part.coalesce(1).sortWithinPartitions("log_offset").write.mode("append").parquet(path)
    return path


def test_landing_survives_restarts_and_redeliveries(spark):
    root = tempfile.mkdtemp(prefix="editsurge-stream-")
    src = _write_log(_raw(spark), f"{root}/log", files=6)
    table, ckpt = f"{root}/table", f"{root}/ckpt"
    for _ in range(2):
        q = landing.start_landing(spark, src, sf.REVISION_CREATE, table, ckpt, DOMAIN, files_per_trigger=1)
        while q.isActive and not q.recentProgress:
            q.awaitTermination(0.2)
        q.stop()
    q = landing.start_landing(spark, src, sf.REVISION_CREATE, table, ckpt, DOMAIN, files_per_trigger=1)
    q.awaitTermination()
    streamed = landing.landed_table(spark, table, sf.REVISION_CREATE)
    batch = sf.land_rows(_raw(spark), sf.REVISION_CREATE, DOMAIN).dropDuplicates(["meta_id"])
    ids = sorted(r["meta_id"] for r in streamed.collect())
    assert ids == sorted(r["meta_id"] for r in batch.collect())
    assert len(ids) == len(set(ids)) == 41
    # Re-running a batch writes nothing twice.
    landing.append_new(batch.withColumn(landing.PARTITION, landing.hour_floor(F.col("meta_dt"))), table)
    assert landing.landed_table(spark, table, sf.REVISION_CREATE).count() == 41


def test_landed_hours_are_few_files(spark):
    table = f"{tempfile.mkdtemp(prefix='editsurge-stream-')}/table"
    hour = F.timestamp_seconds(F.col("id") % 24 * 3600)
    rows = spark.range(0, 4000, 1, 8).select(F.col("id").cast("string").alias("meta_id"), hour.alias(landing.PARTITION))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as within a stream
    try:
        for _ in range(2):
            landing.append_new(rows, table)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    landed = spark.read.parquet(table)
    assert landed.count() == 4000 and len(landed.inputFiles()) <= 24 + 8


def test_a_trigger_takes_files_by_their_size(spark):
    root = tempfile.mkdtemp(prefix="editsurge-stream-")
    src = _write_log(_raw(spark), f"{root}/log", files=6)
    q = landing.start_landing(spark, src, sf.REVISION_CREATE, f"{root}/table", f"{root}/ckpt", DOMAIN)
    q.awaitTermination()
    assert [p["numInputRows"] > 0 for p in q.recentProgress].count(True) == 1
    assert landing.landed_table(spark, f"{root}/table", sf.REVISION_CREATE).count() == 41


def test_hot_cells_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="editsurge-stream-")
    src = _write_log(_raw(spark), f"{root}/log", files=4)
    # Two messages from half a day later, in files of their own: the first closes all earlier hours.
    for k in (100, 101):
        ts = dt.datetime(2026, 4, 15, 20, k - 100, tzinfo=dt.timezone.utc)
        spark.createDataFrame([(k, 0, ts, _message(k + 100, ts))], landing.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    rows = landing.landing_stream(spark, src, sf.REVISION_CREATE, DOMAIN, files_per_trigger=1)
    hot = hot_cells.hot_cells_stream(rows, "4 hours", min_edits=15, min_users=2)
    out = f"{root}/hot"
    q = (hot.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    emitted = spark.read.schema("hour timestamp, page_title string, rev_cnt long, user_cnt long").parquet(out)
    got = sorted((r.hour.hour, r.page_title, r.rev_cnt, r.user_cnt) for r in emitted.collect())
    # 20 edits an hour by three editors, and one of a fourth that came late.
    assert got == [(8, "Page_A", 21, 4), (9, "Page_A", 20, 3)]
    batch = hot_cells.hot_cells_batch(sf.land_rows(_raw(spark), sf.REVISION_CREATE, DOMAIN))
    assert got == sorted((r.hour.hour, r.page_title, r.rev_cnt, r.user_cnt) for r in batch.collect())


def test_landing_jobs_equal_batch_landing(spark):
    import os

    from editsurge.plans import live
    from editsurge.streaming import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    streamed = jobs.ingest_tagchange_feed(spark, folder)
    batch = live.landed_feed(spark, folder, sf.TAGS_CHANGE).select(*streamed.columns)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))


def test_hot_cell_job_equals_batch(spark):
    import os

    from editsurge.plans import live
    from editsurge.streaming import jobs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = jobs.stream_hot_pages(spark, folder)
    rows = sf.land_rows(live.raw_feed(spark, folder, sf.REVISION_CREATE), sf.REVISION_CREATE, DOMAIN)
    want = hot_cells.hot_cells_batch(rows.dropDuplicates(["meta_id"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
