"""Continuous landing of the change feeds into flat, append-only tables.

A feed arrives as files of raw messages (``log_offset``, ``log_partition``,
``received_at``, ``payload``) in a directory; each micro-batch is parsed, filtered and
flattened by the same stateless function as a batch backfill, then appended to a
Parquet table partitioned by event hour. A micro-batch takes files up to a number of bytes
(or a number of files, if asked), so the number of triggers follows the size of the feed.

The sink is idempotent: before appending, a batch is anti-joined on ``meta_id`` with the
rows already landed in the hours it touches (partition-pruned). A redelivered message
therefore lands once however late it comes, and a micro-batch that is re-run after a
failure (lost executor, restarted driver) writes nothing twice. Offsets live in the
query's checkpoint, so a restart continues where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editsurge.functions.time import hour_floor, utc_literal
from editsurge.session import path_exists
from editsurge.sources import feeds as sf

RAW_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()), T.StructField("log_partition", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("payload", T.StringType()),
])

PARTITION = "event_hour"

#: Bytes of message files read at a time; a larger file is read whole.
TRIGGER_BYTES = 1 << 30


def raw_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw messages of a feed's files, ``TRIGGER_BYTES`` or ``files_per_trigger`` files at a time."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", TRIGGER_BYTES)
    return spark.readStream.schema(RAW_SCHEMA).option(*limit).parquet(source_dir)


def append_new(batch: DataFrame, table: str, key: str = "meta_id") -> None:
    """Append rows whose ``key`` is not yet in the table (only the touched hours are read)."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key]).cache()
    try:
        hours = [r[0] for r in rows.select(PARTITION).distinct().collect()]
        if not hours:
            return
        if path_exists(spark, table):
            known = [h for h in hours if h is not None]
            touched = F.col(PARTITION).isin(known) if known else F.lit(False)
            if len(known) < len(hours):  # messages without an event time have a partition of their own
                touched |= F.col(PARTITION).isNull()
            present = spark.read.parquet(table).where(touched).select(key)
            rows_new = rows.join(present, key, "left_anti")
        else:
            rows_new = rows
        # Ranges of hour and key: a task writes to few hours, and a busy hour is shared by many tasks.
        rows_new.repartitionByRange(PARTITION, key).write.mode("append").partitionBy(PARTITION).parquet(table)
    finally:
        rows.unpersist()


def landing_stream(spark: SparkSession, source_dir: str, feed: str, domain: str, since: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed rows (not yet deduplicated) of one feed."""
    rows = sf.land_rows(raw_stream(spark, source_dir, files_per_trigger), feed, domain)
    if since is not None:
        rows = rows.where(F.col("meta_dt") >= utc_literal(since))
    return rows.withColumn(PARTITION, hour_floor(F.col("meta_dt")))


def start_landing(spark: SparkSession, source_dir: str, feed: str, table: str, checkpoint: str, domain: str,
                  since: str | None = None, files_per_trigger: int | None = None, available_now: bool = True):
    """Start the landing query of one feed; returns the ``StreamingQuery``."""
    stream = landing_stream(spark, source_dir, feed, domain, since, files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, _id: append_new(df, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_table(spark: SparkSession, table: str, feed: str) -> DataFrame:
    return spark.read.parquet(table).select(*[n for n, _ in sf.flat_columns(feed)])
