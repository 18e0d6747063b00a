"""Jobs over raw dump text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editsurge.session import fresh_dir
from editsurge.sources import dump
from editsurge.sources.tables import read_table

OUTPUT_COLUMNS = ["event_entity", "event_timestamp", "event_user_text_historical", "page_id", "page_title",
                  "page_namespace", "revision_id", "revision_minor_edit", "revision_text_bytes",
                  "revision_text_bytes_diff", "revision_is_identity_revert", "revision_tags"]


def read_history_dump(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw dump lines into typed rows; write the typed table (all 74 columns)
    and the quarantine, and return the typed rows as written."""
    out_dir = out_dir or fresh_dir(spark, "dump")
    rows, bad = dump.read_history_lines(read_table(spark, tables, "dump_lines"))
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    back = spark.read.parquet(f"{out_dir}/rows")
    return back.select("file_name", "line_no", "field_count", *OUTPUT_COLUMNS)


def dump_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per raw dump file: empty, short, long, bad-time, bad-id and quarantined line counts."""
    return dump.line_quality(read_table(spark, tables, "dump_lines")).select(
        "file_name", "lines", "empty", "short", "long", "bad_time", "bad_id", "quarantined")


def load_dump_files(spark: SparkSession, paths, out_dir: str | None = None) -> DataFrame:
    """Load dump files into the typed history table that the other jobs read.

    Writes ``history`` (the table's columns with each row's file and line number) and
    ``quarantine`` under ``out_dir``, and returns the rows as written.
    """
    out_dir = out_dir or fresh_dir(spark, "history")
    rows, bad = dump.read_history_dump(spark, paths, dump.HISTORY_COLUMNS)
    rows.drop("field_count").write.mode("overwrite").parquet(f"{out_dir}/history")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/history")
