"""Selecting article revisions and shaping them into the canonical revision table.

The canonical revision is what every activity operator reads, whether it comes from the
history dump or from the live change feeds:

``revision_id, event_timestamp, page_id, page_title, event_user_text_historical,
is_permanent, is_revert, revision_minor_edit, mobile, mobile_web, revision_text_bytes,
revision_text_bytes_diff``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editsurge.functions.edits import (
    MOBILE_TAG,
    MOBILE_WEB_TAG,
    flag,
    is_junk_title,
    tags_text_contains,
    year_in_title,
)
from editsurge.functions.time import hour_floor, utc_literal

CANONICAL_COLUMNS = [
    "revision_id", "event_timestamp", "page_id", "page_title", "event_user_text_historical",
    "is_permanent", "is_revert", "revision_minor_edit", "mobile", "mobile_web",
    "revision_text_bytes", "revision_text_bytes_diff",
]

ARTICLE_REVISION_COLUMNS = [
    "revision_id", "event_timestamp", "page_id", "page_title", "event_user_text_historical",
    "event_user_is_permanent", "revision_minor_edit", "revision_text_bytes",
    "revision_text_bytes_diff", "revision_is_identity_revert", "revision_tags",
]


def _ts(value: str | Column | None) -> Column | None:
    if value is None:
        return None
    return utc_literal(value) if isinstance(value, str) else value


def filter_article_revisions(df: DataFrame, entity: str = "revision", namespace: int = 0) -> DataFrame:
    """Keep one event entity in the article namespace."""
    return df.where((F.col("event_entity") == entity) & (F.col("page_namespace") == namespace))


def exclude_junk_titles(df: DataFrame, title: str = "page_title") -> DataFrame:
    """Drop sandbox and junk titles (case-sensitive); null titles pass."""
    return df.where(~is_junk_title(F.col(title)))


def filter_time_range(df: DataFrame, start=None, end=None, ts: str = "event_timestamp",
                      closed: str = "both") -> DataFrame:
    """Keep rows with ``ts`` inside the range. Either bound may be None and then does not filter.

    ``closed`` is ``"both"`` for ``[start, end]`` or ``"left"`` for ``[start, end)``.
    """
    cond = F.lit(True)
    lo, hi = _ts(start), _ts(end)
    if lo is not None:
        cond = cond & (F.col(ts) >= lo)
    if hi is not None:
        cond = cond & ((F.col(ts) <= hi) if closed == "both" else (F.col(ts) < hi))
    return df.where(cond)


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of the whole row (128 bits together).

    Spark's hash functions skip null inputs, so each column's null flag is hashed too;
    otherwise a value moving between two nullable columns would hash the same.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return [F.xxhash64(*parts), F.xxhash64(F.lit("row"), *parts)]


def drop_exact_repeats(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Remove rows that repeat another row in every column, then keep ``keep`` columns.

    Rows are grouped on the kept columns plus a 128-bit fingerprint of the whole row, so
    the shuffle carries the kept columns and 16 bytes instead of every column of the
    table, and it runs as a hash aggregate with a map-side partial step. Two different
    rows merge only if they agree on every kept column and collide in 128 bits.
    """
    keep = keep or df.columns
    h1, h2 = row_fingerprint(df)
    return df.select(*keep, h1.alias("_fp1"), h2.alias("_fp2")).distinct().drop("_fp1", "_fp2")


def article_revisions(history: DataFrame, start=None, end=None,
                      columns: list[str] | None = None) -> DataFrame:
    """Article revisions of a typed dump: revision events in namespace 0, junk titles removed,
    exact repeats once, optional closed time range. No time order is assumed."""
    df = filter_article_revisions(history)
    df = exclude_junk_titles(df)
    df = filter_time_range(df, start, end)
    return drop_exact_repeats(df, columns or ARTICLE_REVISION_COLUMNS)


def canonical_from_dump(revs: DataFrame) -> DataFrame:
    """Dump revisions -> canonical revisions: flags parsed once, null as false."""
    return revs.select(
        "revision_id", "event_timestamp", "page_id", "page_title", "event_user_text_historical",
        flag(F.col("event_user_is_permanent")).alias("is_permanent"),
        flag(F.col("revision_is_identity_revert")).alias("is_revert"),
        F.col("revision_minor_edit"),
        tags_text_contains(F.col("revision_tags"), MOBILE_TAG).alias("mobile"),
        tags_text_contains(F.col("revision_tags"), MOBILE_WEB_TAG).alias("mobile_web"),
        "revision_text_bytes", "revision_text_bytes_diff",
    )


def revision_flags(revs: DataFrame, year: int | None = None) -> DataFrame:
    """Per-revision feature flags: permanent account, mobile, mobile web, revert, year in title."""
    return revs.select(
        "revision_id",
        flag(F.col("event_user_is_permanent")).alias("is_permanent"),
        tags_text_contains(F.col("revision_tags"), MOBILE_TAG).alias("mobile"),
        tags_text_contains(F.col("revision_tags"), MOBILE_WEB_TAG).alias("mobile_web"),
        flag(F.col("revision_is_identity_revert")).alias("is_revert"),
        year_in_title(F.col("page_title"), F.col("event_timestamp"), year).alias("year_in_title"),
    )


def with_hour(df: DataFrame, ts: str = "event_timestamp", out: str = "hour") -> DataFrame:
    return df.withColumn(out, hour_floor(ts))


def restrict_to_pages(revisions: DataFrame, pages: DataFrame, key: str = "page_title") -> DataFrame:
    """Semi-join: every revision of the given pages, whatever the hour."""
    return revisions.join(pages.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def distinct_pages(df: DataFrame, key: str = "page_title") -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()
