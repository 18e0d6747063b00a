"""Raw history-dump text: 74 tab-separated fields per line, no header, no quoting.

Lines are split on tab only (a ``"`` is an ordinary character) after removing one
trailing carriage return. Short lines are padded with nulls and long ones cut to 74
fields, keeping the original count in ``field_count``. An empty field is null; words
such as ``NaN`` or ``None`` stay text. Booleans are exactly ``true``/``false``; other
numbers that do not parse become null; times ``YYYY-MM-DD HH:MM:SS[.f]`` are UTC.
A line whose timestamp does not parse, or whose page or revision id is neither empty
nor an integer, is quarantined with its file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editsurge.functions.time import utc_from_text
from editsurge.session import materialize

S, L, I, B, TS = "string", "long", "int", "boolean", "timestamp"

# The dump's 74 columns in file order, with their types.
DUMP_COLUMNS = [
    ("wiki_db", S), ("event_entity", S), ("event_type", S), ("event_timestamp", TS), ("event_comment", S),
    ("event_user_id", L), ("event_user_text_historical", S), ("event_user_text", S),
    ("event_user_blocks_historical", S), ("event_user_blocks", S), ("event_user_groups_historical", S),
    ("event_user_groups", S), ("event_user_is_bot_by_historical", S), ("event_user_is_bot_by", S),
    ("event_user_is_created_by_self", B), ("event_user_is_created_by_system", B),
    ("event_user_is_created_by_peer", B), ("event_user_is_anonymous", B), ("event_user_is_temporary", B),
    ("event_user_is_permanent", B), ("event_user_registration_timestamp", TS),
    ("event_user_creation_timestamp", TS), ("event_user_first_edit_timestamp", TS),
    ("event_user_revision_count", L), ("event_user_seconds_since_previous_revision", L), ("page_id", L),
    ("page_title_historical", S), ("page_title", S), ("page_namespace_historical", I),
    ("page_namespace_is_content_historical", B), ("page_namespace", I), ("page_namespace_is_content", B),
    ("page_is_redirect", B), ("page_is_deleted", B), ("page_creation_timestamp", TS),
    ("page_first_edit_timestamp", TS), ("page_revision_count", L), ("page_seconds_since_previous_revision", L),
    ("user_id", L), ("user_text_historical", S), ("user_text", S), ("user_blocks_historical", S),
    ("user_blocks", S), ("user_groups_historical", S), ("user_groups", S), ("user_is_bot_by_historical", S),
    ("user_is_bot_by", S), ("user_is_created_by_self", B), ("user_is_created_by_system", B),
    ("user_is_created_by_peer", B), ("user_is_anonymous", B), ("user_is_temporary", B),
    ("user_is_permanent", B), ("user_registration_timestamp", TS), ("user_creation_timestamp", TS),
    ("user_first_edit_timestamp", TS), ("revision_id", L), ("revision_parent_id", L),
    ("revision_minor_edit", B), ("revision_deleted_parts", S), ("revision_deleted_parts_are_suppressed", B),
    ("revision_text_bytes", L), ("revision_text_bytes_diff", L), ("revision_text_sha1", S),
    ("revision_content_model", S), ("revision_content_format", S), ("revision_is_deleted_by_page_deletion", B),
    ("revision_deleted_by_page_deletion_timestamp", TS), ("revision_is_identity_reverted", B),
    ("revision_first_identity_reverting_revision_id", L), ("revision_seconds_to_identity_revert", L),
    ("revision_is_identity_revert", B), ("revision_is_from_before_page_creation", B), ("revision_tags", S),
]
N_FIELDS = len(DUMP_COLUMNS)
FIELD_INDEX = {name: i for i, (name, _) in enumerate(DUMP_COLUMNS)}

# The columns of the typed history table.
HISTORY_COLUMNS = [
    "wiki_db", "event_entity", "event_type", "event_timestamp", "event_comment", "event_user_id",
    "event_user_text_historical", "event_user_text", "event_user_groups", "event_user_is_bot_by",
    "event_user_is_anonymous", "event_user_is_temporary", "event_user_is_permanent", "event_user_revision_count",
    "page_id", "page_title_historical", "page_title", "page_namespace", "page_is_redirect", "page_is_deleted",
    "page_creation_timestamp", "revision_id", "revision_parent_id", "revision_minor_edit", "revision_text_bytes",
    "revision_text_bytes_diff", "revision_text_sha1", "revision_is_identity_reverted", "revision_is_identity_revert",
    "revision_tags",
]

_TYPES = {S: T.StringType(), L: T.LongType(), I: T.IntegerType(), B: T.BooleanType(), TS: T.TimestampType()}
DUMP_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in DUMP_COLUMNS])

TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the split line, null when missing or empty."""
    v = F.get(F.col("_f"), i)
    return F.when(v != "", v)


def _typed(text: Column, kind: str) -> Column:
    if kind == S:
        return text
    if kind == B:
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if kind == TS:
        return F.when(text.rlike(TIME_PATTERN), utc_from_text(text))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def _valid_int_or_empty(text: Column) -> Column:
    return text.isNull() | text.rlike(INTEGER_PATTERN) & text.try_cast("long").isNotNull()


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strip one trailing carriage return and split on tab, keeping every field."""
    clean = F.regexp_replace(F.col(line_col), r"\r\z", "")
    return (lines.withColumn("_line", clean)
            # A generator is never merged into later expressions, so each line is split once.
            .withColumn("_f", F.explode(F.array(F.split(F.col("_line"), "\t", -1))))
            .withColumn("field_count", F.when(F.length("_line") == 0, F.lit(0)).otherwise(F.size("_f")).cast("int")))


def line_checks(split: DataFrame) -> DataFrame:
    """Per-line flags: empty, short, long, bad time, bad id, quarantined."""
    ts_text = _field(FIELD_INDEX["event_timestamp"])
    ts_ok = ts_text.isNotNull() & _typed(ts_text, TS).isNotNull()
    ids_ok = (_valid_int_or_empty(_field(FIELD_INDEX["page_id"]))
              & _valid_int_or_empty(_field(FIELD_INDEX["revision_id"])))
    empty = F.col("field_count") == 0
    return split.withColumns({
        "is_empty": empty,
        "is_short": ~empty & (F.col("field_count") < N_FIELDS),
        "is_long": F.col("field_count") > N_FIELDS,
        "bad_time": ~empty & ~ts_ok,
        "bad_id": ~empty & ~F.coalesce(ids_ok, F.lit(False)),
    }).withColumn("quarantined", F.col("bad_time") | F.col("bad_id"))


def read_history_lines(lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines from a table of (file_name, line_no, line).

    Returns ``(rows, quarantine)``. Rows carry ``file_name``, ``line_no``,
    ``field_count`` and the requested dump columns (all 74 by default).
    """
    checked = line_checks(split_lines(lines))
    keep = keep or [n for n, _ in DUMP_COLUMNS]
    kinds = dict(DUMP_COLUMNS)
    typed = [_typed(_field(FIELD_INDEX[n]), kinds[n]).alias(n) for n in keep]
    good = checked.where(~F.col("is_empty") & ~F.col("quarantined"))
    rows = good.select("file_name", "line_no", "field_count", *typed)
    bad = checked.where(F.col("quarantined")).select(
        "file_name", "line_no", "field_count",
        F.when(F.col("bad_time"), F.lit("bad_time")).otherwise(F.lit("bad_id")).alias("reason"), "line")
    return rows, bad


def read_numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """``file_name`` (without a compression suffix), ``line_no`` (from 0) and ``line`` of text files.

    A large file is read in blocks by several tasks. Rows of a block stay in order, so a
    line's number is its place in the block plus the lines of the file's earlier blocks.
    The lines are written once before they are counted, which also decompresses them once.
    """
    raw = materialize(spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "dump-lines")
    blocks = raw.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    name = F.regexp_replace(F.url_decode(F.element_at(F.split("file", "/"), -1)), r"\.(bz2|gz|zst|lz4|snappy|deflate)$", "")
    return raw.join(blocks, ["file", "block"]).select(
        name.alias("file_name"), (F.col("place") - F.col("first") + F.col("before")).alias("line_no"), "line")


def read_history_dump(spark: SparkSession, paths, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read headerless dump files (plain or compressed text) into typed rows and quarantine."""
    return read_history_lines(read_numbered_lines(spark, paths), keep)


def line_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty, short, long, bad time, bad id and quarantined counts."""
    c = line_checks(split_lines(lines))
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_empty").alias("empty"),
        F.count_if("is_short").alias("short"),
        F.count_if("is_long").alias("long"),
        F.count_if("bad_time").alias("bad_time"),
        F.count_if("bad_id").alias("bad_id"),
        F.count_if("quarantined").alias("quarantined"),
    )
