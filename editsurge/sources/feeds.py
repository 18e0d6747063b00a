"""The three change feeds: declared message schemas, parsing, quarantine and flat landing.

A landed feed table holds one raw message per row (``log_offset``, ``log_partition``,
``received_at``, ``payload``). Parsing never infers a schema: each feed has a declared
nested schema, unknown keys are dropped and missing keys become null. The landed flat
tables name nested fields ``{object}_{field}``, one level deep, and ``$schema`` lands as
``schema``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECENTCHANGE = "recentchange"
REVISION_CREATE = "revision-create"
TAGS_CHANGE = "revision-tags-change"
FEEDS = [RECENTCHANGE, REVISION_CREATE, TAGS_CHANGE]

# Source table of each feed's raw messages.
FEED_TABLES = {RECENTCHANGE: "rc_feed", REVISION_CREATE: "revcreate_feed", TAGS_CHANGE: "tagchange_feed"}

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


META = _struct(("uri", S), ("request_id", S), ("id", S), ("domain", S), ("stream", S), ("dt", TS),
               ("topic", S), ("partition", I), ("offset", L))

_REVISION_COMMON = [
    ("$schema", S), ("database", S), ("page_id", L), ("page_title", S), ("page_namespace", I), ("rev_id", L),
    ("rev_timestamp", TS), ("rev_sha1", S), ("rev_minor_edit", B), ("rev_len", L), ("rev_content_model", S),
    ("rev_content_format", S), ("page_is_redirect", B), ("comment", S), ("parsedcomment", S),
    ("rev_parent_id", L),
]

MESSAGE_SCHEMAS = {
    RECENTCHANGE: _struct(
        ("$schema", S), ("id", L), ("type", S), ("namespace", I), ("title", S), ("title_url", S), ("comment", S),
        ("timestamp", L), ("user", S), ("bot", B), ("notify_url", S), ("minor", B), ("server_url", S),
        ("server_name", S), ("server_script_path", S), ("wiki", S), ("parsedcomment", S), ("meta", META),
        ("length", _struct(("old", L), ("new", L))), ("revision", _struct(("old", L), ("new", L)))),
    REVISION_CREATE: _struct(
        *_REVISION_COMMON, ("dt", TS), ("rev_content_changed", B), ("meta", META),
        ("performer", _struct(("user_text", S), ("user_groups", T.ArrayType(S)), ("user_is_bot", B),
                              ("user_id", L), ("user_registration_dt", TS), ("user_edit_count", L)))),
    TAGS_CHANGE: _struct(
        *_REVISION_COMMON, ("tags", T.ArrayType(S)), ("meta", META),
        ("prior_state", _struct(("tags", T.ArrayType(S))))),
}

# Nested objects flattened one level into {object}_{field} columns.
FLATTEN = {RECENTCHANGE: ["meta", "length", "revision"], REVISION_CREATE: ["meta", "performer"],
           TAGS_CHANGE: ["meta", "prior_state"]}

# Time of the event itself, which retention and the live horizon use.
EVENT_TIME = {RECENTCHANGE: "meta_dt", REVISION_CREATE: "rev_timestamp", TAGS_CHANGE: "rev_timestamp"}

#: White space that JSON allows around a value.
JSON_WHITE = " \t\n\r"

RAW_COLUMNS = ["log_offset", "log_partition", "received_at", "payload"]


def flat_columns(feed: str) -> list[tuple[str, T.DataType]]:
    """Landed column names and types of a feed, in order."""
    out: list[tuple[str, T.DataType]] = []
    for f in MESSAGE_SCHEMAS[feed].fields:
        if f.name in FLATTEN[feed]:
            out += [(f"{f.name}_{g.name}", g.dataType) for g in f.dataType.fields]
        else:
            out.append((f.name.lstrip("$"), f.dataType))
    return out


def payload_status(payload: Column) -> Column:
    """``None`` for a good message, else ``'malformed'`` (not a JSON object) or ``'no_meta'``."""
    text = F.trim(payload, F.lit(JSON_WHITE))
    # As the only element of a list, so that text after the object does not go unnoticed.
    objects = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    obj = F.get(objects, F.lit(0))
    is_object = (F.size(objects) == 1) & obj.isNotNull() & text.startswith("{") & text.endswith("}")
    meta = F.trim(obj.getItem("meta"), F.lit(JSON_WHITE))
    has_meta = F.coalesce(meta.startswith("{") & meta.endswith("}"), F.lit(False))
    return F.when(~F.coalesce(is_object, F.lit(False)), F.lit("malformed")) \
        .when(~has_meta, F.lit("no_meta"))


def parse_feed_json(raw: DataFrame, feed: str) -> DataFrame:
    """Raw messages -> typed message struct ``m`` plus the raw columns; bad payloads give a
    null ``m`` (use ``payload_status`` to tell them apart)."""
    good = payload_status(F.col("payload")).isNull()
    parsed = F.from_json(F.col("payload"), MESSAGE_SCHEMAS[feed])
    return raw.withColumn("m", F.when(good, parsed))


def flatten_structs(df: DataFrame, feed: str, source: str = "m") -> DataFrame:
    """Replace the message struct by its flat landed columns (a missing object gives nulls)."""
    cols = []
    for f in MESSAGE_SCHEMAS[feed].fields:
        if f.name in FLATTEN[feed]:
            cols += [F.col(source)[f.name][g.name].alias(f"{f.name}_{g.name}") for g in f.dataType.fields]
        else:
            cols.append(F.col(source)[f.name].alias(f.name.lstrip("$")))
    keep = [c for c in df.columns if c != source]
    return df.select(*keep, *cols)


def feed_filter(feed: str, domain: str) -> Column:
    """Which landed messages are kept: the wiki's articles, and for two feeds no bots."""
    ns = {RECENTCHANGE: "namespace"}.get(feed, "page_namespace")
    cond = (F.col("meta_domain") == domain) & (F.col(ns) == 0)
    if feed == RECENTCHANGE:
        cond = cond & ~F.coalesce(F.col("bot"), F.lit(False)) & F.col("type").isin("edit", "new")
    elif feed == REVISION_CREATE:
        cond = cond & ~F.coalesce(F.col("performer_user_is_bot"), F.lit(False))
    return F.coalesce(cond, F.lit(False))


def land_rows(raw: DataFrame, feed: str, domain: str, keep_raw: bool = False) -> DataFrame:
    """Parse -> drop bad payloads -> flatten -> filter -> fixed landed columns.

    Stateless, so the same function serves a batch backfill and every micro-batch of a
    stream. Deduplication by ``meta_id`` is left to the caller (it needs state or the
    landed table).
    """
    parsed = parse_feed_json(raw, feed)
    # A generator is never merged into later expressions, so each payload is parsed once.
    parsed = parsed.withColumn("m", F.explode(F.array("m"))).where(F.col("m").isNotNull())
    flat = flatten_structs(parsed, feed)
    kept = flat.where(feed_filter(feed, domain))
    names = [n for n, _ in flat_columns(feed)]
    extra = [c for c in RAW_COLUMNS if keep_raw]
    return kept.select(*extra, *names)


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    """Messages that are not JSON objects or have no ``meta`` object, with the reason."""
    s = payload_status(F.col("payload"))
    return (raw.withColumn("reason", s).where(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), "log_offset", "received_at", "reason", "payload"))
