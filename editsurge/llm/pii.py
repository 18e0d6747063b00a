"""Personal data in texts: fixed formats first, then identifiers found through their context.

E-mail addresses, IP addresses, card and phone numbers are found by their format and are the
seeds. The two words before a seed form a lexical pattern. Patterns and the identifier-like
strings they introduce make a graph that is scored in rounds: a pattern is as good as the
strings it introduces, a string as good as its patterns. Strings that a well-supported, high
scoring pattern introduces are personal data too, whatever their format.

Everything is a DataFrame expression. Positions come from the lengths of what a format splits
a text into, so a text is scanned once for each format however many matches it has.

Defined results: a null text counts as empty and has no spans; repeated rows and repeated or
null ids are each searched on their own; an empty table gives an empty result; other columns,
whatever their names, pass through unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editsurge.session import materialize

#: Kind -> (cheap test whether a text can hold it, format, test of a match). The formats start
#: only where a run of their characters starts, and keep what they took, so a long run without
#: a match is read once.
KINDS = {
    "email": ("contains(body, '@')",
              r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"body rlike r'[0-9]\.[0-9]'", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
           r"h rlike r'^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'"),
    "card": ("body rlike r'[0-9][ -]?[0-9]'", r"[0-9](?:[ -]?[0-9])++",
             "length(translate(h, ' -', '')) BETWEEN 12 AND 19 AND luhn_check(translate(h, ' -', ''))"),
    "phone": ("contains(body, '+')", r"\+[0-9][ ().0-9-]+[0-9]", "length(translate(h, '+ ().-', '')) BETWEEN 9 AND 15"),
}
#: Identifier-like strings: without white space or quotes, with a digit or an at sign.
LIKELY = ("body rlike '[0-9@]'", r"(?<![^\s\"'])[^\s\"'0-9@]*+[0-9@][^\s\"']*+", "length(h) >= 5")
LEARNED = "identifier"
_SPAN = "struct<start:int,kind:int,stop:int,value:string,before:string>"


def _matches(rule: tuple[str, str, str], kind: int) -> Column:
    """Spans of a format: ``start`` and ``stop`` in characters, the match and the text before it."""
    possible, pattern, valid = rule
    quoted = pattern.replace("'", r"\x27").replace('"', r"\x22")
    return F.expr(f"""CASE WHEN {possible} THEN aggregate(
        zip_with(split(body, r'{quoted}', -1), regexp_extract_all(body, r'{quoted}', 0),
            (g, h) -> named_struct('g', g, 'h', h)),
        named_struct('at', 0, 'found', CAST(array() AS array<{_SPAN}>)),
        (a, x) -> named_struct('at', a.at + length(x.g) + coalesce(length(x.h), 0),
            'found', CASE WHEN x.h IS NOT NULL AND {valid.replace('h rlike', 'x.h rlike').replace('(h', '(x.h')}
                THEN array_append(a.found, named_struct('start', a.at + length(x.g), 'kind', {kind},
                    'stop', a.at + length(x.g) + length(x.h), 'value', x.h, 'before', right(x.g, 60)))
                ELSE a.found END),
        a -> a.found) ELSE CAST(array() AS array<{_SPAN}>) END""")


def _patterns(mentions: DataFrame, rounds: int, least_score: float, least_strings: int) -> DataFrame:
    """Patterns that introduce personal data: ``pattern``."""
    graph = materialize(mentions.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pii-graph")
    scores = graph.groupBy("value").agg(F.max("seed").alias("score"))
    good = None
    for _ in range(rounds):
        good = materialize(graph.join(scores, "value").groupBy("pattern").agg(F.avg("score").alias("p"), F.count("*").alias("n"))
                           .where((F.col("p") >= least_score) & (F.col("n") >= least_strings)), "pii-patterns")
        scores = (graph.join(good, "pattern", "left").groupBy("value").agg(F.greatest(
            F.max("seed"), 1 - F.exp(F.sum(F.log(1 - F.least(F.coalesce("p", F.lit(0.0)), F.lit(0.999)))))).alias("score")))
    return good.select("pattern")


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None, rounds: int = 3, least_score: float = 0.8,
                       least_strings: int = 4) -> DataFrame:
    """``row`` (the input row, or its columns ``keep``), ``base`` and ``spans``.

    Both are arrays of (start, kind, stop) by start; ``base`` has the fixed formats (``kind``
    counts ``KINDS``), ``spans`` also what patterns found (the kind after them).
    """
    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = rows.select("row", F.monotonically_increasing_id().alias("place"),
                       F.concat(*[_matches(rule, k) for k, rule in enumerate(KINDS.values())]).alias("base"),
                       _matches(LIKELY, len(KINDS)).alias("likely"))
    rows = materialize(rows.withColumn("likely", F.expr(
        "filter(likely, x -> NOT exists(base, b -> b.start < x.stop AND x.start < b.stop))")), "pii-matches")
    pattern = F.lower(F.regexp_extract("m.before", r"(\S+\s+\S+\s*)$", 1)).alias("pattern")
    mentions = (rows.where("size(base) + size(likely) > 0").select("place", F.explode(F.concat("base", "likely")).alias("m"))
                .select("place", "m", pattern, "m.value", (F.col("m.kind") < len(KINDS)).cast("double").alias("seed")))
    found = (mentions.where("seed = 0").join(_patterns(mentions, rounds, least_score, least_strings), "pattern", "left_semi")
             .groupBy("place").agg(F.collect_list("m").alias("more")))
    plain = lambda a: F.sort_array(F.transform(a, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["stop"].alias("stop"))))
    return rows.join(found, "place", "left").select(
        "row", plain(F.col("base")).alias("base"),
        plain(F.concat("base", F.coalesce("more", F.expr(f"CAST(array() AS array<{_SPAN}>)")))).alias("spans"))


def span_list(spans: str | Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in [*KINDS, LEARNED]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def mask_personal_data(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets."""
    names = ", ".join(f"'[{k.upper()}]'" for k in [*KINDS, LEARNED])
    body = F.expr(f"""CASE WHEN size(spans) = 0 THEN row.`{text}` ELSE aggregate(spans,
        named_struct('at', 0, 'parts', CAST(array() AS array<string>)),
        (a, s) -> CASE WHEN s.stop <= a.at THEN a ELSE named_struct('at', s.stop, 'parts', array_append(a.parts,
            concat(substring(row.`{text}`, a.at + 1, greatest(s.start - a.at, 0)), get(array({names}), s.kind)))) END,
        a -> concat(array_join(a.parts, ''), substring(row.`{text}`, a.at + 1))) END""")
    found = find_personal_data(docs, text, **options).withColumn("body", body)
    return found.select(*[F.col("body").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
