"""Quality rules whose cutoffs follow the corpus: quantile sketches per language and source.

Each text is measured by word count, symbols, repeated lines and repeated word windows. Two
base rules hold everywhere (too few words, mostly repeated windows). The other cutoffs are
outlier fences, learned from a mergeable quantile sketch of every (language, source) group:
a source of program code may carry many symbols, a source of prose may not. Groups with few
texts borrow the merged sketch of their language, and rare languages that of the corpus.

Defined results: a null text has no words and fails the base rules; a null language or
source is a group of its own; repeated rows are measured and judged alike; an empty table
gives an empty result; other columns, whatever their names, pass through unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editsurge.llm.common import WHITE
from editsurge.session import materialize

#: Measure -> (expression over the counts, least spread that counts as variation).
MEASURES = {
    "symbol_share": ("quality.n_symbols / quality.n_words", 0.05),
    "word_length": ("quality.word_chars / quality.n_words", 0.5),
    "repeat_share": ("quality.n_repeat_words / quality.n_words", 0.1),
    "line_repeat_share": ("quality.n_dup_lines / quality.n_lines", 0.15),
}


def measure_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the input row, or its columns ``keep``) and ``quality``, the counts of its text.

    Repeated windows are found by sorting the hashes of a text's three-word windows with
    their positions, so the work stays near linear in the length of the text.
    """
    steps = [
        {"words": f"filter(split(body, r'[{WHITE}]+'), x -> x <> '')",
         "lines": f"filter(split(body, '\\n'), x -> x rlike r'[^{WHITE}]')"},
        {"windows": "slice(transform(words, (x, i) -> xxhash64(x, get(words, i + 1), get(words, i + 2))), 1,"
                    " greatest(size(words) - 2, 0))"},
        {"sorted": "CASE WHEN size(array_distinct(windows)) < size(windows) THEN"
                   " sort_array(transform(windows, (x, i) -> struct(x AS h, i AS i))) END"},
        {"starts": "sort_array(transform(filter(sorted, (x, k) -> x.h <=> get(sorted, k - 1).h"
                   " OR x.h <=> get(sorted, k + 1).h), x -> x.i))"},
        {"quality": """named_struct(
            'n_words', CAST(size(words) AS BIGINT),
            'word_chars', CAST(length(translate(body, ' \\t\\n\\u000B\\u000C\\r', '')) AS BIGINT),
            'n_symbols', CAST(length(body) - length(translate(body, '#*$%&|<>', '')) AS BIGINT),
            'n_lines', CAST(size(lines) AS BIGINT),
            'n_dup_lines', CAST(size(lines) - size(array_distinct(lines)) AS BIGINT),
            'n_repeat_words', CAST(coalesce(aggregate(
                transform(starts, (p, k) -> least(3, coalesce(get(starts, k + 1) - p, 3))), 0, (a, x) -> a + x), 0)
                AS BIGINT))"""},
    ]
    out = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    for step in steps:
        out = out.withColumns({name: F.expr(e) for name, e in step.items()})
    return out.select("row", "quality")


def _fences(sketches: DataFrame, width: float) -> Column:
    """Lowest and highest normal value of each measure: quartiles widened by ``width`` ranges."""
    q = lambda m, r: F.expr(f"kll_sketch_get_quantile_double({m}, {r}D)")
    out = []
    for m, (_, least) in MEASURES.items():
        spread = F.greatest(q(m, 0.75) - q(m, 0.25), F.lit(least)) * width
        out += [(q(m, 0.25) - spread).alias(f"{m}_low"), (q(m, 0.75) + spread).alias(f"{m}_high")]
    return F.struct(*out)


def learn_fences(measured: DataFrame, lang: str = "lang", source: str = "source", min_texts: int = 200,
                 width: float = 3.0, sketch_k: int = 400) -> DataFrame:
    """One row per language and source: ``lang``, ``source``, ``fence``.

    Texts that fail the base rules teach nothing. A group with under ``min_texts`` others
    uses the merged sketch of its language, a language with fewer that of all texts.
    """
    taught = lambda e: F.expr(f"kll_sketch_agg_double(CASE WHEN NOT base_failed THEN CAST({e} AS DOUBLE) END, {sketch_k})")
    groups = materialize(
        measured.groupBy(F.col(f"row.{lang}").alias("lang"), F.col(f"row.{source}").alias("source"))
        .agg(F.count_if(~F.col("base_failed")).alias("n"), *[taught(e).alias(m) for m, (e, _) in MEASURES.items()]),
        "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.expr(f"kll_merge_agg_double({m})").alias(m) for m in MEASURES]]
    known = groups.where("n > 0")
    corpus = known.agg(*merged).where("n > 0").select(_fences(known, width).alias("fence")).first()
    usual = F.lit(None) if corpus is None else F.struct(*[F.lit(v).alias(k) for k, v in corpus.fence.asDict().items()])
    by_lang = (known.groupBy(F.col("lang").alias("of_lang")).agg(*merged).where(F.col("n") >= min_texts)
               .select("of_lang", _fences(known, width).alias("of_lang_fence")))
    own = F.when(F.col("n") >= min_texts, _fences(groups, width))
    return materialize(groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
                       .select("lang", "source", F.coalesce(own, "of_lang_fence", usual).alias("fence")), "quality-fences")


def judge_texts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_words: int = 50,
                max_repeat_percent: int = 50, keep: list[str] | None = None, **fence_options) -> DataFrame:
    """``row``, ``quality``, ``base_failed`` and ``kept`` for every text.

    The measures are written once, with the columns ``keep`` of each row (all by default),
    since the fences have to be known before the first text can be judged.
    """
    failed = (F.col("quality.n_words") < min_words) | (
        100 * F.col("quality.n_repeat_words") > max_repeat_percent * F.col("quality.n_words"))
    measured = materialize(measure_texts(docs, text, keep).withColumn("base_failed", failed), "quality-measures")
    fences = learn_fences(measured, lang, source, **fence_options).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "fence")
    inside = F.lit(True)
    for m, (e, _) in MEASURES.items():
        inside &= F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})").between(
            F.col(f"fence.{m}_low"), F.col(f"fence.{m}_high")), F.lit(True))
    return (measured.join(fences, F.col(f"row.{lang}").eqNullSafe(F.col("of_lang"))
                          & F.col(f"row.{source}").eqNullSafe(F.col("of_source")), "left")
            .select("row", "quality", "base_failed", (~F.col("base_failed") & inside).alias("kept")))


def keep_good_texts(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with their columns as they were."""
    return judge_texts(docs, **options).where("kept").select("row.*")
