"""Language of a text by cross-parsing with one suffix automaton per language.

The automaton of a language accepts every substring of its labelled words. A text is parsed
into phrases, each the longest match from where the last one ended; a text in the language of
the automaton needs few long phrases, any other text many short ones. The language with the
fewest phrases wins. A phrase ends at the end of its word, so each distinct word is parsed
once, for a whole batch of words at a time.

An automaton learns from the most frequent distinct words, at most ``sample_chars`` characters,
of at most ``max_texts`` labelled texts of its language; every text is parsed whole.

Defined results: ``und`` with score 0 for a null text, a text without a letter, or where no
language was learned; ties go to the first language in alphabetical order; rows with a null
language teach nothing; repeated rows get the same result; other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editsurge.llm.common import map_arrow
from editsurge.session import materialize


def suffix_automaton(words: list[str]) -> tuple[str, np.ndarray]:
    """Alphabet and transition table (state x letter, 0: none) accepting all substrings of ``words``."""
    links, longest, moves = [-1], [0], [{}]
    for word in words:
        last = 0
        for c in word:
            if c in moves[last]:  # this prefix is known from an earlier word
                q = moves[last][c]
                if longest[q] == longest[last] + 1:
                    last = q
                    continue
                copy = len(links)
                links.append(links[q]), longest.append(longest[last] + 1), moves.append(dict(moves[q]))
                links[q], p = copy, last
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = links[p]
                last = copy
                continue
            new, p = len(links), last
            links.append(0), longest.append(longest[last] + 1), moves.append({})
            while p >= 0 and c not in moves[p]:
                moves[p][c] = new
                p = links[p]
            if p >= 0:
                q = moves[p][c]
                if longest[q] == longest[p] + 1:
                    links[new] = q
                else:
                    copy = len(links)
                    links.append(links[q]), longest.append(longest[p] + 1), moves.append(dict(moves[q]))
                    links[q] = links[new] = copy
                    while p >= 0 and moves[p].get(c) == q:
                        moves[p][c] = copy
                        p = links[p]
            last = new
    letters = "".join(sorted(set(chain.from_iterable(words))))
    table = np.zeros((len(moves), len(letters) + 1), np.int32)
    for state, m in enumerate(moves):
        for c, to in m.items():
            table[state, letters.index(c) + 1] = to
    return letters, table


def count_phrases(words: list[str], letters: str, table: np.ndarray) -> np.ndarray:
    """Phrases that each word needs when parsed with an automaton."""
    sizes = np.array([len(w) for w in words], np.int64)
    order = np.argsort(-sizes, kind="stable")
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    known = np.array([ord(c) for c in letters] or [0], "<u4")
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    symbols = np.where((known[at] == codes) & bool(letters), at + 1, 0)
    starts = (np.cumsum(sizes) - sizes)[order]
    phrases, state = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    live = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
    for step, n in enumerate(live):  # the n words longer than ``step`` letters
        c = symbols[starts[:n] + step]
        to = table[state[:n], c]
        broken = (to == 0) & (state[:n] > 0)
        phrases[:n] += broken
        to = np.where(broken, table[0, c], to)
        phrases[:n] += to == 0  # a letter that the language lacks is a phrase
        state[:n] = to
    phrases += state > 0
    out = np.empty_like(phrases)
    out[order] = phrases
    return out


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 300,
                    sample_chars: int = 20_000) -> list[tuple[str, str, np.ndarray]]:
    """Language, alphabet and automaton of every labelled language."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    # Distinct texts of each language are drawn by the width of a hash, which halves in number with each bit less, so that
    # what is ranked below stays small for any input and yet never holds fewer than max_texts of them, or all.
    drawn = F.xxhash64(F.lit(1), "text")
    widths = (labelled.select("lang", drawn.alias("hash")).distinct()
              .groupBy("lang", F.length(F.bin("hash")).alias("width")).agg(F.count("*").alias("n"))
              .withColumn("upto", F.sum("n").over(Window.partitionBy("lang").orderBy("width"))))
    widest = materialize(widths.groupBy("lang").agg(F.coalesce(F.min(F.when(F.col("upto") >= max_texts, F.col("width"))), F.lit(64))
                                                    .alias("widest")), "language-draws")
    some = (labelled.join(widest, "lang").where(F.length(F.bin(drawn)) <= F.col("widest")).select("lang", "text").distinct()
            .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")))
            .where(F.col("place") <= max_texts))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        counts = Counter(w for t in rows["text"] for w in t.lower().split())
        ranked, room, taken = sorted(counts, key=lambda w: (-counts[w], w)), sample_chars, []
        for w in ranked:
            if len(w) <= room:
                taken.append(w)
                room -= len(w)
        letters, table = suffix_automaton(taken)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "letters": [letters], "automaton": [table.tobytes()]})

    models = some.groupBy("lang").applyInPandas(build, "lang string, letters string, automaton binary").collect()
    return sorted(((r.lang, r.letters, np.frombuffer(r.automaton, np.int32).reshape(-1, len(r.letters) + 1)) for r in models),
                  key=lambda m: m[0])


def identify_languages(docs: DataFrame, models: list[tuple[str, str, np.ndarray]], id_col: str = "doc_id", text: str = "text",
                       remember: int = 500_000) -> DataFrame:
    """``id``, ``lang`` and ``score`` (0 to 1, the weight of the winner) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(models)  # at most sample_chars letters for each language
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        table = np.zeros((0, len(shared.value)), np.int64)
        for b in batches:
            langs, scores = [], []
            for lo in range(0, b.num_rows, 500):
                texts = [t.as_py() for t in b.column(1).slice(lo, 500)]
                split = [(t or "").lower().split() for t in texts]
                if len(known) > remember:
                    known, table = {}, table[:0]
                new = list(set(chain.from_iterable(split)).difference(known))
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    table = np.concatenate([table, np.array([count_phrases(new, a, t) for _, a, t in shared.value], np.int64)
                                            .reshape(-1, len(new)).T])
                for t, ws in zip(texts, split):
                    if not shared.value or not any(map(str.isalpha, t or "")):
                        langs.append("und"), scores.append(0.0)
                        continue
                    total = table[np.fromiter(map(known.__getitem__, ws), np.int64, len(ws))].sum(0)
                    langs.append(shared.value[int(total.argmin())][0])
                    scores.append(float(1 / np.exp2(-np.minimum(total - total.min(), 1000.0)).sum()))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang", "score"])

    return map_arrow(docs, run, f"id {kind}, lang string, score double", id_col, text)
