import re
from collections import Counter

from editsurge.llm import quality

PROSE = " ".join(f"word{i % 89}x{i % 7}" for i in range(90))


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    noisy = re.sub(" ", "### ", PROSE)
    texts = [None, "", " \n\t", "a b a b a b a", "x y z x y z q x y z\nx y z\n\nx y z\n", "é|ß\x0b🙂 <b>", PROSE, noisy, (PROSE + "\n") * 30]
    rows = [(i, t, "en" if i % 2 else None, "s", 1) for i, t in enumerate(texts)] + [(100 + i, f"{PROSE} n{i}", "en", None, 1) for i in range(20)]
    docs = spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, lang string, source string, quality int")
    judged = quality.judge_texts(docs).collect()
    assert len(judged) == len(rows) + 1
    for r in judged:
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == brute_counts(r.row.text)
        assert r.base_failed == (q.n_words < 50 or 100 * q.n_repeat_words > 50 * q.n_words)
    kept = quality.keep_good_texts(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [6, 6, *range(100, 120)]
    assert quality.keep_good_texts(docs.limit(0)).count() == 0
