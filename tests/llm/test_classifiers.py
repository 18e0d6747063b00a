import random

from editsurge.llm import language, toxicity

SYLLABLES = {"aa": "ka lo mi ner tu".split(), "bb": "scht ein ver ung ach".split()}


def sentence(rng, lang, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_automaton_accepts_exactly_the_substrings():
    words = ["banana", "bandana", "abba", "ß🙂"]
    letters, table = language.suffix_automaton(words)
    inside = {w[i:j] for w in words for i in range(len(w)) for j in range(i + 1, len(w) + 1)}

    def greedy(word):
        n = i = 0
        while i < len(word):
            j = i + 1
            while j < len(word) and word[i:j + 1] in inside:
                j += 1
            n, i = n + 1, j
        return n

    rng = random.Random(1)
    tries = ["", "x", *inside, *["".join(rng.choices("abndx🙂ß", k=rng.randint(1, 12))) for _ in range(300)]]
    assert language.count_phrases(tries, letters, table).tolist() == [greedy(w) for w in tries]


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang), lang, "x") for i, lang in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame([*rows, (90, None, "aa", "x"), (91, "", None, "x"), (92, "12 . 3", None, "x")],
                                 "doc_id long, text string, lang string, score string")
    models = language.learn_languages(docs.where("doc_id < 20"))
    got = {r.id: r for r in language.identify_languages(docs, models).collect()}
    assert all(got[i].lang == lang and 0 <= got[i].score <= 1 for i, _, lang, _ in rows)
    assert [got[i].lang for i in (90, 91, 92)] == ["und"] * 3
    assert language.identify_languages(docs.limit(0), models).count() == 0
    assert {r.lang for r in language.identify_languages(docs, language.learn_languages(docs.limit(0))).collect()} == {"und"}


def test_languages_made_of_copies_are_learned(spark):
    # Made-up languages of one text each, repeated far more often than texts are drawn.
    texts = spark.createDataFrame([(f"l{i}", f"{chr(97 + i) * 3} {chr(98 + i) * 2}") for i in range(12)], "lang string, text string")
    copies = texts.crossJoin(spark.range(500).select("id"))
    models = language.learn_languages(copies, max_texts=20)
    assert [m[0] for m in models] == sorted(f"l{i}" for i in range(12))


def test_toxicity_of_held_out_and_odd_texts(spark):
    rng = random.Random(3)  # the insults are made-up words
    text = lambda toxic: " ".join([*sentence(rng, "aa").split(), *(["grobnikus", "flurpwurst"] if toxic else [])])
    rows = [(i, text(i % 3 == 0), "x") for i in range(150)] + [(500, None, "x"), (501, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == (i % 3 == 0) for i in range(100, 150)) and all(0 <= s <= 1 for s in got.values())
    none = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where("toxic = 0")))
    assert {r.score < 0.01 for r in none.collect()} == {True}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
