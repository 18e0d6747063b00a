import random

import numpy as np
import pytest

from editsurge.llm import decontamination as dc


def test_reordered_and_partial_passages(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    item, filler = [word() for _ in range(40)], lambda n: [word() for _ in range(n)]
    texts = {
        1: filler(50) + item + filler(50), 2: filler(9) + item[20:] + filler(7) + item[:20], 3: filler(60) + item[:10],
        4: [w.upper() + "," for w in item], 5: filler(300), 6: item * 3, 7: [], 8: item[:3],
    }
    rows = [(i, " ".join(t), "x") for i, t in texts.items()] + [(9, None, "x"), (1, " ".join(texts[1]), "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item string")
    items = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "too short"), (None, " ".join(item))], "item_id int, text string")
    for block in (10, 10_000):  # one item to a block, and all in one
        found = dc.find_benchmark_passages(docs, items, block_chars=block).collect()
        assert sorted(r.id for r in found if r.item == 0) == [1, 1, 2, 4, 6] and len(found) == 10
        assert {(r.id, r.covered, r.size, r.tiles) for r in found} == {(1, 40, 40, 1), (2, 40, 40, 2), (4, 40, 40, 1), (6, 40, 40, 1)}
        clean = dc.drop_contaminated(docs, items, block_chars=block)
        assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 5, 7, 8, 9]
    assert dc.find_benchmark_passages(docs, items.limit(0)).count() == 0 and dc.drop_contaminated(docs.limit(0), items).count() == 0


def plain_tiles(item, doc, seed):
    """Mark the longest match of free tokens, the first in the item and then in the document, until none is left."""
    free_item, free_doc, tiles = [True] * len(item), [True] * len(doc), []
    while True:
        best = (seed - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and free_item[i + n] and free_doc[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < seed:
            return tiles
        tiles.append((i, j, n))
        for k in range(n):
            free_item[i + k] = free_doc[j + k] = False


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_tiles_equal_a_plain_search(letters):
    rng = np.random.default_rng(letters)
    for seed in (1, 2, 4):
        for _ in range(25):
            item, doc = rng.integers(1, letters + 1, rng.integers(seed, 14)), rng.integers(0, letters + 2, rng.integers(seed, 40))
            assert dc.tile(item, doc, np.arange(len(doc) - seed + 1), seed) == plain_tiles(item, doc, seed)


def test_short_items_and_scripts_without_spaces():
    items = [(0, "Paris"), (1, "Mount Everest"), (2, "\u6c34\u662f\u751f\u547d\u4e4b\u6e90\u5417"), (3, "\u6c34"), (4, "na\u00efve caf\u00e9 owners \u2013 who?")]
    found = lambda text: sorted(hit[0] for hit in dc.Benchmark(items, 4, 0.5).found(text))
    assert found("in PARIS, on mount everest") == [0, 1] and found("everest mount parisian") == []
    assert found("\u4ed6\u8bf4\u6c34\u662f\u751f\u547d\u4e4b\u6e90\u5417\u3002") == [2, 3]
    assert found("a \u201cna\u00efve caf\u00e9\u201d owners who") == [4]
    assert dc.Benchmark([], 4, 0.5).found("x y z a b") == dc.Benchmark(items, 4, 0.5).found(None) == []


def test_repeated_tokens_in_a_very_long_text():
    block = dc.Benchmark([(k, "no " * 2000 + f"end{k}") for k in range(5)], 4, 0.5)  # 600 million pairs of seeds each
    assert block.found("no " * 300_000) == [(k, 2000, 2001, 1) for k in range(5)]
