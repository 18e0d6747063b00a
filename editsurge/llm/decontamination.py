"""Finds benchmark passages in documents by greedy string tiling, also when reordered.

Documents and benchmark items share a seed where the running Karp-Rabin hash of a few tokens
is equal (and the tokens are). Only an item whose seeds in a document reach the given share of
it is compared closer: seeds with different tokens before them begin its matches, and running
hashes tell how far each goes. The longest match is marked as a tile first, matches that
overlap it are cut to what is still free, and so on until none of the least length is left. An
item whose tokens are covered by tiles to the given share is in the document, in whatever order
its passages stand.

The benchmark is the set of queries: it is taken in blocks of bounded size, each compared with
all documents where they lie, so no text is moved.

Defined results: null and blank texts match nothing; an item with fewer tokens than a seed is
found where all of it stands in a row; in scripts written without spaces each character is a
token; repeated documents and items are reported each; other columns pass through unread.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.llm.common import map_arrow

_BASE = np.uint64(1_099_511_628_211)
_ASCII = "".join(chr(b) if chr(b).isalnum() else " " for b in range(128))
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_TOKEN = regex.compile(rf"[[\p{{L}}\p{{M}}\p{{N}}]--{_UNSPACED}]++|[{_UNSPACED}&&[\p{{L}}\p{{N}}]]\p{{M}}*+", regex.V1)


def tokens(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits; single characters in scripts without spaces."""
    text = (text or "").lower()
    return text.translate(_ASCII).split() if text.isascii() else _TOKEN.findall(text)


def _hashes(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * _BASE + ids[at + k].astype(np.uint64)
    return out


def _ranges(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from ``begin[k]`` on, ``n[k]`` of them, for all k in a row."""
    return np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())


def _match_starts(item: np.ndarray, doc: np.ndarray, at: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the item and the document where a match begins; ``at``: where in the document seeds may stand."""
    kinds, kind = np.unique(_hashes(item, np.arange(len(item) - seed + 1), seed), return_inverse=True)
    width = int(item.max()) + 2
    key = kind * width + np.append(-1, item)[:len(kind)] + 1  # the seed, then the token before it
    order = np.argsort(key, kind="stable")
    key, mine = key[order], _hashes(doc, at, seed)
    group = np.minimum(np.searchsorted(kinds, mine), len(kinds) - 1)
    at, group = at[kinds[group] == mine], group[kinds[group] == mine]
    before = np.append(0, doc)[at]
    same = group * width + np.where(before < width - 1, before, 0) + 1
    # All places of the seed but those after the same token, which go on with an earlier match.
    begin = np.append(np.searchsorted(key, group * width), np.searchsorted(key, same, "right"))
    end = np.append(np.searchsorted(key, same), np.searchsorted(key, (group + 1) * width))
    return order[_ranges(begin, end - begin)], np.repeat(np.append(at, at), end - begin)


def _match_sizes(item: np.ndarray, doc: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many tokens from ``i`` in the item on equal those from ``j`` in the document on."""
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(max(len(item), len(doc)), _BASE)))
    in_item, in_doc = (np.append(np.uint64(0), np.cumsum(t.astype(np.uint64) * powers[:len(t)], dtype=np.uint64)) for t in (item, doc))
    most, size = np.minimum(len(item) - i, len(doc) - j), np.zeros(len(i), np.int64)
    for step in (1 << k for k in reversed(range(int(most.max(initial=0)).bit_length()))):
        longer = np.where(size + step <= most, size + step, size)
        equal = (in_item[i + longer] - in_item[i]) * powers[j] == (in_doc[j + longer] - in_doc[j]) * powers[i]
        size = np.where(equal, longer, size)
    return size


def _runs(free: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Begin and end of each run of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]]))).tolist()
    return [(lo, hi) for lo, hi in zip(edges[::2], edges[1::2]) if hi - lo >= least]


def tile(item: np.ndarray, doc: np.ndarray, at: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (item position, document position, length) of two rows of token ids."""
    i, j = _match_starts(item, doc, at, seed)
    heap = list(zip((-_match_sizes(item, doc, i, j)).tolist(), i.tolist(), j.tolist()))
    heapq.heapify(heap)
    free_item, free_doc, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    while heap:
        n, i, j = heapq.heappop(heap)
        n = -n
        free = free_item[i:i + n] & free_doc[j:j + n] & (item[i:i + n] == doc[j:j + n])
        if n >= seed and free.all():
            tiles.append((i, j, n))
            free_item[i:i + n] = free_doc[j:j + n] = False
            if not _runs(free_item, seed):
                break
        elif free.any():
            for lo, hi in _runs(free, seed):
                heapq.heappush(heap, (lo - hi, i + lo, j + lo))
    return tiles


class Benchmark:
    """A block of benchmark items with the hashes of all their seeds."""

    def __init__(self, items: list[tuple], seed: int, coverage: float):
        self.seed, self.coverage, self.vocabulary = seed, coverage, {}
        texts = [(i, ws) for i, t in items if (ws := tokens(t))]
        ids = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in ws] for _, ws in texts]
        self.names, sizes = [i for i, _ in texts], np.array([len(t) for t in ids], np.int64)
        self.ids = np.array([x for t in ids for x in t], np.int64)
        self.owner, self.end = np.repeat(np.arange(len(ids)), sizes), np.cumsum(sizes)
        self.seeds = {}  # length -> hashes and their places; items shorter than a seed are seeds themselves
        for k in {min(n, seed) for n in sizes.tolist()}:
            first, last = self.owner[:len(self.ids) - k + 1], self.owner[k - 1:]
            at = np.flatnonzero((first == last) & ((k == seed) | (sizes[first] == k)))
            hashes = _hashes(self.ids, at, k)
            order = np.argsort(hashes, kind="stable")
            self.seeds[k] = hashes[order], at[order]

    def found(self, text: str | None) -> list[tuple]:
        """(item, tokens covered, tokens, tiles) for each item that the text holds."""
        ws, out = tokens(text), []
        ids = np.fromiter(map(self.vocabulary.get, ws, repeat(0)), np.int64, len(ws))
        known = np.cumsum(np.append(0, ids > 0))
        for k, (hashes, places) in self.seeds.items():
            at = np.flatnonzero(known[k:] - known[:-k] == k)
            mine = _hashes(ids, at, k)
            lo, hi = np.searchsorted(hashes, mine), np.searchsorted(hashes, mine, "right")
            at, lo, hi = at[hi > lo], lo[hi > lo], hi[hi > lo]
            if not len(at):
                continue
            lo, first = np.unique(lo, return_index=True)  # each seed once, however often the text has it
            n = hi[first] - lo
            met, doc = places[_ranges(lo, n)], np.repeat(at[first], n)
            met = np.sort(met[np.all([ids[doc + s] == self.ids[met + s] for s in range(k)], axis=0)])
            owners, first = np.unique(self.owner[met], return_index=True)
            reach = np.add.reduceat(np.minimum(np.diff(np.append(met, met[-1:] + k)), k), first) if len(met) else []
            for owner, most in zip(owners.tolist(), reach):  # tiles cannot cover more
                size = int(np.diff(self.end[owner - 1:owner + 1])[0] if owner else self.end[0])
                if most < self.coverage * size:
                    continue
                tiles = tile(self.ids[self.end[owner] - size:self.end[owner]], ids, at, k)
                covered = sum(t[2] for t in tiles)
                if covered >= self.coverage * size:
                    out.append((self.names[owner], covered, size, len(tiles)))
        return out


def _blocks(benchmark: DataFrame, item_id: str, text: str, seed: int, coverage: float, most_chars: int) -> Iterator:
    rows, chars, sc = [], 0, benchmark.sparkSession.sparkContext
    for r in benchmark.select(item_id, text).toLocalIterator():
        rows.append((r[0], r[1]))
        chars += len(r[1] or "")
        if chars >= most_chars:
            yield sc.broadcast(Benchmark(rows, seed, coverage))
            rows, chars = [], 0
    if rows:
        yield sc.broadcast(Benchmark(rows, seed, coverage))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", seed: int = 4, coverage: float = 0.5, block_chars: int = 20_000_000) -> DataFrame:
    """``id``, ``item``, ``covered``, ``size`` (tokens) and ``tiles`` for each item found in a document."""
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_id].dataType.simpleString()},"
              " covered bigint, size bigint, tiles bigint")

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = [(at, *hit) for at, t in enumerate(b.column(1)) for hit in block.value.found(t.as_py())]
                at, item, *counts = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(at, pa.int64())), pa.array(item, item_type),
                                                  *[pa.array(c, pa.int64()) for c in counts]], ["id", "item", "covered", "size", "tiles"])

        return map_arrow(docs, run, schema, id_col, text)

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    found = [search(b) for b in _blocks(benchmark, item_id, item_text, seed, coverage, block_chars)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                      seed: int = 4, coverage: float = 0.5, block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    for block in _blocks(benchmark, item_id, item_text, seed, coverage, block_chars):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for b in batches:
                clean = pa.array([not block.value.found(t.as_py()) for t in b.column(0)], pa.bool_())
                rows = b.column(1).filter(clean)
                yield pa.RecordBatch.from_arrays(rows.flatten(), names)

        names = docs.columns
        docs = docs.select(F.col(text).alias("text"), F.struct("*").alias("row")).mapInArrow(run, docs.schema)
    return docs
