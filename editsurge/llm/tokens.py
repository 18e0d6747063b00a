"""Whole-text tokenization with a public tokenizer file, made fast by remembering chunks.

A space between two visible characters always ends a token, so a text can be encoded chunk by
chunk between such spaces. So do the change from a letter to a punctuation mark and a single line
break, which is why a new chunk is first looked up in parts. Most chunks repeat, and each worker keeps the ids of those it has
seen in one array; the result equals encoding the whole text at once. Texts are cut, and ids put
together, by array operations over many texts; Python steps are taken for distinct chunks only.

Defined results: a null or empty text has no ids of its own; strings of special tokens in a text
are ordinary text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallel part

_PARTS = re.compile(r"(?<=[^\W\d_])(?=[.,;:!?])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: White space as Python's ``\s`` has it, for Arrow's expressions; and a space beside other white space or an end.
_WHITE = r"[\x09-\x0D\x1C-\x20\x{85}\p{Z}]"
_ODD_SPACE = f"{_WHITE} |^ | {_WHITE}| $"


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start .. start + size`` of every span, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class ChunkEncoder:
    """Encodes texts to arrays of ids; forgets what it has seen beyond ``remember`` chunks."""

    def __init__(self, definition: str, remember: int = 1_500_000):
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.tokenizer = Tokenizer.from_str(definition)
        if isinstance(self.tokenizer.model, BPE):  # its own memory of words only costs time here, where no word comes twice
            self.tokenizer.model._resize_cache(0)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        one = self._encode(["a a", "a"])
        self.lead = "" if one[0] == one[1] * 2 else " "  # whether a space belongs to the next token
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # What plain words can be joined by: their beginning, the text between them, and its one id.
        bar, line = self._encode([self.lead + "|", "\n"])
        self.joints = [(self.lead, " | ", bar)] + ([("", "\n", line)] if self.lead else [])
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.sizes, self.pool, self.filled = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1 << 16, self.dtype), 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> None:
        """Store the ids of new chunks: joined from those of their parts, or encoded if they have only one."""
        parts = {c: p for c in chunks if not c[-1:].isalpha() or "\n" in c if len(p := _PARTS.split(c)) > 1}
        if parts:
            places, counts = self._places([x for p in parts.values() for x in p]), np.array([len(p) for p in parts.values()])
            sizes = np.add.reduceat(self.sizes[places], np.cumsum(counts) - counts)
            self._store(list(parts), self.pool[_spans(self.starts[places], self.sizes[places])], sizes)
        self._encode_new([c for c in chunks if c not in parts and c not in self.known])

    def _encode_new(self, chunks: list[str]) -> None:
        """Encode chunks; plain words a thousand at a time, with something between them that none of them holds."""
        names, ids, sizes = [], [np.zeros(0, self.dtype)], [np.zeros(0, np.int64)]
        for start, gap, joint in self.joints:
            plain = [c for c in chunks if c.startswith(start) and c[len(start):].isalpha()] if len(joint) == 1 else []
            groups = [plain[lo:lo + 1000] for lo in range(0, len(plain), 1000)]
            for found in self._encode([start + gap.join(c[len(start):] for c in g) for g in groups]):
                found = np.array(found, self.dtype)
                at = np.flatnonzero(found == joint[0])
                sizes.append(np.diff(at, prepend=-1, append=len(found)) - 1)
                ids.append(np.delete(found, at))
            names += plain
        rest = list(set(chunks).difference(names))
        for found in self._encode(rest):
            ids.append(np.array(found, self.dtype))
            sizes.append(np.array([len(found)]))
        self._store(names + rest, np.concatenate(ids), np.concatenate(sizes))

    def _store(self, chunks: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.starts = np.append(self.starts, self.filled + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        if self.filled + len(ids) > len(self.pool):
            self.pool = np.append(self.pool[:self.filled], np.zeros(self.filled + 2 * len(ids), self.dtype))
        self.pool[self.filled:self.filled + len(ids)] = ids
        self.filled += len(ids)

    def _places(self, chunks: list[str]) -> np.ndarray:
        """Where the ids of each chunk are stored."""
        new = set(chunks).difference(self.known)
        if new:
            self._learn(list(new))
        return np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of all chunks of all texts, and the number of chunks of each text."""
        odd = pc.match_substring_regex(texts, _ODD_SPACE).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        sizes = np.diff(words.offsets.to_numpy())
        distinct = words.flatten().dictionary_encode()
        places = self._places([self.lead + w for w in distinct.dictionary.to_pylist()])[distinct.indices.to_numpy()]
        firsts = np.cumsum(sizes) - sizes
        places[firsts] = self._places(words.flatten().take(pa.array(firsts)).to_pylist())
        if odd.any():
            parts = [_INNER_SPACE.split(t) for t in texts.filter(pa.array(odd)).to_pylist()]
            found = self._places([(self.lead if k else "") + c for p in parts for k, c in enumerate(p)])
            every, at = np.where(odd, 0, sizes), np.flatnonzero(odd)
            every[at] = [len(p) for p in parts]
            out, is_odd = np.empty(every.sum(), np.int64), np.repeat(odd, every)
            out[is_odd], out[~is_odd] = found, places[np.repeat(~odd, sizes)]
            return out, every
        return places, sizes

    def encode(self, texts: Iterable[str | None], end_id: int, group: int = 2048) -> Iterator[np.ndarray]:
        """The ids of each text followed by ``end_id``; a null text counts as empty."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(list(texts), pa.string()), "")
        for lo in range(0, len(texts), group):
            if len(self.known) > self.remember:
                self._forget()
            chunks, count = self._cut(texts.slice(lo, group))
            sizes = self.sizes[chunks]
            ids = self.pool[_spans(self.starts[chunks], sizes)]
            ends = np.append(0, np.cumsum(sizes))[np.cumsum(count)]
            for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
                yield np.append(ids[a:b], self.dtype.type(end_id))


@cache
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def load_encoder(spark: SparkSession, path: str):
    """A function that gives each worker its encoder. ``path``: a tokenizer file where the job is planned."""
    with open(path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    return lambda: _encoder(definition.value)
