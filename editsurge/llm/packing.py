"""Packs token sequences of documents into training windows of several lengths, without padding.

Window lengths are powers of two (the context sizes). A document's full longest windows stand
alone; what remains is routed to the shortest length that holds it. Each length is packed in
turn from the longest: a remainder opens a window, and the gap behind it is filled with whole
remainders of shorter lengths, then with the head of one more, whose tail is routed again. So
every window is exactly full and at most one document is cut at its end. Windows are dealt to
step groups of one length that hold equally many tokens, so a training step costs the same
whichever length it draws.

Partitions are packed on their own, in the order of their rows: no token is shuffled, and a
task that runs again gives the same windows. What is left at the end of a partition is cut at
powers of two, and the last group of each length of a partition may be short.

Defined results: a null or empty text is its end id alone; repeated rows and null ids are
packed like any other; an empty table gives no windows; other columns are not read.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from editsurge.llm.common import map_arrow

COLUMNS = ("start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, window bigint,"
           " step_group bigint, ids binary")


class Packer:
    """Packs pieces ``(document, start, ids)`` into full windows; calls ``emit`` for each window."""

    def __init__(self, emit: Callable[[int, list], None], longest: int = 2048, shortest: int = 128):
        if longest & (longest - 1) or shortest & (shortest - 1) or not 0 < shortest <= longest:
            raise ValueError("window lengths are powers of two")
        self.emit, self.longest, self.held = emit, longest, 0
        self.lengths = [longest >> k for k in range((longest // shortest).bit_length())]
        self.waiting = {n: deque() for n in self.lengths}

    def _route(self, piece) -> None:
        self.held += len(piece[2])
        self.waiting[next((n for n in reversed(self.lengths) if n >= len(piece[2])))].append(piece)

    def _take(self, length: int):
        piece = self.waiting[length].popleft()
        self.held -= len(piece[2])
        return piece

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.longest
        for at in range(0, whole, self.longest):
            self.emit(self.longest, [(doc, at, ids[at:at + self.longest])])
        if whole < len(ids):
            self._route((doc, whole, ids[whole:]))

    def pack(self, leave: int) -> None:
        """Pack waiting pieces while more than ``leave`` tokens wait."""
        for n in self.lengths:
            while self.waiting[n] and self.held > max(leave, n):
                window = [self._take(n)]
                gap = n - len(window[0][2])
                while gap:
                    fits = next((m for m in self.lengths if m <= gap and self.waiting[m]), None)
                    if fits is None:
                        fits = next(m for m in reversed(self.lengths) if self.waiting[m])
                    doc, start, ids = self._take(fits)
                    if len(ids) > gap:
                        self._route((doc, start + gap, ids[gap:]))
                    window.append((doc, start, ids[:gap]))
                    gap -= len(window[-1][2])
                self.emit(n, window)

    def finish(self) -> None:
        """Pack all that waits; the rest, less than a window, is cut at powers of two."""
        self.pack(0)
        rest = [self._take(n) for n in self.lengths for _ in range(len(self.waiting[n]))]
        while rest:
            n = min(self.longest, 1 << sum(len(p[2]) for p in rest).bit_length() - 1)
            window, gap = [], n
            while gap:
                doc, start, ids = rest.pop(0)
                if len(ids) > gap:
                    rest.insert(0, (doc, start + gap, ids[gap:]))
                window.append((doc, start, ids[:gap]))
                gap -= len(window[-1][2])
            self.emit(n, window)


def pack_documents(docs: DataFrame, encoder: Callable, id_col: str = "doc_id", text: str = "text", end_id: int = 1,
                   longest: int = 2048, shortest: int = 128, step_tokens: int = 1 << 17) -> DataFrame:
    """One row for each piece of a document in a window.

    ``start`` ids of its document come before the piece, ``offset`` ids of its window
    (``sequence_id``, of length ``window``) too. ``ids`` are little-endian unsigned 32-bit.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder().encode, TaskContext.get().partitionId()
        rows: list[tuple] = []
        made: dict[int, int] = {}  # windows so far, by length

        def emit(n: int, window: list) -> None:
            sequence = part << 33 | sum(made.values())
            group = part << 33 | made.get(n, 0) * n // step_tokens * 64 + n.bit_length()
            made[n], offset = made.get(n, 0) + 1, 0
            for (doc, total), start, ids in window:
                rows.append((doc, start, len(ids), total, sequence, offset, n, group, ids.astype("<u4").tobytes()))
                offset += len(ids)

        def table() -> pa.RecordBatch:
            names = ["id", *[c.split()[0] for c in COLUMNS.split(", ")]]
            types = [id_type, *[pa.int64()] * 7, pa.binary()]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows.clear()
            return out

        packer = Packer(emit, longest, shortest)
        for b in batches:
            id_type = b.column(0).type
            for doc, ids in zip(b.column(0).to_pylist(), encode((t.as_py() for t in b.column(1)), end_id)):
                packer.add((doc, len(ids)), ids)
                if packer.held > 256 * longest:
                    packer.pack(64 * longest)
                if len(rows) >= 2000:
                    yield table()
        packer.finish()
        if rows:
            yield table()

    return map_arrow(docs, run, f"id {kind}, {COLUMNS}", id_col, text)
