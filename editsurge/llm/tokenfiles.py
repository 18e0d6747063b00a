"""Token ids as Arrow files of equal-length rows that can be read in place.

Each file holds two fixed-size-list columns, ``ids`` and ``mask`` (true for real tokens), in
record batches of equally many rows. Nothing is compressed, so row ``i`` lies at a known place
of a memory-mapped file and is read without a copy. Documents follow one another, each closed
by an end id; only a file's last row is padded. Beside each file lies a second Arrow file with
the documents' ids and token counts.

Files are written by the tasks that sort the documents, under names of their own; a manifest
table, which Spark commits, lists the files of the attempts that succeeded. A failed or
repeated attempt therefore leaves no trace in what is read.

Defined results: a null or empty text is its end id alone; null document ids come first;
repeated ids stay side by side; an empty table gives no file; other columns are not read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editsurge.llm.common import map_arrow


def _store(uri: str):
    """The file system of a URI and the path in it, as every executor sees them."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


class TokenWriter:
    """Writes a stream of ids as rows of ``width`` ids, ``batch_rows`` to a record batch."""

    def __init__(self, uri: str, dtype: np.dtype, width: int, batch_rows: int = 512):
        fs, path = _store(uri)
        self.width, self.full, self.dtype = width, width * batch_rows, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), width)), ("mask", pa.list_(pa.bool_(), width))])
        self.sink = fs.open_output_stream(path)
        self.out, self.parts, self.held = pa.ipc.new_file(self.sink, self.schema), [], 0

    def _write(self, ids: np.ndarray, real: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.width) for v in (ids, np.arange(len(ids)) < real)]
        self.out.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.parts.append(ids)
        self.held += len(ids)
        if self.held >= self.full:
            ids = np.concatenate(self.parts)
            whole = len(ids) - len(ids) % self.full
            for at in range(0, whole, self.full):
                self._write(ids[at:at + self.full], self.full)
            self.parts, self.held = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate([*self.parts, np.zeros(-self.held % self.width, self.dtype)]), self.held)
        self.out.close()
        self.sink.close()


class TokenFile:
    """Random access to a token file; local files are memory-mapped and read without a copy."""

    def __init__(self, uri: str):
        fs, path = _store(uri)
        self.source = pa.memory_map(path) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(path)
        self.reader = pa.ipc.open_file(self.source)
        self.width = self.reader.schema.field("ids").type.list_size
        self.rows = self.reader.get_batch(0).num_rows if self.reader.num_record_batches else 0

    def _flat(self, batch: int, column: str) -> pa.Array:
        return self.reader.get_batch(batch).column(column).flatten()

    def row(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of row ``i``; the ids are a view into the file."""
        batch, at = divmod(i, self.rows)
        cut = lambda c: self._flat(batch, c).slice(at * self.width, self.width)
        return cut("ids").to_numpy(zero_copy_only=True), cut("mask")

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file's stream."""
        step = self.rows * self.width
        parts = [self._flat(b, "ids").to_numpy(zero_copy_only=True)[max(start - b * step, 0):stop - b * step]
                 for b in range(start // step, -(-stop // step))]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, encoder: Callable, folder: str, id_col: str = "doc_id", text: str = "text",
                      end_id: int = 2, width: int = 2048) -> str:
    """Write ``docs`` in ascending order of their id as token files in ``folder``; returns it."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, writer = f"{folder}/tokens/{uuid.uuid4().hex}", None
        n_tokens = n_docs = 0
        for b in batches:
            if not b.num_rows:
                continue
            if writer is None:
                fs, path = _store(name)
                fs.create_dir(path.rpartition("/")[0], recursive=True)
                worker = encoder()
                writer = TokenWriter(f"{name}.arrow", worker.dtype, width)
                fields = pa.schema([("id", b.column(0).type), ("n_tokens", pa.int64())])
                sink = fs.open_output_stream(f"{path}.docs.arrow")
                listing = pa.ipc.new_file(sink, fields)
            sizes = []
            for ids in worker.encode((t.as_py() for t in b.column(1)), end_id):
                writer.add(ids)
                sizes.append(len(ids))
            listing.write_batch(pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64())], schema=fields))
            n_tokens, n_docs = n_tokens + sum(sizes), n_docs + len(sizes)
        if writer is not None:
            writer.close()
            listing.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": name,
                                               "n_docs": n_docs, "n_tokens": n_tokens}])

    ordered = docs.select(id_col, text).repartitionByRange(id_col).sortWithinPartitions(id_col)
    map_arrow(ordered, run, "part bigint, file string, n_docs bigint, n_tokens bigint", "*").write.parquet(f"{folder}/manifest")
    docs.sparkSession.createDataFrame([(kind,)], "id_type string").coalesce(1).write.json(f"{folder}/types")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit) of every document in the files of ``folder``."""
    kind = spark.read.json(f"{folder}/types").first().id_type
    # One row for each file, so this window is as small as the list of files.
    files = spark.read.parquet(f"{folder}/manifest").select(
        "file", (F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                tokens, at = TokenFile(f"{row['file']}.arrow"), 0
                fs, path = _store(f"{row['file']}.docs.arrow")
                with fs.open_input_file(path) as source:
                    listing = pa.ipc.open_file(source)
                    for k in range(listing.num_record_batches):
                        docs = listing.get_batch(k)
                        for lo in range(0, docs.num_rows, 1000):
                            some = docs.slice(lo, 1000)
                            sizes = some.column(1).to_numpy()
                            ends = at + np.cumsum(sizes)
                            ids = [tokens.tokens(e - n, e).astype("<u4").tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
                            yield pa.RecordBatch.from_arrays(
                                [some.column(0), pa.array(row["before"] + ends - sizes), some.column(1), pa.array(ids, pa.binary())],
                                ["id", "start", "n_tokens", "ids"])
                            at = int(ends[-1])

    return files.repartition(max(files.count(), 1), "file").mapInArrow(run, f"id {kind}, start bigint, n_tokens bigint, ids binary")
