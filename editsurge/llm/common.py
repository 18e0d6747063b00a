"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, the separator of words (a Java and Python regex class body).
WHITE = r"\x20\x09-\x0D"

#: Byte table that lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words between ASCII white space, as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()


def crc_fold(key: str, parts: int) -> Column:
    """crc32 of the key's text modulo ``parts``: a stable split of rows into folds.

    A null key counts as empty text.
    """
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str,
              *columns: str | Column) -> DataFrame:
    """Run ``fn`` over Arrow batches of the given columns of each partition."""
    return df.select(*columns).mapInArrow(fn, schema)
