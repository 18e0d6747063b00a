"""Label sheets and counts tables as delimited text with a header.

The class column of a sheet is headed with the list of classes, which contains commas;
readers select it by that header and rename it to ``label``. Comments may hold commas,
quotes, newlines and accents, so the files are quoted, multi-line CSV. Null and empty
text stay apart: null is written as an empty field, empty text as ``""``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editsurge.functions.time import utc_from_text
from editsurge.operators.labels import LABEL_CLASSES

CLASS_HEADER = ", ".join(LABEL_CLASSES)
SECOND_CLASS_HEADER = "SECOND_CLASS"
COMMENT_HEADER = "COMMENT"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
        "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8", "nullValue": "", "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

SHEET_SCHEMA = T.StructType([
    T.StructField("counts_row", T.LongType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("revision_count", T.LongType()),
    T.StructField("page_is_deleted", T.BooleanType()),
    T.StructField("num_unique_users", T.LongType()),
    T.StructField("page_url", T.StringType()),
    T.StructField(CLASS_HEADER, T.StringType()),
    T.StructField(SECOND_CLASS_HEADER, T.StringType()),
    T.StructField(COMMENT_HEADER, T.StringType()),
])


def write_label_sheet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a sheet (``label``, ``second_class``, ``comment`` columns) as CSV.

    Columns of a sheet that ``df`` lacks are left out; the reader gives them as null.
    """
    out = df.withColumnsRenamed({"label": CLASS_HEADER, "second_class": SECOND_CLASS_HEADER,
                                 "comment": COMMENT_HEADER})
    fields = [f"`{f.name}`" for f in SHEET_SCHEMA.fields if f.name in out.columns]
    out.select(*fields, *partition_by).write.mode("overwrite").options(**_CSV).partitionBy(*partition_by).csv(path)


def read_label_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet written by ``write_label_sheet`` or by hand.

    Columns are found by their header, in any order. An index column without a header is the
    row in the counts table; other unknown columns are left out, missing ones are null.
    """
    # Unquoted empty fields come back as null from the parser itself; a null marker that
    # never occurs keeps quoted empty text ("") as ''.
    raw = spark.read.options(**{**_CSV, "emptyValue": "", "nullValue": "\u0000"}).csv(path)
    names = {c.strip(): f"`{c}`" for c in reversed(raw.columns)}
    if "_c0" in names:
        names.setdefault("counts_row", names["_c0"])

    def column(field: T.StructField) -> Column:
        text = F.col(names[field.name]) if field.name in names else F.lit(None).cast("string")
        if isinstance(field.dataType, T.TimestampType):
            zoned = text.rlike(r"(Z|[+-]\d\d:?\d\d)$") & text.contains(":")
            return F.when(zoned, text.try_cast("timestamp")).otherwise(utc_from_text(text)).alias(field.name)
        return (text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)).alias(field.name)

    return raw.select(*[column(f) for f in SHEET_SCHEMA.fields]).withColumnsRenamed(
        {CLASS_HEADER: "label", SECOND_CLASS_HEADER: "second_class", COMMENT_HEADER: "comment"})


def write_counts_table(df: DataFrame, path: str) -> None:
    """Write the full counts table, with its row positions, as CSV."""
    df.write.mode("overwrite").options(**_CSV).csv(path)


def read_hand_sheets(spark: SparkSession, sheets: dict[str, str]) -> DataFrame:
    """Sheets as people hand them in, by version: each file has its own header and column order.

    An empty text field is ``''``, since such a sheet cannot tell it from a missing one.
    """
    def one(version: str, path: str) -> DataFrame:
        text = [F.coalesce(c, F.lit("")).alias(c) for c in ("page_title", "label", "second_class", "comment")]
        return read_label_sheet(spark, path).select(
            F.lit(version).alias("sheet_version"), F.col("counts_row").alias("sheet_row"), "event_timestamp", *text)

    return reduce(DataFrame.unionByName, [one(v, p) for v, p in sheets.items()])
