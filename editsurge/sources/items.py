"""Published items: one JSON object per scored page, null fields omitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM_SCHEMA = T.StructType([
    T.StructField("page_title", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("thumbnail", T.StructType([T.StructField("url", T.StringType()),
                                             T.StructField("width", T.IntegerType()),
                                             T.StructField("height", T.IntegerType())])),
])


def write_items(df: DataFrame, path: str) -> None:
    """JSON lines; Spark's writer leaves out null fields, so a missing thumbnail is absent.

    A ``probability`` is written where the rows have one.
    """
    more = [c for c in ("probability",) if c in df.columns]
    df.select([f.name for f in ITEM_SCHEMA.fields] + more).write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def read_items(spark: SparkSession, path: str, probability: bool = False) -> DataFrame:
    """Written items; with ``probability`` also that of class 1."""
    more = [T.StructField("probability", T.DoubleType())] if probability else []
    return spark.read.schema(T.StructType(ITEM_SCHEMA.fields + more)).json(path)
