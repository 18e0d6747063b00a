"""Feature sets on Parquet, with each column's role and position kept in the schema.

Roles live in ``StructField.metadata`` (``role`` is ``key``, ``target`` or ``feature``;
``position`` is the column's place in the fixed order), so a feature set needs no
separate column list and the order cannot drift between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editsurge.operators.features import FEATURES

KEYS = ["event_timestamp", "page_title"]
TARGET = "target"


def with_roles(df: DataFrame, keys=KEYS, target: str | None = TARGET, features=FEATURES,
               extra: list[str] | None = None) -> DataFrame:
    """Order the columns (keys, target, features, extras) and attach role metadata."""
    ordered = list(keys) + ([target] if target else []) + list(features)
    cols = []
    for i, c in enumerate(ordered):
        role = "key" if c in keys else "target" if c == target else "feature"
        cols.append(F.col(c).alias(c, metadata={"role": role, "position": i}))
    for c in extra or []:
        cols.append(F.col(c).alias(c, metadata={"role": "extra", "position": len(cols)}))
    return df.select(*cols)


def write_feature_set(df: DataFrame, path: str, extra: list[str] | None = None) -> None:
    """Write keys, target (where there is one), features and extras with their roles."""
    with_roles(df, target=TARGET if TARGET in df.columns else None, extra=extra).write.mode("overwrite").parquet(path)


def read_feature_set(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def column_roles(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column, role) of every column that carries a role."""
    out = []
    for f in df.schema.fields:
        md = f.metadata or {}
        if "role" in md and md["role"] != "extra":
            out.append((int(md["position"]), f.name, md["role"]))
    return sorted(out)


def feature_order(df: DataFrame) -> list[str]:
    return [c for _, c, r in column_roles(df) if r == "feature"]


def roles_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame(column_roles(df), "position int, column string, role string")
