"""Hand-label sheets: targets, carried-over labels, surviving and conflicting keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The classes a labeller may assign; anything else (case, spaces, spelling) is dropped.
LABEL_CLASSES = ["EVENT", "EDIT_WAR", "VANDALISM", "NONE", "MOVED_OR_DELETED"]
POSITIVE_CLASS = "EVENT"

CELL = ["event_timestamp", "page_title"]


def sheet_version(sheet: DataFrame, version: str | None) -> DataFrame:
    return sheet if version is None else sheet.where(F.col("sheet_version") == version)


def encode_labels(sheet: DataFrame, positive: str = POSITIVE_CLASS, classes=LABEL_CLASSES) -> DataFrame:
    """Keep rows whose class is exactly a known class; ``target`` is 1 for ``positive``."""
    return (sheet.where(F.col("label").isin(list(classes)))
            .withColumn("target", (F.col("label") == positive).cast("int")))


def latest_label_per_cell(sheet: DataFrame) -> DataFrame:
    """One row per (hour, title): the row with the highest ``sheet_row`` wins."""
    best = F.max(F.struct(F.col("sheet_row"), F.col("label"), F.col("second_class"), F.col("comment")))
    return sheet.groupBy(*CELL).agg(best.alias("b")).select(
        *CELL, F.col("b.label").alias("label"), F.col("b.second_class").alias("second_class"),
        F.col("b.comment").alias("comment"))


def carry_labels(candidates: DataFrame, previous: DataFrame) -> DataFrame:
    """Copy class, second class and comment onto candidates with the same (hour, title).

    Candidates without a match, and null values, get ``''``; labels with no candidate
    are dropped.
    """
    prev = latest_label_per_cell(previous)
    out = candidates.join(prev, CELL, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in ["label", "second_class", "comment"]})


def surviving_label_keys(previous: DataFrame, candidates: DataFrame) -> DataFrame:
    """(hour, title) keys present in both inputs; titles compare exactly."""
    a = previous.select(*CELL).where(F.col("page_title").isNotNull())
    b = candidates.select(*CELL).where(F.col("page_title").isNotNull())
    return a.intersect(b)


def label_key_conflicts(sheet: DataFrame) -> DataFrame:
    """Keys labelled more than once within a sheet, and whether the classes disagree."""
    g = sheet.groupBy("sheet_version", *CELL).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("label").alias("n_labels"))
    return g.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_labels") > 1)


def unmatched_label_keys(targets: DataFrame, active_cells: DataFrame) -> DataFrame:
    """Label rows whose (hour, title) has no activity: renamed pages, hours out of range."""
    return targets.join(active_cells.select(*CELL).distinct(), CELL, "left_anti")


def row_index(df: DataFrame, bucket: str, order: list, name: str = "row_index") -> DataFrame:
    """Gap-free 0-based position of every row in (``bucket``, *order*) order.

    Rows are numbered within each bucket, and each bucket is offset by the rows of all
    earlier buckets. Only the per-bucket counts (one row per bucket) meet in one place;
    the rows themselves are never gathered into a single partition.
    """
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(bucket).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(offsets), bucket)
            .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_offset", "_rn"))
