"""Comparing how the same features are distributed in two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editsurge.session import materialize


def feature_drift(a: DataFrame, b: DataFrame, features: list[str], digits: int = 9) -> DataFrame:
    """Row counts, means and the largest gap between the two cumulative distributions of each feature.

    Values are rounded to ``digits`` decimals. Equal values are counted before anything is
    sorted; the counts are then summed up in ranges of values, each shifted by the totals of
    the ranges before it, so no task holds all values of a feature. Means and ``drift`` are
    null where a table has no rows.
    """
    def long(df: DataFrame, side: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return df.select(F.explode(pairs).alias("p")).select(
            "p.feature", F.col("p.value").alias("value"), F.lit(1 - side).alias("a"), F.lit(side).alias("b"))

    values = long(a, 0).unionByName(long(b, 1))
    counts = (values.groupBy("feature", F.round("value", digits).alias("value"))
              .agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum(F.col("a") * F.col("value")).alias("a_sum"),
                   F.sum(F.col("b") * F.col("value")).alias("b_sum")))
    ranged = materialize(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "value-counts")
    totals = ranged.groupBy("feature", "part").agg(*[F.sum(c).alias(f"{c}_all") for c in ("a", "b", "a_sum", "b_sum")])
    whole, before = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "feature", "part", *[F.coalesce(F.sum(f"{c}_all").over(before), F.lit(0)).alias(f"{c}_before") for c in ("a", "b")],
        *[F.sum(f"{c}_all").over(whole).alias(f"{c}_total") for c in ("a", "b", "a_sum", "b_sum")])
    running = Window.partitionBy("feature", "part").orderBy("value")
    share = lambda c: F.try_divide(F.sum(c).over(running) + F.col(f"{c}_before"), F.col(f"{c}_total"))
    gaps = (ranged.join(offsets, ["feature", "part"]).withColumn("gap", F.abs(share("a") - share("b")))
            .groupBy("feature").agg(F.max("gap").alias("drift"), *[F.first(f"{c}_total").alias(c) for c in ("a", "b", "a_sum", "b_sum")]))
    named = a.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    rows = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(f"{c}_rows")
    return named.join(gaps, "feature", "left").select(
        "feature", rows("a"), rows("b"), F.try_divide("a_sum", "a").alias("a_mean"), F.try_divide("b_sum", "b").alias("b_mean"), "drift")
