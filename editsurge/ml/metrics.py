"""Classification metrics as one-pass aggregates over (target, prediction) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editsurge.functions.stats import sigmoid, softplus

METRICS = ["precision", "recall", "fpr", "tpr", "f1", "accuracy"]


def threshold_scores(scores: DataFrame, logit: str = "logit", target: str = "target") -> DataFrame:
    """Probability and 0/1 prediction at probability 0.5; a tie (logit 0) is positive."""
    z = F.col(logit)
    return scores.withColumns({
        "probability": sigmoid(z),
        "predicted": (z >= 0).cast("int"),
    }).withColumn("correct", F.col("predicted") == F.col(target))


def confusion_counts(df: DataFrame, by: list[str], target: str = "target",
                     predicted: str = "predicted") -> DataFrame:
    """tn, fp, fn, tp per group, with 1 as the positive class."""
    y, p = F.col(target), F.col(predicted)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall (= TPR), FPR, F1 and accuracy from confusion counts.

    Undefined precision, recall and F1 are 0; FPR with no negatives is null.
    """
    tn, fp, fn, tp = (F.col(c) for c in ["tn", "fp", "fn", "tp"])
    return counts.withColumns({
        "precision": _ratio_or_zero(tp, tp + fp),
        "recall": _ratio_or_zero(tp, tp + fn),
        "fpr": F.try_divide(fp.cast("double"), (fp + tn).cast("double")),
        "tpr": _ratio_or_zero(tp, tp + fn),
        "f1": _ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "accuracy": _ratio_or_zero(tp + tn, tp + tn + fp + fn),
    })


def binary_metrics(df: DataFrame, by: list[str], target: str = "target", predicted: str = "predicted") -> DataFrame:
    return metrics_from_counts(confusion_counts(df, by, target, predicted))


def weighted_log_loss(df: DataFrame, by: list[str], pos_weight: float = 3.0, logit: str = "logit",
                      target: str = "target") -> DataFrame:
    """Mean of ``w y softplus(-z) + (1 - y) softplus(z)`` per group, and the row count."""
    y, z = F.col(target).cast("double"), F.col(logit).cast("double")
    loss = F.lit(pos_weight) * y * softplus(-z) + (1 - y) * softplus(z)
    return df.groupBy(*by).agg(F.avg(loss).alias("loss"), F.count(F.lit(1)).alias("rows"))
