"""Numerically safe aggregate and scalar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entropy_from_counts(count: Column) -> Column:
    """Shannon entropy (natural log) of the distribution given by the group's counts.

    ``H = ln(S) - sum(c ln c) / S`` with ``S = sum(c)``; one aggregate pass, no UDAF.
    A single non-zero count gives exactly 0.
    """
    c = count.cast("double")
    total = F.sum(c)
    plogp = F.sum(F.when(c > 0, c * F.log(c)).otherwise(F.lit(0.0)))
    h = F.log(total) - plogp / total
    # Clamp the rounding residue of a one-member distribution (and never emit -0.0).
    return F.when(F.count(F.when(c > 0, 1)) <= 1, F.lit(0.0)).otherwise(F.greatest(h, F.lit(0.0)))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def softplus(z: Column) -> Column:
    """``ln(1 + e^z)`` without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def sigmoid(z: Column) -> Column:
    """Logistic function, stable for large ``|z|``."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def finite_or_zero(x: Column) -> Column:
    """Replace null, NaN and infinite values by 0."""
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(x)
