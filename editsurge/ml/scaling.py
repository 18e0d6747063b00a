"""Feature scalers fitted on training rows only, applied to every row.

Statistics are small (a few numbers per feature) and are brought to the driver as
literals; the rows never are. Exact quantiles come from histograms that are narrowed in
passes, so no task sorts or holds a column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _spread(low: float | None, high: float | None, scale: float | None) -> float:
    """``scale``, or 1 where the two values it spans are the same number up to rounding."""
    if scale is None or low is None or math.isnan(scale) or math.isclose(low, high, rel_tol=1e-12):
        return 1.0
    return float(scale)


def _apply(df: DataFrame, cols, center: dict, scale: dict) -> DataFrame:
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(center[c])) / F.lit(scale[c]) for c in cols})


def standard_fit(train: DataFrame, cols) -> tuple[dict, dict]:
    """Means and population deviations; a zero deviation scales by 1."""
    row = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
                    *[F.min(c).cast("double").alias(f"lo_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).cast("double").alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    center = {c: float(row[f"m_{i}"] or 0.0) for i, c in enumerate(cols)}
    scale = {c: _spread(row[f"lo_{i}"], row[f"hi_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}
    return center, scale


def standard_scale(df: DataFrame, cols, fit_on: DataFrame) -> DataFrame:
    center, scale = standard_fit(fit_on, cols)
    return _apply(df, cols, center, scale)


def _histogram(df: DataFrame, cols, intervals: dict[int, list[tuple[float, float]]], bins: int) -> dict:
    """Count, least and greatest value of every filled bin of each column's intervals, keyed (column, interval)."""
    interval = lambda k, lo, hi: F.struct(F.lit(k).alias("at"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
    cells = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(cols[i]).cast("double").alias("value"),
                               F.array(*[interval(k, *ends) for k, ends in enumerate(found)]).alias("intervals")) for i, found in intervals.items()])
    held = (df.select(F.inline(cells))
            .select("feature", "value", F.get(F.filter("intervals", lambda i: F.col("value").between(i.lo, i.hi)), F.lit(0)).alias("i")).where("i IS NOT NULL"))
    share = (F.col("value") / 2 - F.col("i.lo") / 2) / (F.col("i.hi") / 2 - F.col("i.lo") / 2)  # halves cannot overflow
    rows = (held.groupBy("feature", "i.at", F.least(F.floor(share * bins), F.lit(bins - 1)).alias("bin"))
            .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect())
    out: dict = {}
    for r in sorted(rows, key=lambda r: r.bin):
        out.setdefault((r.feature, r["at"]), []).append((r.n, r.lo, r.hi))
    return out


def exact_quantiles(df: DataFrame, cols, probs, bins: int = 256) -> dict:
    """Exact quantiles with linear interpolation between order statistics (position
    ``q (N - 1)`` among the ``N`` values of a column), nulls left out.

    Every needed order statistic starts in the interval from the least to the greatest value.
    Each pass over the rows counts the values of all open intervals in ``bins`` bins and
    narrows each interval to the values of the one bin that holds the statistic, until a single
    value is left. A pass reads each value once and returns counts only.
    """
    cols = list(cols)
    ends = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}_{i}") for i, c in enumerate(cols)
                    for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]).first()
    sizes = [ends[f"n_{i}"] for i in range(len(cols))]
    positions = {(i, q): q * (n - 1) for i, n in enumerate(sizes) if n for q in probs}
    # (column, rank) -> least and greatest value that the statistic can be, and how many values lie below them
    place = {(i, r): (ends[f"lo_{i}"], ends[f"hi_{i}"], 0) for (i, _), p in positions.items() for r in (math.floor(p), math.ceil(p))}
    while wide := {k: v for k, v in place.items() if v[0] < v[1]}:
        intervals = {i: sorted({(lo, hi) for (j, _), (lo, hi, _) in wide.items() if j == i}) for i in sorted({i for i, _ in wide})}
        counted = _histogram(df, cols, intervals, bins)
        for (i, rank), (lo, hi, below) in wide.items():
            for n, least, greatest in counted[i, intervals[i].index((lo, hi))]:
                if rank < below + n:
                    place[i, rank] = (least, greatest, below)
                    break
                below += n
    out = {c: dict.fromkeys(probs) for c in cols}
    for (i, q), p in positions.items():
        a, b = place[i, math.floor(p)][0], place[i, math.ceil(p)][0]
        out[cols[i]][q] = a + (p - math.floor(p)) * (b - a)
    return out


def approx_quantiles(df: DataFrame, cols, probs, accuracy: int = 10_000) -> dict:
    """Quantiles that are actual values within ``N / accuracy`` ranks of the exact ones."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q_{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: {q: (row[f"q_{i}"][j] if row[f"q_{i}"] is not None else None) for j, q in enumerate(probs)}
            for i, c in enumerate(cols)}


def robust_fit(train: DataFrame, cols, exact: bool = True) -> tuple[dict, dict]:
    probs = [0.25, 0.5, 0.75]
    qs = exact_quantiles(train, cols, probs) if exact else approx_quantiles(train, cols, probs)
    center, scale = {}, {}
    for c in cols:
        med, q1, q3 = qs[c][0.5], qs[c][0.25], qs[c][0.75]
        center[c] = float(med or 0.0)
        scale[c] = _spread(q1, q3, None if q1 is None or q3 is None else q3 - q1)
    return center, scale


def robust_scale(df: DataFrame, cols, fit_on: DataFrame, exact: bool = True) -> DataFrame:
    """Subtract the median and divide by the interquartile range (1 when it is 0)."""
    center, scale = robust_fit(fit_on, cols, exact)
    return _apply(df, cols, center, scale)
