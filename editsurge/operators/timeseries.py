"""Per-page time-series statistics over an hourly panel, idle hours counting as zero.

The panel holds active cells only. Every statistic here is written so that idle hours
need no rows: a trailing ``RANGE`` frame on the integer bin index ``t`` collects the
active values in the window, and the idle ones are added back as zeros in closed form.
Windows are partitioned by page; a page has one row per active hour, so a partition is
bounded by the length of the series, not by the number of edits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editsurge.functions.time import bins_between, duration_micros, utc_literal

KEY = "page_title"


def with_bin_index(panel: DataFrame, start, freq: str = "1 hour", out: str = "t") -> DataFrame:
    """Add ``t``, the whole number of bins since ``start`` (a UTC text or a Column)."""
    s = utc_literal(start) if isinstance(start, str) else start
    return panel.withColumn(out, bins_between(s, F.col("event_timestamp"), freq))


def _frame(lo: int, hi: int = 0, key: str = KEY) -> Window:
    return Window.partitionBy(key).orderBy("t").rangeBetween(lo, hi)


def _sum(arr: Column, f) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, e: acc + f(e))


def rolling_columns(panel: DataFrame, cols: dict[str, str], n: int = 6, key: str = KEY,
                    shape_of: str | None = None, prefix: str = "roll") -> DataFrame:
    """Trailing ``n``-bin sum, mean, sample variance (and, for ``shape_of``, skewness and
    excess kurtosis) of panel columns. All null while ``t < n - 1``.

    ``cols`` maps a panel column to the name stem used in the output, e.g.
    ``{"rev_cnt": "count"}`` gives ``roll_count_sum``, ``roll_count_mean``, ...
    Moments are centred on the window mean, so large values lose no precision.
    A constant window gives variance 0, skewness 0 and kurtosis -3.
    """
    names = list(cols)
    arr = F.collect_list(F.struct(*[F.col(c).cast("double").alias(c) for c in names])).over(_frame(-(n - 1), 0, key))
    df = panel.withColumn("_win", arr)
    ready = F.col("t") >= n - 1
    out = []
    for c, stem in cols.items():
        # Values in sorted order, so equal windows sum bit-identically wherever they occur.
        df = df.withColumn(f"_v_{c}", F.array_sort(F.transform(F.col("_win"), lambda e: e[c])))
        w = F.col(f"_v_{c}")
        idle = F.lit(float(n)) - F.size(w).cast("double")
        s1 = F.aggregate(w, F.lit(0.0), lambda acc, v: acc + v)
        mean = s1 / n
        df = df.withColumn(f"_m_{c}", mean)
        m = F.col(f"_m_{c}")
        m2 = (F.aggregate(w, F.lit(0.0), lambda acc, v: acc + (v - m) * (v - m)) + idle * m * m) / n
        df = df.withColumn(f"_m2_{c}", m2)
        m2c = F.col(f"_m2_{c}")
        df = df.withColumn(f"{prefix}_{stem}_sum", F.when(ready, s1))
        df = df.withColumn(f"{prefix}_{stem}_mean", F.when(ready, m))
        df = df.withColumn(f"{prefix}_{stem}_var", F.when(ready, m2c * n / (n - 1)))
        out += [f"{prefix}_{stem}_sum", f"{prefix}_{stem}_mean", f"{prefix}_{stem}_var"]
        if c == shape_of:
            m3 = (F.aggregate(w, F.lit(0.0), lambda acc, v: acc + F.pow(v - m, 3)) + idle * F.pow(-m, 3)) / n
            m4 = (F.aggregate(w, F.lit(0.0), lambda acc, v: acc + F.pow(v - m, 4)) + idle * F.pow(m, 4)) / n
            skew = F.when(m2c == 0, F.lit(0.0)).otherwise(
                math.sqrt(n * (n - 1)) / (n - 2) * m3 / F.pow(m2c, 1.5))
            kurt = F.when(m2c == 0, F.lit(-3.0)).otherwise(
                (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (m4 / (m2c * m2c) - 3) + 6))
            df = df.withColumn(f"{prefix}_{stem}_skew", F.when(ready, skew))
            df = df.withColumn(f"{prefix}_{stem}_kurt", F.when(ready, kurt))
            out += [f"{prefix}_{stem}_skew", f"{prefix}_{stem}_kurt"]
    drop = ["_win"] + [f"_{k}_{c}" for c in names for k in ("v", "m", "m2")]
    return df.drop(*drop)


def rolling_cov_corr(panel: DataFrame, x: str, y: str | None = None, n: int = 6, key: str = KEY,
                     cov_name: str = "roll_cov", corr_name: str = "roll_corr") -> DataFrame:
    """Trailing sample covariance and correlation of two panel columns (``y=None``: x itself).

    Correlation is null when either sample deviation is 0. Null while ``t < n - 1``.
    """
    y = y or x
    win = F.array_sort(F.collect_list(F.struct(F.col(x).cast("double").alias("x"),
                                                F.col(y).cast("double").alias("y"))).over(_frame(-(n - 1), 0, key)))
    df = panel.withColumn("_w", win)
    w = F.col("_w")
    idle = F.lit(float(n)) - F.size(w).cast("double")
    df = df.withColumn("_mx", _sum(w, lambda e: e["x"]) / n).withColumn("_my", _sum(w, lambda e: e["y"]) / n)
    mx, my = F.col("_mx"), F.col("_my")
    sxy = _sum(w, lambda e: (e["x"] - mx) * (e["y"] - my)) + idle * mx * my
    sxx = _sum(w, lambda e: (e["x"] - mx) * (e["x"] - mx)) + idle * mx * mx
    syy = _sum(w, lambda e: (e["y"] - my) * (e["y"] - my)) + idle * my * my
    ready = F.col("t") >= n - 1
    df = df.withColumn("_sxy", sxy).withColumn("_sxx", sxx).withColumn("_syy", syy)
    cov = F.col("_sxy") / (n - 1)
    raw = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    corr = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
    df = df.withColumn(cov_name, F.when(ready, cov)).withColumn(corr_name, F.when(ready, corr))
    return df.drop("_w", "_mx", "_my", "_sxy", "_sxx", "_syy")


def ewm_horizon(span: int, eps: float = 1e-16) -> int:
    """Bins after which an exponential weight ``r^k`` falls below ``eps``."""
    r = 1 - 2 / (span + 1)
    return int(math.ceil(math.log(eps) / math.log(r)))


def ewm_columns(panel: DataFrame, x: str, y: str | None = None, span: int = 6, key: str = KEY,
                mean_name: str = "ewm_mean", var_name: str = "ewm_var", std_name: str | None = None,
                cov_name: str | None = None, corr_name: str | None = None) -> DataFrame:
    """Exponentially weighted mean and bias-corrected variance (and covariance/correlation
    with ``y``) over all bins since ``t = 0``, with ``adjust=True`` weights ``r^(t-u)``,
    ``r = 1 - 2/(span + 1)``. Null while ``t < span - 1``.

    ``V1`` and ``V2`` are closed-form sums over every bin ``0..t``; the active values come
    from a frame bounded at the bin where weights drop below 1e-16, so no running sum can
    overflow. Moments are centred on the weighted mean.
    """
    r = 1 - 2 / (span + 1)
    horizon = ewm_horizon(span)
    fields = [F.col("t").alias("u"), F.col(x).cast("double").alias("x")]
    if y is not None:
        fields.append(F.col(y).cast("double").alias("y"))
    df = panel.withColumn("_w", F.collect_list(F.struct(*fields)).over(_frame(-horizon, 0, key)))
    t = F.col("t").cast("double")
    rr = F.lit(r)

    def wexp(e: Column) -> Column:
        return F.pow(rr, t - e["u"].cast("double"))

    w = F.col("_w")
    v1 = (1 - F.pow(rr, t + 1)) / (1 - r)
    v2 = (1 - F.pow(rr, 2 * (t + 1))) / (1 - r * r)
    df = df.withColumn("_v1", v1).withColumn("_v2", v2).withColumn("_wa", _sum(w, wexp))
    V1, V2, WA = F.col("_v1"), F.col("_v2"), F.col("_wa")
    idle_w = V1 - WA
    df = df.withColumn("_mx", _sum(w, lambda e: wexp(e) * e["x"]) / V1)
    mx = F.col("_mx")
    bias = F.try_divide(V1 * V1, V1 * V1 - V2)
    vx = (_sum(w, lambda e: wexp(e) * (e["x"] - mx) * (e["x"] - mx)) + idle_w * mx * mx) / V1 * bias
    ready = F.col("t") >= span - 1
    df = df.withColumn("_vx", F.greatest(vx, F.lit(0.0)))
    df = df.withColumn(mean_name, F.when(ready, mx)).withColumn(var_name, F.when(ready, F.col("_vx")))
    if std_name:
        df = df.withColumn(std_name, F.when(ready, F.sqrt(F.col("_vx"))))
    tmp = ["_w", "_v1", "_v2", "_wa", "_mx", "_vx"]
    if y is not None and (cov_name or corr_name):
        df = df.withColumn("_my", _sum(w, lambda e: wexp(e) * e["y"]) / V1)
        my = F.col("_my")
        vy = (_sum(w, lambda e: wexp(e) * (e["y"] - my) * (e["y"] - my)) + idle_w * my * my) / V1 * bias
        cv = (_sum(w, lambda e: wexp(e) * (e["x"] - mx) * (e["y"] - my)) + idle_w * mx * my) / V1 * bias
        df = df.withColumn("_vy", vy).withColumn("_cv", cv)
        corr = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                      F.least(F.greatest(F.col("_cv") / F.sqrt(F.col("_vx") * F.col("_vy")), F.lit(-1.0)), F.lit(1.0)))
        if cov_name:
            df = df.withColumn(cov_name, F.when(ready, F.col("_cv")))
        if corr_name:
            df = df.withColumn(corr_name, F.when(ready, corr))
        tmp += ["_my", "_vy", "_cv"]
    return df.drop(*tmp)


def lags_and_slopes(panel: DataFrame, x: str, ks=range(1, 7), key: str = KEY,
                    lag_name: str = "count_{k}hr_lag", slope_name: str = "count_{k}hr_slope") -> DataFrame:
    """``x(t-k)`` (0 for an idle bin, null before ``t = 0``) and ``(x(t) - x(t-k)) / k``."""
    df = panel
    for k in ks:
        prev = F.coalesce(F.sum(F.col(x)).over(_frame(-k, -k, key)), F.lit(0))
        lag = F.when(F.col("t") >= k, prev.cast("long"))
        df = df.withColumn(lag_name.format(k=k), lag)
        df = df.withColumn(slope_name.format(k=k),
                           (F.col(x).cast("double") - F.col(lag_name.format(k=k)).cast("double")) / k)
    return df


def densify(panel: DataFrame, start: str, end: str, measures: list[str], freq: str = "1 hour",
            key: str = KEY) -> DataFrame:
    """Every bin from ``start`` to ``end`` (inclusive) for every page of the panel, with idle
    bins zero-filled. Each page row is expanded by a generator; no cross join."""
    step = duration_micros(freq) // 1_000_000
    bins = F.sequence(utc_literal(start), utc_literal(end), F.expr(f"make_dt_interval(0, 0, 0, {step})"))
    pages = panel.select(key).distinct()
    grid = pages.select(key, F.explode(bins).alias("event_timestamp"))
    joined = grid.join(panel, [key, "event_timestamp"], "left")
    filled = [F.coalesce(F.col(m), F.lit(0.0) if m == "user_ent" else F.lit(0)).alias(m) for m in measures]
    return joined.select(key, "event_timestamp", *filled)
