"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["wiki_history", "dump_lines", "label_sheet", "rc_feed", "revcreate_feed", "tagchange_feed",
          "page_meta", "cv_predictions"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.tz_convert("UTC").value // 1000)
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return "|".join(str(_norm_value(x)) for x in v)
    if isinstance(v, dict):
        return "|".join(f"{k}={_norm_value(x)}" for k, x in sorted(v.items()))
    return v


def _sort_key(t):
    # Non-float values first so that tiny float differences never reorder rows.
    exact = tuple((x is None, str(type(x)), x if x is not None else 0) for x in t if not isinstance(x, float))
    approx = tuple((x is None, x if x is not None else 0) for x in t if isinstance(x, float) or x is None)
    return exact + approx


def rows(records, columns) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in columns) for r in records]
    return sorted(out, key=_sort_key)


def _close(x, y, tol=2e-6) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, float) and isinstance(y, int) and not isinstance(y, bool):
        return abs(x - y) <= tol * max(1.0, abs(x))
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return abs(x - y) <= tol * max(1.0, abs(y))
    return x == y


def same(a: list[tuple], b: list[tuple], tol: float = 2e-6) -> bool:
    if len(a) != len(b):
        return False
    return all(len(r) == len(q) and all(_close(x, y, tol) for x, y in zip(r, q)) for r, q in zip(a, b))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows(recs, columns)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, oracle {len(b)} rows\n only spark: {only_a}\n only oracle: {only_b}"
