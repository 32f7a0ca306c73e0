"""Order-insensitive comparison of a Spark result with DuckDB over the same tables.

Both sides are reduced to plain Python values (floats rounded, timestamps as
naive UTC, nested records as tuples) and compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

TABLES = ("app_events", "app_streams", "run_schedule")


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalize_rows(rows: Iterable, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], list]:
    return df.columns, df.collect()


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _coarse(row):
    return tuple(round(v, 3) if isinstance(v, float) else (_coarse(v) if isinstance(v, tuple) else v) for v in row)


def _key(row):
    return repr(_coarse(row))


def _tolerant_equal(a: Counter, b: Counter, rel: float) -> bool:
    left = sorted(a.elements(), key=_key)
    right = sorted(b.elements(), key=_key)
    return len(left) == len(right) and all(_close(x, y, rel) for x, y in zip(left, right))


def compare_frames(df: DataFrame, sql: str, root: str, digits: int = 9, rel: float = 1e-7) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree.

    Floating-point values may differ by ``rel`` relative error (summation order).
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a, b = normalize_rows(s_rows, digits), normalize_rows(d_rows, digits)
    if a != b and not _tolerant_equal(a, b, rel):
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(f"{sum((a - b).values())} rows only in Spark, e.g. {only_s}")
        problems.append(f"{sum((b - a).values())} rows only in SQL, e.g. {only_d}")
    return problems
