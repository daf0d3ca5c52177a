"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np

from recsmith.sources.lake import TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _key_part(x):
    if x is None:
        return (0, 0.0, "")
    if isinstance(x, bool):
        return (1, float(x), "")
    if isinstance(x, (int, float)):
        return (2, round(float(x), 6), "")
    if isinstance(x, tuple):
        return (3, 0.0, repr(tuple(_key_part(v) for v in x)))
    return (4, 0.0, str(x))


def _sort_key(row):
    return tuple(_key_part(x) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(root, name)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df):
    cols = df.columns
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return cols, rows


def compare(spark_result, duck_result, rel: float = 1e-6, abs_tol: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the two results are equal as multisets)."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    problems = []
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}")
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        if not _close(a, b, rel, abs_tol):
            problems.append(f"first differing row: spark {a} vs duckdb {b}")
            break
    return problems
