"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = [
    "weblog_lines", "account_files", "device_lines", "activation_files",
    "posts", "profile_requests", "vector_lines", "trait_terms",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, str) and v.startswith("{\""):
        try:
            return ("json", norm(_sorted_json(json.loads(v))))
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x)) for x in v.toArray())
    return v


def _sorted_json(v):
    if isinstance(v, dict):
        return [(k, _sorted_json(v[k])) for k in sorted(v)]
    if isinstance(v, list):
        return [_sorted_json(x) for x in v]
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def close(a, b, tol=2e-6) -> bool:
    """Equal, with floats allowed to differ by ``tol`` (rounding at the last kept digit)."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter):
    missing, extra = Counter(missing), Counter(extra)
    for row in list(missing):
        for other in list(extra):
            while missing[row] and extra[other] and close(row, other):
                missing[row] -= 1
                extra[other] -= 1
    return +missing, +extra
