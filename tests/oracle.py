"""Compare Spark results with the expected results of SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["territory_stats", "friend_profiles", "book_lines", "wine_reviews", "product_reviews",
          "bank_contacts", "posts"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        assert close(a, b), f"{a} != {b}"


def check_query(spark, fn, sql: str, base_dir: str, ordered: bool = False):
    df = fn(spark, base_dir)
    got = [tuple(r) for r in df.collect()]
    want = duck(base_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)
    return got
