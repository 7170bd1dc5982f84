"""Comparison helpers shared by the tests."""

from collections import Counter

import duckdb
from pyspark.ml.linalg import SparseVector, Vector

TABLES = ("comments", "submissions", "comment_labels", "comment_lines")


def norm(v):
    if isinstance(v, Vector):
        arr = v.toArray()
        idx = list(v.indices) if isinstance(v, SparseVector) else [i for i, x in enumerate(arr) if x != 0]
        return ("vec", len(arr), tuple(int(i) for i in idx), tuple(float(arr[i]) for i in idx))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
