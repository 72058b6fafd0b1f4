"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql, columns):
    quoted = ', '.join(f'"{c}"' for c in columns)
    cur = con.execute(f"SELECT {quoted} FROM ({sql}) AS q")
    return Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def difference(df, con, sql) -> tuple[int, int, list]:
    """(rows only in Spark, rows only in SQL, a few examples)."""
    cols = df.columns
    a, b = rows_of_spark(df, cols), rows_of_sql(con, sql, cols)
    only_a, only_b = a - b, b - a
    examples = list(only_a.items())[:3] + list(only_b.items())[:3]
    return sum(only_a.values()), sum(only_b.values()), examples
