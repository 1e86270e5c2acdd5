"""Compare a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from switchyard.sources.tables import SCHEMAS, table_path

PROJECT_TABLES = tuple(SCHEMAS)


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, root: str, sql: str):
    """Assert the DataFrame equals the SQL result as a multiset of rows, with
    the same column names in the same order."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalize(df.collect())
    want = normalize(expected)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:3]
