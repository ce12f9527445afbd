"""Compare a Spark result with DuckDB running reference SQL on the same files."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("fs_num", "fs_pre", "fs_sub", "fs_tag", "fsds_archives", "filing_json", "index_pages")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, float_tol=1e-9):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if Counter(got) == Counter(want):
        return
    # fall back to a tolerant comparison of sorted rows for floating values
    key = lambda r: tuple((x is None, str(type(x)), str(x) if isinstance(x, float) else x) for x in r)
    gs, ws = sorted(got, key=lambda r: repr(r)), sorted(want, key=lambda r: repr(r))
    for g, w in zip(gs, ws):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
