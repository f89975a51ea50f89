"""Comparison helpers: Spark results against DuckDB reference SQL or brute-force values."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("footprints", "cities", "zones", "file_listing", "tool_calls")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(a, b, rel=1e-9, abs_=1e-6):
    """Multiset equality with float tolerance; returns (ok, message)."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=abs_):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""


def assert_matches_sql(df, data_dir, sql, cols=None):
    """The DataFrame equals the DuckDB query on the query's columns (or ``cols``), as multisets."""
    con = duck(data_dir)
    if cols is None:
        cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    ok, msg = same_rows(spark_rows(df, cols), duck_rows(con, sql, cols))
    assert ok, msg
