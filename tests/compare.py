"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("book_files", "text_lines", "count_lines", "similarity_requests")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date,)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        try:
            return int(v) if float(v) == int(v) else round(float(v), digits)
        except (TypeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 6):
    """The Spark DataFrame and the statement give the same columns and rows (any order)."""
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
