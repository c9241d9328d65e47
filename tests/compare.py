"""Comparison of Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("trade_records", "trade_arrivals", "trade_archive", "window_archive", "exchange_frames", "tracked_pairs", "events")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, f"{v:.6g}")
    if isinstance(v, tuple):
        return (1, tuple(_key(x) for x in v))
    return (1, str(v))


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-9):
    """Spark result equals the SQL result as a multiset (or in order), up to float tolerance."""
    cols, expected = duck_rows(sql, folder)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [_norm(tuple(r)) for r in spark_df.collect()]
    want = [_norm(tuple(r)) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_key(v) for v in r))
        want = sorted(want, key=lambda r: tuple(_key(v) for v in r))
    _assert_pairs(got, want, rel, abs_)


def _assert_pairs(got, want, rel, abs_):
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_frames_close(a, b, rel: float = 1e-9, abs_: float = 1e-9):
    """Two DataFrames hold the same rows as multisets, doubles up to a tolerance.

    Double sums depend on the order rows are added in, which changes with
    partitioning, so equal plans over different partitionings agree only
    to the last bits.
    """
    assert list(a.columns) == list(b.columns), (a.columns, b.columns)
    left = sorted((_norm(tuple(r)) for r in a.collect()), key=lambda r: tuple(_key(v) for v in r))
    right = sorted((_norm(tuple(r)) for r in b.collect()), key=lambda r: tuple(_key(v) for v in r))
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    _assert_pairs(left, right, rel, abs_)
