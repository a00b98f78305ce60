"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["trade_ticks", "trade_wire", "book_wire", "book_snaps", "feed_msgs", "instruments", "chain_txs"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.value // 1000
        except (TypeError, ValueError):
            return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    got = sorted(spark_rows(spark_df), key=_key)
    want = sorted(duck_rows(con, sql), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = con.sql(sql).columns
    assert list(spark_df.columns) == list(cols), f"columns {spark_df.columns} != {cols}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n spark {g}\n duck  {w}"


def assert_frames_equal(got_df, want_df, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows (floats compared with a tolerance)."""
    assert list(got_df.columns) == list(want_df.columns), f"{got_df.columns} != {want_df.columns}"
    got = sorted(spark_rows(got_df), key=_key)
    want = sorted(spark_rows(want_df), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n got  {g}\n want {w}"
