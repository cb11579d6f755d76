"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sites", "boundaries", "series_lines", "feed_messages", "cityatt_messages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-9) -> tuple[bool, str]:
    a = sorted([tuple(_norm(v) for v in r) for r in a], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in b], key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def assert_matches(df, sql: str, data_dir: str) -> int:
    """Assert that a Spark DataFrame equals the DuckDB result of ``sql``; return the row count."""
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    rel = duck(data_dir).sql(sql)
    assert rel.columns == cols, f"columns differ: {rel.columns} vs {cols}"
    want = rel.fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg
    return len(got)
