"""Comparing a Spark report with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("reported_events", "desired_events", "feed_lines", "twin_store_dump")


def duck(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    """Rows of a DuckDB query over the tables of a folder, in ``columns`` order."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_value(r[i]) for i in idx) for r in cur.fetchall()]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_value(v) for v in r) for r in df.select(*columns).collect()]


def _coarse(row: tuple) -> str:
    return repr(tuple(float(f"{v:.4g}") if isinstance(v, float) else v for v in row))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-12)
    return x == y


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    a, b = sorted(a, key=_coarse), sorted(b, key=_coarse)
    return all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark-only {len(set(a) - sb)}: {only_a}\nsql-only {len(sb - set(a))}: {only_b}"
