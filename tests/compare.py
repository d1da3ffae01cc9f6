"""Compare a Spark result with the same tables queried by reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import duckdb

from gridrev.plans import forecast, history, ingest, quality, serving, tables

TABLES = ["poll_payloads", "topic_messages", "bronze_readings", "window_state", "live_silver"]
JOB_MODULES = [forecast, history, ingest, quality, serving, tables]


def job(name: str):
    """The job function of a query name."""
    for m in JOB_MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark, folder: str, name: str, sql: str) -> tuple[bool, str]:
    """Run job ``name`` and its SQL; return (equal, message)."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    df = job(name)(spark, folder)
    s_cols = df.columns
    s_rows = normalise(df.collect())
    d_cols, d_rows = duckdb_rows(folder, sql)
    d_rows = normalise(d_rows)
    if s_cols != d_cols:
        return False, f"columns differ: spark={s_cols} sql={d_cols}"
    if len(s_rows) != len(d_rows):
        return False, f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first differing row:\n spark={a}\n sql  ={b}"
    return True, f"{len(s_rows)} rows equal"
