"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["certificates", "archive_files", "authorities", "registry_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for n in TABLES:
        con.sql(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    return con


def norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def norm_rows(rows, digits: int = 6):
    out = [tuple(norm_value(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    rows = rel.fetchall()
    return rel.columns, rows


def diff(spark_df, con, sql: str, digits: int = 9) -> str | None:
    """None when the two results hold the same rows and column names; else a description."""
    cols, d = duck_rows(con, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: {spark_df.columns} vs {cols}"
    s = spark_rows(spark_df)
    s = norm_rows(s, digits)
    d = norm_rows(d, digits)
    if len(s) != len(d):
        return f"row counts differ: {len(s)} vs {len(d)}"
    bad = [(a, b) for a, b in zip(s, d) if not _close(a, b)]
    if bad:
        return f"{len(bad)} rows differ, first: {bad[0][0]} vs {bad[0][1]}"
    return None
