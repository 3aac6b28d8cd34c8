"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(value, int):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _close(a: tuple, b: tuple) -> bool:
    """Rows equal up to a last-digit difference in floating-point columns."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif x != y:
            return False
    return True


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(frame) -> tuple[list[str], list[tuple]]:
    return frame.columns, normalized(frame.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, normalized(result.fetchall())


def diff(spark_result, duck_result, limit: int = 5) -> str:
    """Empty when both results hold the same columns and rows; else a short report."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    if s_rows == d_rows or (len(s_rows) == len(d_rows) and all(_close(a, b) for a, b in zip(s_rows, d_rows))):
        return ""
    s_set, d_set = set(s_rows), set(d_rows)
    only_s = [r for r in s_rows if r not in d_set][:limit]
    only_d = [r for r in d_rows if r not in s_set][:limit]
    return f"rows differ ({len(s_rows)} vs {len(d_rows)}): only spark {only_s} only duckdb {only_d}"
