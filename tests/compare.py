"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["sales_orders", "product_vendors", "student_scores", "trees",
          "text_lines", "relay_messages", "relay_deliveries", "csv_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    if type(v) is dt.date:
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], tolerance: dict[int, float] | None = None) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    tol = tolerance or {}
    if tol:
        def exact_part(r):
            return tuple(None if i in tol else v for i, v in enumerate(r))
        actual = sorted(actual, key=lambda r: _key(exact_part(r)))
        expected = sorted(expected, key=lambda r: _key(exact_part(r)))
    else:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        for i, (x, y) in enumerate(zip(a, e)):
            if i in tol and x is not None and y is not None:
                assert abs(x - y) <= tol[i] * max(1.0, abs(y)), (a, e)
            else:
                assert x == y, (a, e)


def assert_matches_sql(df, sql: str, folder: str, tolerance: dict[str, float] | None = None) -> int:
    """The Spark DataFrame holds the same multiset of rows as the SQL result."""
    columns = df.columns
    actual = rows_of(df.toPandas(), columns)
    expected_pdf = duck(folder).execute(sql).df()
    assert list(expected_pdf.columns) == columns, (list(expected_pdf.columns), columns)
    expected = rows_of(expected_pdf, columns)
    tol = {columns.index(c): t for c, t in (tolerance or {}).items()}
    same_rows(actual, expected, tol)
    return len(actual)
