"""Test helpers: a shared local session and order-insensitive comparison with DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["sites", "site_changes", "tariffs", "sheet_files", "sheet_cells", "export_lines",
          "device_messages", "weather_obs", "meters"]


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the test tables at ``scale``, under $TEST_DATA_DIR (no default on purpose)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, sql: str, base: str, digits: int = 6, rel_tol: float = 1e-9) -> None:
    """Assert that a Spark result and a DuckDB query return the same rows in any order."""
    cols, expected = duckdb_rows(sql, base)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = normalise(got, digits), normalise(expected, digits)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-7, abs_tol=10 ** -(digits - 1)), (x, y)
            else:
                assert u == v, (x, y)
