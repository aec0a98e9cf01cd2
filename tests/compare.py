"""Helpers to compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["inspection_log", "violation_codes", "establishment_dim", "geocode_cache", "geocode_replies",
          "report_rows", "landed_files", "portal_pages", "media_urls", "probe_points", "search_terms",
          "boundary_features"]


def data_dir(scale: str) -> str:
    """The folder of one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in df.to_dict("records")]
    return sorted(out, key=_key)


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def diff(spark_rows: list[tuple], sql_rows: list[tuple], tol: float = 1e-9) -> list[str]:
    """Differences between two sorted row lists (empty when they agree)."""
    problems = []
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}")
    for a, b in zip(spark_rows, sql_rows):
        if not all(close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) > 5:
                break
    return problems
