"""Comparison helpers for tests: multisets of rows, DuckDB over Parquet folders."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

PROJECT_TABLES = ("hr_raw", "hr_messages", "user_changes", "user_snapshots",
                  "activity_changes", "country_codes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, list | tuple):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), places)
    return v


def rows_multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in tuple(r)) for r in rows)


def assert_same_rows(actual, expected, places: int = 6, label: str = "") -> None:
    """Rows equal as multisets (floats compared to ``places`` decimals)."""
    a, e = rows_multiset(actual, places), rows_multiset(expected, places)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}")


def spark_rows(df, columns=None):
    return df.select(*(columns or df.columns)).collect()
