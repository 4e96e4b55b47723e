"""Helpers that compare Spark results with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ("g_patent", "g_inventor_disambiguated", "g_assignee_disambiguated", "g_location_disambiguated",
              "g_cpc_current", "g_wipo_technology")


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per raw extract of ``data_dir``."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 9):
    """A hashable, comparable form of a result value; doubles rounded."""
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sorted_repr(rows) -> list[str]:
    return sorted(map(repr, rows))


def assert_same_multiset(spark_rows, sql_rows):
    got, want = sorted_repr(spark_rows), sorted_repr(sql_rows)
    if got != want:
        only_got = sorted(set(got) - set(want))[:5]
        only_want = sorted(set(want) - set(got))[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only Spark: {only_got}; only SQL: {only_want}")
