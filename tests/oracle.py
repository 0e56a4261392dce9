"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["source_files", "source_rows", "lake_rows", "warehouse_rows", "flow_runs", "report_periods"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    rel = duck(data_dir).sql(sql)
    assert df.columns == rel.columns, (df.columns, rel.columns)
    expected = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    got = rows_of(df)
    if len(got) != len(expected) or not all(_same(a, b) for a, b in zip(got, expected)):
        only_spark = [r for r in got if r not in expected][:5]
        only_duck = [r for r in expected if r not in got][:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; spark only {only_spark}; duckdb only {only_duck}")
