"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb

TABLES = ("raw_listings", "scrape_jobs", "page_snapshots", "area_map", "area_shapes")


def oracle_sql(name: str) -> str:
    return resources.files("casaflow.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_matches_oracle(df, name: str, data_dir: str) -> None:
    """The Spark result equals the named oracle query's result as a multiset."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = run_duckdb(oracle_sql(name), data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, (a, b)
