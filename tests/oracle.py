"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("property_register", "fetch_responses", "stored_energy", "reporting_groups", "load_runs")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):  # a struct, as DuckDB returns it
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e, a = Counter(expected), Counter(actual)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"expected {len(expected)} rows, got {len(actual)}; missing {missing}; unexpected {extra}"
