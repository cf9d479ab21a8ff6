"""Compare a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from eventloom.plans.reference_sql import reference_sql

TABLES = ["lane_messages", "lane_registry", "cdc_changes", "text_vectors", "severity_levels",
          "service_catalog", "service_aliases", "score_versions"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    def k(x):
        if isinstance(x, float):
            return (False, "float", round(x, 3))
        return (x is None, str(type(x)), x if x is not None else 0)
    return tuple(k(x) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a, b) -> bool:
    return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def compare(df, con, name: str, ordered: bool = False, show: int = 5):
    """Return (ok, message) comparing Spark rows with the reference rows."""
    a = rows_of_spark(df)
    b = rows_of_duck(con, reference_sql(name))
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if same_rows(a, b):
        return True, f"{name}: {len(a)} rows match"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return False, f"{name}: spark {len(a)} rows, reference {len(b)} rows\n spark only: {only_a}\n ref only: {only_b}"
