"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "cur_lines", "audit_events", "flow_records", "ci_jobs", "cache_objects", "prior_project_costs",
    "lookup_cache", "deliveries", "published_runs", "nat_gateways", "log_groups",
)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    """A value in a form both engines agree on: exact decimals, naive UTC times, rounded floats."""
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("1e-10"))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return decimal.Decimal(v).quantize(decimal.Decimal("1e-10"))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str) -> int:
    got = sorted(spark_rows(df), key=_key)
    want = sorted((tuple(norm(x) for x in r) for r in duckdb_rows(data_dir, sql)), key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\nonly in Spark: {extra}\nonly in SQL: {missing}"
        )
    return len(got)
