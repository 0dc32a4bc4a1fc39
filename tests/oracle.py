"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "raw_customers", "raw_orders", "raw_payments", "stats_qc_checks", "team_members",
    "git_commits", "file_changes", "pull_requests", "deployments", "incidents", "daily_metrics",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(a, b, rel: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                return False
        elif x != y:
            return False
    return True


def diff_rows(got, want, rel: float = 1e-9) -> tuple[list, list]:
    """Rows of ``got`` without a partner in ``want`` and vice versa; floats
    match within ``rel`` (relative or absolute), other values exactly."""
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    buckets: dict = {}
    for r in want:
        buckets.setdefault(_key(r), []).append(r)
    extra = []
    for r in got:
        cands = buckets.get(_key(r), [])
        for i, c in enumerate(cands):
            if _close(r, c, rel):
                cands.pop(i)
                break
        else:
            extra.append(r)
    missing = [r for rs in buckets.values() for r in rs]
    return extra, missing


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> tuple[list, list]:
    """Rows only Spark returns, and rows only DuckDB returns (multisets;
    timestamps compared as naive UTC)."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    res = con.execute(f"SELECT {', '.join(_q(c) for c in cols)} FROM ({sql}) AS q")
    return diff_rows(got, res.fetchall(), rel)


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
