"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = [
    "customers", "payments", "support_tickets", "workflow_runs", "workflow_updates",
    "requests", "audit_lines", "artifact_files", "role_grants", "rate_rules",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v], sort_keys=True, default=str)
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True, default=str)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c]) for c in df.columns))
    return out


def rows_of_duck(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == columns, f"columns differ: spark {columns} duckdb {names}"
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, folder, sql, ordered=False):
    con = duck(folder)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count spark={len(got)} duckdb={len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark  {g}\n duckdb {w}"
