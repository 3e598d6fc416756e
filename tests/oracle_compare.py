"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables, as bags."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["project_documents", "supplier_profiles", "contract_details", "project_changes", "supplier_changes",
          "contract_changes", "contract_view", "object_codes", "workflow_documents", "refresh_runs",
          "customer", "orders", "lineitem", "part", "supplier", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(df, sql: str, data_dir: str) -> tuple[bool, str]:
    """True when the Spark DataFrame and the SQL return the same columns and the same bag of rows."""
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    if list(df.columns) != cols:
        return False, f"columns differ: spark={df.columns} sql={cols}"
    got = df.collect()
    a, b = bag(got), bag(expected)
    if a == b:
        return True, f"{len(got)} rows"
    extra, missing = a - b, b - a
    return False, (f"spark {len(got)} rows, sql {len(expected)}; only spark: {list(extra.items())[:3]}; "
                   f"only sql: {list(missing.items())[:3]}")
