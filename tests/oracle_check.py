"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("sales_train", "item_catalog", "item_categories", "shops", "test_pairs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (int, str, dt.date)):
        try:
            return float(v)
        except (TypeError, ValueError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal as multisets)."""
    problems = []
    rel = con.sql(sql)
    cols = list(rel.columns)
    if cols != list(spark_df.columns):
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
        return problems
    want = sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()], key=_sort_key)
    got = sorted([tuple(_norm(v) for v in r) for r in spark_df.collect()], key=_sort_key)
    if len(want) != len(got):
        problems.append(f"row count differs: spark {len(got)} vs sql {len(want)}")
    for g, w in zip(got, want):
        if len(problems) >= max_report:
            break
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"row differs: spark {g} vs sql {w}")
    return problems
