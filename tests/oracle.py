"""Runs a query's DuckDB SQL over parquet tables and compares it with the Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb

import wikiroster

TABLES = ["roster", "wiki_pages", "wiki_namespaces", "dump_records", "search_requests", "documents"]


def sql_files() -> dict[str, Path]:
    root = Path(wikiroster.__file__).parent
    return {p.stem: p for p in sorted(root.rglob("*.sql"))}


def run_sql(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet' )" if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits=6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, sql: str, tables_dir: str, digits: int = 6) -> tuple[bool, str]:
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(run_sql(sql, tables_dir), digits)
    if got == want:
        return True, f"{len(got)} rows"
    gs, ws = set(got), set(want)
    return False, f"spark {len(got)} rows, sql {len(want)} rows; only spark: {sorted(gs - ws, key=str)[:3]}; only sql: {sorted(ws - gs, key=str)[:3]}"
