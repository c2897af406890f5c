"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck_rows(tables_dir: str, sql: str, tables=("raw_listings", "crawl_runs", "listing_pages")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows_, label=""):
    a = normalized(spark_rows)
    b = normalized(duck_rows_)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} DuckDB rows"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{label}: {len(diffs)} rows differ, first: {diffs[:3]}"
