"""Run a DuckDB statement over the shop tables and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

SHOP_TABLES = ("website_sessions", "website_pageviews", "shop_orders", "order_items", "products", "order_item_refunds", "ad_spend")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in filter(lambda table: os.path.exists(f"{root}/{table}.parquet"), SHOP_TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [tuple(r) for r in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.9e}"))
        elif isinstance(v, (int, Decimal)):
            out.append((1, f"{float(v):030.6f}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: DataFrame, sql: str, root: str, *, rel: float = 1e-9, ordered: bool = False) -> int:
    """Equal column names and equal rows (order-insensitive unless ``ordered``); returns the row count."""
    a_cols, a_rows = spark_rows(actual)
    e_cols, e_rows = duckdb_rows(sql, root)
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != {len(e_rows)}"
    if not ordered:
        a_rows, e_rows = sorted(a_rows, key=_sort_key), sorted(e_rows, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        assert all(_same(x, y, rel) for x, y in zip(ra, re_)), f"row {i} differs:\n spark  {ra}\n duckdb {re_}"
    return len(a_rows)
