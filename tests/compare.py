"""Result comparison for tests: rows as multisets with numbers normalised."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = [
    "retail_daily", "market_orders", "ad_campaigns", "wb_order_report", "wb_sale_rows", "wb_catalog",
    "ozon_pages", "brand_products", "sku_bridge", "stock_leftovers", "shop_sales_batch", "hr_feed",
    "hr_status_log",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def assert_same_rows(spark_df, data_dir: str, sql: str, columns: list[str] | None = None):
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    exp_cols, exp = duckdb_rows(data_dir, sql)
    if columns is not None:
        assert got_cols == columns, (got_cols, columns)
    assert len(got_cols) == len(exp_cols), (got_cols, exp_cols)
    g, e = normalized(got), normalized(exp)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
