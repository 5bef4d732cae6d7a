"""Run reference SQL in DuckDB over the raw tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("legacy_users", "card_pages", "store_responses", "product_catalog",
              "orders_table", "date_times", "product_revisions")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        if not os.path.exists(f"{folder}/{name}.parquet"):
            continue
        parts = "/*.parquet" if os.path.isdir(f"{folder}/{name}.parquet") else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet{parts}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck, ordered: bool = False) -> None:
    got = normalise(tuple(r) for r in spark_rows)
    want = normalise(duck)
    if ordered:
        assert got == want, f"\nspark: {got[:10]}\nduck:  {want[:10]}"
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (f"\nmissing: {list(missing.items())[:10]}"
                                           f"\nextra:   {list(extra.items())[:10]}")
