"""Result comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from decimal import Decimal

import duckdb

TABLES = ["order_lines", "order_feed", "tbl_customers", "tbl_orders", "game_purchases", "player_sessions",
          "event_purchases", "character_sessions", "text_lines"]


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same_value(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def is_ordered(sql: str) -> bool:
    tail = sql.rsplit(")", 1)[-1]
    return re.search(r"\bORDER\s+BY\b", tail, re.I) is not None


def assert_same_rows(spark_rows: list[tuple], duck: list[tuple], ordered: bool) -> None:
    assert len(spark_rows) == len(duck), f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck)}"
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: widths differ"
        assert all(_same_value(u, v) for u, v in zip(x, y)), f"row {i} differs: spark {x} vs duckdb {y}"
