"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Used by the test suite: rows are matched as multisets after rounding
doubles, so results are compared independently of row order and
partitioning.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("dairy_sales", "sales_batches", "route_master", "item_catalog")


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, duck_rows, digits: int = 6, show: int = 5) -> str | None:
    """``None`` when both row multisets agree, else a short description of the difference."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}\n"
            f"  only in spark: {only_a}\n  only in duckdb: {only_b}")
