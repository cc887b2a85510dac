"""Small hand-built sale tables whose results are derived by hand."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = ("batch_id bigint, line_no int, sale_date string, item_code string, route_code string, "
              "customer_code string, sales_qty string, stales_qty string")


def month_seq(start: dt.date, n: int) -> list[dt.date]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def regime_rows() -> list[tuple]:
    """Four series: long (30 months), medium (18), short (5) and a single month.

    Each month has one made-up sale line on the 15th, with no stales, so
    the panel value equals the typed quantity.
    """
    series = [
        ("CU1", "I1", dt.date(2022, 1, 1), list(range(1, 31))),
        ("CU2", "I1", dt.date(2022, 1, 1), list(range(101, 119))),
        ("CU3", "I2", dt.date(2024, 2, 1), [1, 2, 3, 4, 10]),
        ("CU4", "I2", dt.date(2024, 2, 1), [11]),
    ]
    rows, line = [], 0
    for cust, item, start, ys in series:
        for d, y in zip(month_seq(start, len(ys)), ys):
            line += 1
            rows.append((1, line, f"15-{d.month:02d}-{d.year}", item, "R1", cust, str(y), "0"))
    return rows


def regime_sales(spark):
    return spark.createDataFrame(regime_rows(), RAW_SCHEMA)
