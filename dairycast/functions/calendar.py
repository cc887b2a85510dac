"""Month arithmetic and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dairycast.functions.parsing import as_col


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(as_col(c), "MM")


def month_offset(c: Column | str, n: Column | int) -> Column:
    """Shift a month start by ``n`` months."""
    return F.add_months(as_col(c), n if isinstance(n, Column) else F.lit(n))


def quarter_label(c: Column | str) -> Column:
    """Calendar quarter label such as ``2026Q1``."""
    c = as_col(c)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def month_index(c: Column | str) -> Column:
    """Months since year 0, so that month differences are integer subtraction."""
    c = as_col(c)
    return F.year(c) * 12 + F.month(c)


def calendar_columns(c: Column | str) -> dict[str, Column]:
    """Integer year, month (1-12) and quarter (1-4) of a date column."""
    c = as_col(c)
    return {
        "year": F.year(c).cast("int"),
        "month": F.month(c).cast("int"),
        "quarter": F.quarter(c).cast("int"),
    }
