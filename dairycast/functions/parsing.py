"""Parsing of sale-line text as typed by depots.

All rules are plain Spark column expressions, so they fuse into the scan's
whole-stage code and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text values that count as missing, in every column (the spreadsheet and
#: pandas conventions for an empty cell).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

#: Day-first dates with dashes or slashes, and ISO year-first dates.
DAY_FIRST_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
DAY_FIRST_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"

#: A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

#: White-space characters trimmed from both ends of a typed value.
WHITE_SPACE = " \t\n\r\f\u000b"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """The value, or NULL when it is null or a missing-value token."""
    c = as_col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_space(c: Column | str) -> Column:
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def parse_dayfirst_date(c: Column | str) -> Column:
    """Day-first sale date: ``d-M-yyyy``, ``d/M/yyyy`` or ``yyyy-M-d``.

    Missing tokens, other layouts and impossible calendar dates give NULL.
    An anchored pattern picks the layout (and insists on a four-digit year);
    Spark's strict date parser then rejects days such as 30 February.
    """
    s = strip_space(present(c))
    return (
        F.when(s.rlike(DAY_FIRST_DASH), F.try_to_date(s, "d-M-yyyy"))
        .when(s.rlike(DAY_FIRST_SLASH), F.try_to_date(s, "d/M/yyyy"))
        .when(s.rlike(YEAR_FIRST), F.try_to_date(s, "yyyy-M-d"))
    )


def parse_quantity(c: Column | str) -> Column:
    """A typed quantity as a double; anything but a plain number gives NULL."""
    s = strip_space(present(c))
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def parse_stales(c: Column | str) -> Column:
    """Stales quantity: like :func:`parse_quantity`, but missing counts as 0."""
    return F.coalesce(parse_quantity(c), F.lit(0.0))


def net_quantity(sales: Column | str, stales: Column | str) -> Column:
    """Units kept by the shop, clipped at zero per sale line."""
    return F.greatest(as_col(sales) - as_col(stales), F.lit(0.0))
