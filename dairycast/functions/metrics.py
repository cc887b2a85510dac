"""Aggregate expressions for accuracy and planning figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dairycast.functions.parsing import as_col


def r2_aggregate(y: Column | str = "y", p: Column | str = "prediction") -> Column:
    """Pooled coefficient of determination ``1 - SSE/SST`` as one aggregate.

    Fewer than two rows give NULL.  When every ``y`` is equal the score is 1
    for an exact fit and 0 otherwise; comparing min and max (instead of a
    variance that rounding may leave slightly above zero) keeps a constant
    series from scoring a huge negative number.
    """
    y, p = as_col(y), as_col(p)
    n = F.count(y)
    sse = F.sum((y - p) * (y - p))
    sst = F.var_pop(y) * n
    constant = F.min(y) == F.max(y)
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def stale_rate(total_sales: Column | str, total_stales: Column | str) -> Column:
    """Share of delivered units that came back: stales / max(sales, 1)."""
    return as_col(total_stales) / F.greatest(as_col(total_sales), F.lit(1.0))


def error_term(r2: Column | str) -> Column:
    """Forecast error allowance ``max(0.1, 1 - R2)``; 0.1 when R2 is unknown."""
    r2 = as_col(r2)
    return F.coalesce(F.greatest(F.lit(0.1), F.lit(1.0) - r2), F.lit(0.1))


def safety_factor(stale: Column | str, error: Column | str) -> Column:
    """Safety-stock factor ``min(0.25, stale_rate + 0.5 * error_term)``."""
    return F.least(F.lit(0.25), as_col(stale) + F.lit(0.5) * as_col(error))
