"""Every fully determined result table against its DuckDB statement."""

import pytest

from tests.compare import diff, duckdb_rows
from dairycast.plans import queries
from dairycast.plans.reference_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, sf_small, name):
    df = getattr(queries, name)(spark, sf_small)
    cols, expected = duckdb_rows(REFERENCE_SQL[name], sf_small)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    """Nulls, repeated lines and repeated keys in the odd copy of the tables."""
    df = getattr(queries, name)(spark, odd_dir)
    _, expected = duckdb_rows(REFERENCE_SQL[name], odd_dir)
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
