"""Score diagnostics against direct NumPy computations."""

import math

import numpy as np
import pytest

from dairycast.operators import report

# Made-up per-series scores, with a null, repeats and an outlier.
SCORES = [0.9, 0.5, None, -1.2, 0.5, 0.75, 0.1, 0.99, -3.0, 0.3, 0.3]


def _df(spark, values):
    return spark.createDataFrame([(f"C{i}", "I", v) for i, v in enumerate(values)],
                                 "customer_code string, item_code string, r2 double")


def test_histogram(spark):
    vals = np.array([v for v in SCORES if v is not None])
    rows = report.r2_histogram(_df(spark, SCORES)).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(1, 41))
    counts, edges = np.histogram(vals, bins=40, range=(vals.min(), vals.max()))
    assert [r.series_count for r in rows] == list(counts)
    assert [r.bin_start for r in rows] == pytest.approx(list(edges[:-1]))
    assert sum(r.series_count for r in rows) == len(vals)


def test_histogram_equal_values(spark):
    rows = report.r2_histogram(_df(spark, [0.4, 0.4, None])).orderBy("bin").collect()
    assert rows[0].bin_start == pytest.approx(-0.1) and rows[-1].bin_end == pytest.approx(0.9)
    assert sum(r.series_count for r in rows) == 2


def test_density(spark):
    vals = np.array([v for v in SCORES if v is not None])
    n, lo, hi = len(vals), vals.min(), vals.max()
    bw = vals.std(ddof=1) * n ** -0.2
    grid = np.linspace(lo, hi, 200)
    width = (hi - lo) / 40
    expected = [(n * width / (n * bw * math.sqrt(2 * math.pi))) * np.exp(-((g - vals) / bw) ** 2 / 2).sum()
                for g in grid]
    rows = report.r2_density(_df(spark, SCORES)).orderBy("point").collect()
    assert [r.r2 for r in rows] == pytest.approx(list(grid))
    assert [r.density for r in rows] == pytest.approx(expected)
    assert report.r2_density(_df(spark, [0.2, 0.2])).count() == 0


@pytest.mark.parametrize("values", [SCORES, SCORES[:-1], [None], [2.0]])
def test_summary_and_exact_median(spark, values):
    vals = [v for v in values if v is not None]
    row = report.r2_summary(_df(spark, values)).first()
    assert row.n_scored == len(vals)
    assert row.n_below_0 == sum(v < 0 for v in vals)
    assert row.n_at_least_half == sum(v >= 0.5 for v in vals)
    assert row.median_r2 == (pytest.approx(float(np.median(vals))) if vals else None)


def test_exact_median_many_values(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=20001).round(2)
    df = spark.createDataFrame([(float(v),) for v in vals], "r2 double")
    assert report.exact_median(df, "r2").first()[0] == pytest.approx(float(np.median(vals)))
    df2 = spark.createDataFrame([(float(v),) for v in vals[:-1]], "r2 double")
    assert report.exact_median(df2, "r2").first()[0] == pytest.approx(float(np.median(vals[:-1])))


def test_exact_median_with_a_dominant_value(spark):
    # A third of the made-up scores share one value.
    vals = [0.25] * 700 + [float(i) / 100 for i in range(1400)]
    df = spark.createDataFrame([(v,) for v in vals], "r2 double")
    assert report.exact_median(df, "r2").first()[0] == pytest.approx(float(np.median(vals)))
