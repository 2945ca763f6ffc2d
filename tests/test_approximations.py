"""Sketch-based jobs stay inside their stated error bounds, checked against exact answers."""

from __future__ import annotations

import math

import pytest
from compare import duckdb_over
from conftest import ALL_TABLES

from loanlake.plans import origination
from loanlake.plans.reference_sql import CONTRACT_BASE, DISTINCT_LOANS_BY_YEAR_SQL


@pytest.fixture(scope="module")
def con(data_root):
    return duckdb_over(f"{data_root}/sf0.01", ALL_TABLES)


def _rank_window(sorted_values: list, value) -> tuple[int, int]:
    """1-based first and last rank of `value` in the sorted list."""
    first = sorted_values.index(value) + 1
    last = len(sorted_values) - sorted_values[::-1].index(value)
    return first, last


def _within(sorted_values: list, value, q: float, tolerance: float) -> bool:
    n = len(sorted_values)
    target = max(math.ceil(q * n), 1)
    first, last = _rank_window(sorted_values, value)
    return first - tolerance * n <= target <= last + tolerance * n


def test_approximate_median_within_quarter_rank(spark, sf_dir, con):
    rows = con.execute(f"SELECT agency_id, credit_score FROM ({CONTRACT_BASE}) WHERE credit_score IS NOT NULL").fetchall()
    scores = {}
    for agency, score in rows:
        scores.setdefault(agency, []).append(score)
    got = {r["agency_id"]: (r["median_score"], r["scored"])
           for r in origination.median_credit_score_approx(spark, sf_dir).collect()}
    for agency, values in scores.items():
        values.sort()
        median, n = got[agency]
        assert n == len(values)
        assert _within(values, median, 0.5, 0.25)


def test_rate_quartiles_within_one_percent_rank(spark, sf_dir, con):
    rows = con.execute(f"SELECT originate_year, original_interest_rate FROM ({CONTRACT_BASE}) "
                       "WHERE original_interest_rate IS NOT NULL").fetchall()
    rates = {}
    for year, rate in rows:
        rates.setdefault(year, []).append(rate)
    for r in origination.rate_quantiles_by_year_approx(spark, sf_dir).collect():
        values = sorted(rates[r["originate_year"]])
        assert r["n"] == len(values)
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _within(values, r[col], q, 0.01)


def test_distinct_loan_estimates_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = duckdb_over(data_dir, ALL_TABLES).execute(DISTINCT_LOANS_BY_YEAR_SQL).fetchall()
    want = {(a, y): n for a, y, n in exact}
    got = {(r["agency_id"], r["originate_year"]): r["loans_estimate"]
           for r in origination.approx_distinct_loans_by_year(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n
