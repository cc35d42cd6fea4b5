"""Bands of a period against the report's own rows."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tidemark import jobs

YEAR = (dt.date(2026, 1, 1), dt.date(2026, 12, 31))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_bands_are_within_the_stated_error(spark, scale):
    base = data_dir(scale)
    rows = [r for r in jobs.exception_report(spark, base).collect() if r.volatility_percentage is not None]
    found = jobs.risk_bands_by_period(spark, base).collect()
    months = {(r.trading_date.year, r.trading_date.month) for r in rows}
    quarters, years = {(y, (m - 1) // 3) for y, m in months}, {y for y, _ in months}
    assert len(found) == len(months) + len(quarters) + len(years)
    for band in found:
        inside = [r for r in rows if band.from_date <= r.trading_date <= band.to_date]
        symbols = len({r.trading_symbol for r in inside})
        assert (band.n, band.violations) == (len(inside), sum(r.is_compliance_violation for r in inside))
        assert abs(band.approx_symbols - symbols) <= max(1, 0.03 * symbols)
        values = [r.volatility_percentage for r in inside]
        for q, value in ((0.5, band.p50), (0.9, band.p90), (0.99, band.p99)):
            assert value in values
            assert sum(v <= value for v in values) >= (q - 0.01) * band.n - 1
            assert sum(v < value for v in values) <= (q + 0.01) * band.n + 1


def test_own_ranges_may_overlap_and_empty_ones_are_left_out(spark):
    day = dt.timedelta(days=1)
    ranges = [YEAR, YEAR, (YEAR[0], YEAR[1] - day), (dt.date(1900, 1, 1), dt.date(1900, 1, 2)), YEAR[::-1]]
    found = jobs.risk_bands_by_period(spark, data_dir("sf0.001"), ranges).collect()
    assert sorted((r.from_date, r.to_date) for r in found) == [(YEAR[0], YEAR[1] - day), YEAR]
