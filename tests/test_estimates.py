"""Sketched estimates stay within their stated error of the exact values (sf0.01)."""

from __future__ import annotations

import math
import os

import pytest

from trafficlens.operators import logs
from trafficlens.plans import orderjobs
from trafficlens.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_bounds(values, q, slack=0.01):
    """Exact quantiles at ranks q - slack and q + slack of a sorted list."""
    n = len(values)
    lo = values[max(0, math.floor((q - slack) * n) - 1)]
    hi = values[min(n - 1, math.ceil((q + slack) * n))]
    return lo, hi


def test_fee_quantiles_within_rank_error(spark, tables):
    est = {r.day: r for r in orderjobs.approx_fee_quantiles(spark, tables).collect()}
    paid = orderjobs.order_paid_measures(spark, tables).where("paid = 1")
    by_day = {}
    for r in paid.select("day", "paid_fee").collect():
        by_day.setdefault(r.day, []).append(float(r.paid_fee))
    assert set(by_day) == set(est)
    for day, values in by_day.items():
        values.sort()
        assert est[day].n == len(values)
        for q, got in ((0.5, est[day].p50_fee), (0.9, est[day].p90_fee)):
            lo, hi = _rank_bounds(values, q)
            assert lo <= got <= hi, (day, q)
