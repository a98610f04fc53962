"""Backtest comparisons: the paired test and what a deployment needs."""

import pytest

from tidemark.operators.strategy import paired_return_test
from tidemark.plans.strategy import compare_backtests


def test_paired_returns(spark):
    days = lambda symbol, returns: [(symbol, i, r) for i, r in enumerate(returns)]
    schema = "symbol string, bar_date int, ret double"
    base = spark.createDataFrame(days("A", [None, 0.0, 0.0, 0.0]) + days("B", [0.0, 0.0]), schema)
    candidate = spark.createDataFrame(days("A", [None, 1.0, 2.0, 3.0]) + days("B", [0.0, 0.0]), schema)
    got = {r.symbol: r for r in paired_return_test(base, candidate).collect()}
    assert got["A"].mean_diff == 2 and got["A"].p_value == pytest.approx(0.0741799)
    assert got["B"].p_value is None


def test_deployment_needs_a_significant_gain(spark, sf_small):
    rows = compare_backtests(spark, sf_small).collect()
    assert any(r.sharpe_gain >= 0.1 for r in rows)
    for r in rows:
        proven = r.p_value is not None and r.p_value < 0.05
        assert r.decision != "deploy" or (r.sharpe_gain >= 0.2 and r.drawdown_change >= 0 and proven)
