import math
from random import Random

import pytest

from tests.helpers import (
    assert_same_rows,
    make_df,
    run_duckdb,
    trade,
    make_trades_df,
    collect_values,
)
from tickloom.operators import returns
from tickloom.plans import candles_sql
from tickloom.sources.tables import read_table


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_blockwise_ewma_matches_recurrence_over_long_flat_period(spark, decay):
    rng = Random(3)
    prices = [rng.uniform(90, 110) for _ in range(200)] + [100.0] * 130
    expected, variance = [None], None
    for prev_price, curr_price in zip(prices, prices[1:]):
        squared_return = (curr_price / prev_price - 1) ** 2
        variance = (
            squared_return
            if variance is None
            else decay * variance + (1 - decay) * squared_return
        )
        expected.append(pytest.approx(math.sqrt(variance) * 10_000, rel=1e-10, abs=0))
    trades_df = make_trades_df(
        spark, *[trade(n, n * 120, price) for n, price in enumerate(prices)]
    )
    volatility_df = returns.ewma_volatility(trades_df, decay=decay).orderBy("ts_bin")
    assert collect_values(volatility_df, "vol_bps") == expected


def test_returns_are_computed_across_tile_boundaries(spark):
    bins = range(returns.TILE_BINS + 2)
    trades_df = make_trades_df(spark, *[trade(n, n * 300) for n in bins])
    assert returns.adjacent_returns(trades_df).count() == len(bins) - 1


def test_tiling_does_not_change_the_correlations(spark, tables):
    returns_df = returns.adjacent_returns(read_table(spark, tables, "trades"))
    tiled_df = returns.pairwise_correlations(returns_df, tile_symbols=20, tile_bins=100)
    assert_same_rows(
        tiled_df, run_duckdb(tables, candles_sql.RETURN_CORRELATION).to_pylist()
    )


def test_correlation_is_null_when_returns_are_constant_on_shared_bins(spark):
    series = {"a": [0.1, 0.1, 0.1, 0.7], "b": [0.1, 0.2, 0.4], "c": [-0.1, -0.2, -0.4]}
    rows = [
        (symbol, n, ret) for symbol in series for n, ret in enumerate(series[symbol])
    ]
    result_df = returns.pairwise_correlations(
        make_df(spark, "symbol string, bin bigint, ret double", rows), 1, 2
    )
    assert collect_values(result_df.orderBy("symbol_a", "symbol_b"), "correlation") == [
        None,
        None,
        -1.0,
    ]
