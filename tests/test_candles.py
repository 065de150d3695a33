import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.helpers import (
    assert_same_rows,
    ts_at,
    collect_rows,
    trade,
    make_trades_df,
    collect_values,
)
from tickloom.operators import candles
from tickloom.operators.ordering import tail

SINGLE_BIN_TRADES = [
    trade(1, 2, 110, 2, side="sell"),
    trade(2, 3, 90, 1, side="unknown"),
    trade(3, 4, 105, 4),
    trade(4, 1, 100, 1),
]


def test_computes_ohlcv_for_single_bin(spark):
    (candle,) = collect_rows(
        candles.candles(make_trades_df(spark, *SINGLE_BIN_TRADES)).drop(
            "symbol", "candle_st"
        )
    )
    prices = {"openp": 100, "highp": 110, "lowp": 90, "closep": 105, "vwap": 103.75}
    volumes = {"volume": 8, "volume_buys": 5, "volume_sells": 3, "num_ticks": 4}
    assert candle == pytest.approx(
        prices | volumes | {"ret_o2c": 0.05, "vola_pk_bps": 145.238736}
    )


def test_partial_candles_exclude_unknown_side_from_buy_and_sell_volume(spark):
    partials_df = candles.partial_candles(make_trades_df(spark, *SINGLE_BIN_TRADES))
    assert collect_values(partials_df, "volume", "volume_buys", "volume_sells") == [
        (8, 5, 2)
    ]


def test_division_by_zero_returns_null(spark):
    candles_df = candles.candles(make_trades_df(spark, trade(1, 0, price=0, size=0)))
    assert collect_values(candles_df, "vwap", "ret_o2c", "vola_pk_bps") == [
        (None, None, None)
    ]


def test_open_and_close_order_by_timestamp_before_offset(spark):
    rows = [
        trade(2**63 - 1, 0, price=1),
        trade(2**63 - 2, 0, price=2),
        trade(-(2**63), 1e-6, 3),
    ]
    assert collect_values(
        candles.candles(make_trades_df(spark, *rows)), "openp", "closep"
    ) == [(2, 3)]


@pytest.mark.parametrize("edge", [0, 2**28, -(2**62), 2**62])
def test_open_and_close_are_correct_across_offset_bucket_boundary(spark, edge):
    hours = [-11, 11]
    same_time_rows = [
        trade(edge - 1, 0, price=1, symbol="T"),
        trade(edge, 0, price=2, symbol="T"),
    ]
    out_of_order_rows = [
        trade(edge + 9 - n, 3600 * hour, price=n + 1) for n, hour in enumerate(hours)
    ]
    trades_df = make_trades_df(spark, *same_time_rows, *out_of_order_rows)
    assert (
        collect_values(candles.partial_candles(trades_df, "1 day"), "openp", "closep")
        == [(1, 2)] * 2
    )


def test_latest_candles_sort_by_time_ascending_then_symbol_descending(spark):
    rows = [trade(n, n // 3 * 300, symbol="ABC"[n % 3]) for n in range(9)]
    latest_df = candles.latest_candles(
        make_trades_df(spark, *rows), ["A", "B"], count=-3
    )
    expected = [(1, "A", ts_at(300)), (2, "B", ts_at(600)), (3, "A", ts_at(600))]
    assert collect_values(latest_df, "row_no", "symbol", "candle_st") == expected


@pytest.mark.parametrize("count", [0, 1, 4, 6, 7, 8])
def test_latest_candles_are_complete_when_old_trades_are_pruned(spark, count):
    rows = [trade(n, n * 50, price=n + 1, symbol="AB"[n % 2]) for n in range(19)]
    trades_df = make_trades_df(spark, *rows).withColumn(
        "ts", when(col("seq") < 18, col("ts"))
    )
    expected = tail(candles.candles(trades_df), count, ["candle_st", "-symbol"])
    assert_same_rows(candles.latest_candles(trades_df, ["A", "B"], count), expected)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 9), st.sampled_from("XYZ")))
)
def test_merged_partials_match_direct_aggregation(spark, trade_specs):
    rows = [
        trade(n, t * 30, price, price % 3, exchange=exchange)
        for n, (t, price, exchange) in enumerate(trade_specs)
    ]
    trades_df = make_trades_df(spark, *rows)
    partials_df = candles.partial_candles(trades_df, "1 minute", ["symbol", "exchange"])
    merged_df = candles.merge_partials(partials_df, "5 minutes")
    assert_same_rows(merged_df, candles.partial_candles(trades_df, "5 minutes"))
