from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import (
    assert_same_rows,
    ts_at,
    book,
    make_books_df,
    collect_rows,
    trade,
    make_trades_df,
    collect_values,
)
from tickloom.functions.fills import fills_by_notional
from tickloom.operators import books, costs, routing
from tickloom.sources.tables import read_table

ASKS = [(200, 50), (100, 5), (125, 4), (90, 0), (80, None)]


def samples(spark, *rows):
    return books.sample(make_books_df(spark, *rows))


def test_fills_are_notional_weighted_and_skip_orders_exceeding_depth(spark):
    order_sizes = [100_000, 500, 1_000, 10_000, 11_000]
    curve_df = costs.slippage_curve(
        samples(spark, book(1, 0, bid=None, ask=ASKS)), order_sizes
    )
    assert collect_values(curve_df, "order_size") == [500, 1_000, 10_000, 11_000]
    assert collect_values(curve_df, "fill_price") == pytest.approx(
        [100, 112.5, 191.25, 192.045455]
    )
    assert collect_values(curve_df, "slippage") == pytest.approx(
        [0, 1_250, 9_125, 9_204.545455]
    )


def test_order_filled_at_best_level_has_exactly_zero_slippage(spark):
    rows = [book(n, n, [(0.1 + n / 7, 1e9)], [(0.3 + n / 7, 1e9)]) for n in range(20)]
    assert set(
        collect_values(costs.slippage_curve(samples(spark, *rows)), "slippage")
    ) == {0.0}


def test_200_level_depth_limit_applies_only_to_slippage_curve(spark):
    deep_book_df = samples(
        spark, book(1, 0, ask=[(100 + n / 1000, 4) for n in range(300)])
    )
    assert collect_values(costs.slippage_curve(deep_book_df), "order_size") == [10_000]
    (row,) = collect_rows(costs.curate_books(deep_book_df))
    assert row["ask_100k"] > row["ask_10k"] and row["ask_250k"] is None
    assert row["bid_1k"] is None and row["spread_1k_bps"] is None


def test_quantity_fills_tolerate_floating_point_error(spark):
    assert 0.7 + 0.2 + 0.1 < 1
    fills_df = costs.quantity_fills(
        samples(spark, book(1, 0, [(30, 0.7), (20, 0.2), (10, 0.1)]))
    )
    assert collect_values(fills_df, "base_qty") == [1, 2, 3, 5, 20]
    assert collect_values(fills_df, "fill_price") == [
        pytest.approx(26),
        None,
        None,
        None,
        None,
    ]


def test_order_sizes_must_be_ascending(spark):
    with pytest.raises(ValueError, match="rising"):
        fills_by_notional("levels", [2, 1])


def test_quotes_include_crossed_and_one_sided_books(spark):
    books_df = make_books_df(
        spark, book(1, 0, [(102, 1)], [(98, 1)]), book(2, 1, [(0, 5)], ASKS)
    )
    quotes_df = books.quotes(books_df).orderBy("ts")
    assert collect_values(quotes_df, "bid", "ask", "spread_bps") == [
        (102, 98, -400),
        (None, 100, None),
    ]


def test_quote_stays_valid_for_60_seconds_across_time_buckets(spark):
    other_exchange_book = book(0, 30.9, bid=[(102, 1)], exchange="TIDEGATE")
    books_df = make_books_df(spark, other_exchange_book, book(1, 89), book(2, 90))
    consolidated_df = books.consolidated_quotes(books_df).orderBy("ts_bin")
    expected = [(ts_at(30), 1, True), (ts_at(89), 2, True), (ts_at(90), 1, False)]
    assert (
        collect_values(consolidated_df, "ts_bin", "num_exchanges", "is_crossed")
        == expected
    )


def test_sampling_is_idempotent(spark, odd_tables):
    sampled_df = books.sample(read_table(spark, odd_tables, "books"))
    assert_same_rows(books.sample(sampled_df), sampled_df)


def test_markouts_track_mid_price_until_book_is_stale(spark):
    books_df = make_books_df(spark, book(1, 0), book(2, 10, [(109, 1)], [(111, 1)]))
    trades_df = make_trades_df(
        spark, trade(1, 0, 100, 3), trade(2, 0, 100, 1, side="sell")
    )
    markouts_df = costs.markouts(
        trades_df, books_df, ["1 second", "10 seconds", "71 seconds"]
    )
    actual = collect_values(
        markouts_df.orderBy("horizon_us"), "num_matched", "markout_bps"
    )
    assert actual == [(2, 0), (2, 500), (0, None)]


def test_order_flow_measures_size_changes_at_top_of_book(spark):
    bid_increased = book(2, 1, [(99, 5)], [(101, 2)])
    ask_lifted = book(4, 3, [(99, 5)], [(102, 9)])
    ask_undercut = book(5, 4, [(99, 5)], [(100, 2)])
    rows = [
        book(1, 0, [(99, 1)], [(101, 2)]),
        bid_increased,
        bid_increased,
        book(3, 2, ask=[]),
    ]
    flow_df = books.order_flow(make_books_df(spark, *rows, ask_lifted, ask_undercut))
    metric_cols = ("num_updates", "buy_pressure", "sell_pressure", "imbalance")
    assert collect_values(flow_df, *metric_cols) == [(3, 4 + 2, 2, 0.5)]


def test_routing_avoids_partition_skew_for_long_lived_deep_book(spark, monkeypatch):
    monkeypatch.setattr(routing, "TASK_ROWS", 6_000, raising=False)
    minutes, deep_asks = 40, [(100, 1)] * 100
    slow_books = [
        book(-1 - n, 60 * n, [], deep_asks, exchange="SLOW") for n in range(minutes)
    ]
    fast_books = [
        book(n, n, [], [(50, 1)], exchange="FAST") for n in range(60 * minutes)
    ]
    routed_df = routing.split_orders(
        make_books_df(spark, *slow_books, *fast_books), [10_000]
    )
    fills = collect_values(
        routed_df, spark_partition_id(), "exchange", "notional", "fill_price"
    )
    fill_counts = Counter(row[1:] for row in fills)
    assert fill_counts == {
        ("FAST", 50, 50): len(fast_books),
        ("SLOW", 9_950, 100): len(fast_books),
    }
    assert max(Counter(row[0] for row in fills).values()) <= len(fills) / 8
