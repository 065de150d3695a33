"""Tests for filters, reshaping and user-defined per-key transforms."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, col

from tests.helpers import (
    ts_at,
    book,
    make_books_df,
    make_df,
    trade,
    make_trades_df,
    collect_values,
)
from tickloom.operators import trades
from tickloom.operators.keyed import transform_per_key
from tickloom.operators.reshape import move_columns, explode_parallel_arrays


@pytest.fixture
def ticks(spark):
    return make_trades_df(
        spark, *[trade(n, n, price=n, symbol="AAB"[n % 3]) for n in range(6)]
    )


def test_filter_rejects_empty_user_input(ticks):
    with pytest.raises(ValueError, match="exchange"):
        trades.filter_by_user_input(ticks, symbol="a", exchange="")


def test_rollup_without_keys_returns_input(ticks):
    assert trades.rollup_averages(ticks, []) is ticks


def test_parallel_arrays_explode_by_position_and_require_equal_lengths(spark):
    schema = "a array<int>, key string, b array<int>"
    df = make_df(spark, schema, [([1, 2], "x", [3, None]), (None, "y", [])])
    assert collect_values(explode_parallel_arrays(df), *df.columns) == [
        (1, "x", 3),
        (2, "x", None),
    ]
    with pytest.raises(PySparkException, match="differ in length"):
        explode_parallel_arrays(make_df(spark, schema, [([1, 2], "x", [3])])).collect()


def test_moves_columns_to_front_and_back(spark):
    df = make_df(spark, "a int, b int, c int, d int", [])
    assert move_columns(df, front=["c"], back=["a"]).columns == ["c", "b", "d", "a"]


def test_transform_per_key_processes_keys_independently(spark, ticks):
    def enrich_last_trade(keyed_trades, keyed_books):
        mean_price = keyed_trades.aggregate(mean=avg("price"))
        book_times = keyed_books.select(book_ts=col("ts"))
        return (
            keyed_trades.tail(1)
            .lookup_join(mean_price)
            .asof_join(book_times, "book_ts")
        )

    books_df = make_books_df(spark, book(1, 1, symbol="A"), book(2, 2, symbol="C"))
    result_df = transform_per_key(
        enrich_last_trade, ["symbol"], ticks, books_df
    ).orderBy("symbol")
    assert collect_values(result_df, "seq", "mean", "book_ts") == [
        (4, 2.0, ts_at(1)),
        (5, 3.5, None),
    ]


def test_pandas_transform_receives_whole_groups_up_to_max_rows(spark, ticks):
    def count_books(trades_pdf, books_pdf):
        return trades_pdf[["symbol"]].head(1).assign(books=len(books_pdf))

    def run_with_limit(max_rows):
        def transform(left, right):
            return left.in_pandas(
                count_books, "symbol string, books bigint", right, max_rows
            )

        return transform_per_key(
            transform, ["symbol"], ticks, make_books_df(spark, book(1, 1, symbol="A"))
        )

    assert sorted(collect_values(run_with_limit(4), "symbol", "books")) == [
        ("A", 1),
        ("B", 0),
    ]
    with pytest.raises(ValueError, match="too large"):
        run_with_limit(3)


def test_pandas_transform_receives_hot_key_in_chunks_with_lookback(spark, any_slicing):
    def compute_rolling_sum(chunk_pdf):
        assert len(chunk_pdf) <= 12
        summed_pdf = chunk_pdf.assign(
            total=chunk_pdf["price"].rolling(3, min_periods=1).sum()
        )
        return summed_pdf.loc[~summed_pdf["is_lookback"], ["symbol", "seq", "total"]]

    def transform(keyed_trades):
        schema = "symbol string, seq bigint, total double"
        return keyed_trades.in_pandas_chunks(
            compute_rolling_sum, schema, chunk_rows=10, lookback=2
        )

    hot_key_df = make_trades_df(spark, *[trade(n, n, price=n) for n in range(100)])
    totals = collect_values(
        transform_per_key(transform, ["symbol"], hot_key_df).orderBy("seq"), "total"
    )
    assert totals == [sum(range(max(n - 2, 0), n + 1)) for n in range(100)]
