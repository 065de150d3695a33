"""Physical plan tests for predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from tests.helpers import get_physical_plan, setting
from tickloom.operators import running
from tickloom.operators.candles import partial_candles
from tickloom.operators.slices import SLICE_ROWS_CONF
from tickloom.plans import books, candles, feeds, trades
from tickloom.sources.tables import read_table


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (trades.latest_ticks, 0),
        (candles.five_minute_candles, 1),
        (trades.last_trade, 1),
        (books.quotes_l1, 1),
        (books.cumulative_depth, 1),
        (books.slippage_curve, 1),
        (books.curated_books, 1),
        (books.asof_trades_quotes, 1),
        (feeds.check_sequence, 1),
        (books.consolidated_quotes, 2),
    ],
)
def test_number_of_shuffles(spark, tiny_tables, query, shuffles):
    plan = get_physical_plan(query(spark, tiny_tables))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each intermediate DataFrame that chained scans materialize."""
    plans = []
    original_materialize = running.materialize

    def record_and_materialize(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(running, "materialize", record_and_materialize)
    return plans


@pytest.mark.parametrize(
    ("query", "stores"), [(feeds.check_sequence, 2), (feeds.rebuild_l3, 4)]
)
def test_each_step_of_a_sliced_chain_has_bounded_scans_and_shuffles(
    spark, odd_tables, stored_plans, query, stores
):
    with setting(spark, SLICE_ROWS_CONF, "1"):
        final_plan = get_physical_plan(query(spark, odd_tables))
    assert len(stored_plans) == stores
    for plan in (*stored_plans, final_plan):
        nodes = re.findall(r"^\(\d+\) (Scan|Exchange)", plan, re.MULTILINE)
        assert nodes.count("Scan") <= 4 and nodes.count("Exchange") <= 4


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (trades.filter_trades, "EqualTo(symbol,BTC-USD)"),
        (trades.history_sql, "GreaterThanOrEqual(ts,"),
        (trades.trailing_vwap, "EqualTo(side,sell)"),
        (candles.latest_candles, "In(symbol,"),
        (candles.latest_candles, "GreaterThanOrEqual(ts,"),
        (books.recent_book_bins, "GreaterThanOrEqual(ts,"),
    ],
)
def test_filters_are_pushed_down(spark, tiny_tables, query, pushed):
    assert (
        pushed
        in re.search("PushedFilters: .*", get_physical_plan(query(spark, tiny_tables)))[
            0
        ]
    )


def test_candles_prune_columns_and_aggregate_without_a_sort(spark, tiny_tables):
    plan = get_physical_plan(candles.five_minute_candles(spark, tiny_tables))
    assert "Sort" not in plan and "trade_id" not in plan


def test_partial_candles_are_hash_aggregated_before_any_sort(spark, tiny_tables):
    plan = get_physical_plan(partial_candles(read_table(spark, tiny_tables, "trades")))
    nodes = re.findall(r"^\(\d+\) (HashAggregate|Sort|Exchange)", plan, re.MULTILINE)
    assert nodes[:3] == ["HashAggregate", "Exchange", "HashAggregate"]
