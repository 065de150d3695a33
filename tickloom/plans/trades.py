"""Queries that filter and aggregate stored trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from tickloom.functions.times import to_timedelta, floor_time, instant
from tickloom.operators import changes, joins, ordering, running, trades
from tickloom.plans.settings import AS_OF, SYMBOL, WATCH_LIST
from tickloom.schemas import MARKET_KEY_COLUMNS, TIME_ORDER_COLUMNS
from tickloom.sources.history import run_sql
from tickloom.sources.tables import read_table


def latest_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 10,000 trades across the watch list, oldest first.

    Used for the tick chart. The limit applies across all listed symbols, so a high-volume symbol
    can displace the others. ``row_no`` is ordered by time, then offset.
    """
    return trades.latest_ticks(read_table(spark, sf_dir, "trades"), WATCH_LIST)


def last_trade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full row of the latest trade for each symbol.

    Used for the price board. Trades are ordered by exchange time with the offset as a tiebreaker,
    so a late arrival does not replace a newer trade. Nulls in the latest trade are preserved.
    """
    return ordering.last_by(read_table(spark, sf_dir, "trades"), ["symbol"])


def tail_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 30 trades per market for the time and sales tape.

    ``recency`` is 1 for a market's latest trade by time and offset. Inactive markets keep their
    rows regardless of age.
    """
    trades_df = read_table(spark, sf_dir, "trades")
    return ordering.tail_by(trades_df, 30, MARKET_KEY_COLUMNS, rank="recency")


def recent_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all trades from the last hour, oldest first.

    Used as the initial backfill for a live panel. The lookback is measured from the as-of time,
    but there is no upper bound, so later trades are also included.
    """
    trades_df = read_table(spark, sf_dir, "trades")
    return ordering.sort_rows(trades.recent(trades_df, "60 minutes", AS_OF))


def filter_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter trades to one market by a user-supplied symbol and exchange.

    Both inputs are uppercased, and empty inputs are rejected. Stored values are not normalized, so
    trades stored in lowercase do not match.
    """
    trades_df = read_table(spark, sf_dir, "trades")
    return trades.filter_by_user_input(
        trades_df, symbol="btc-usd", exchange="northpier"
    )


def filter_size_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return trades with a size between 1,000 and 10,000.

    Used for a range slider. Both bounds are inclusive; ``trades.filter_range`` accepts any column
    and bounds.
    """
    return trades.filter_range(
        read_table(spark, sf_dir, "trades"), "size", 1_000, 10_000
    )


def trade_blotter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format all trades for display, with one symbol highlighted.

    Drops internal IDs and adds each trade's notional value in quote currency as ``dollars``.
    ``is_db`` is 1 because the rows come from the history. The highlight is a flag for the front end
    and does not filter rows.
    """
    return trades.format_blotter(
        read_table(spark, sf_dir, "trades"), col("symbol") == SYMBOL
    )


def history_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query one symbol's trades from the last hour with parameterized SQL.

    Demonstrates ad hoc queries against the history: tables are exposed by name, and the symbol and
    time are bound as parameters to prevent SQL injection. ``row_no`` starts at the oldest
    trade.
    """
    result_df = run_sql(
        spark,
        {name: read_table(spark, sf_dir, name) for name in ("trades", "books")},
        "SELECT * FROM trades WHERE symbol = :symbol AND ts >= :as_of - INTERVAL 60 MINUTES",
        {"symbol": SYMBOL, "as_of": instant(AS_OF)},
    )
    return running.with_row_number(result_df, TIME_ORDER_COLUMNS)


def row_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each trade's forward and reverse index by time, descending symbol and offset.

    Indexes are zero-based and contiguous, so a client can paginate in either direction. Rows are
    numbered in parallel across partitions, never in a single task.
    """
    trades_df = read_table(spark, sf_dir, "trades").select("seq", "symbol", "ts")
    return running.with_row_positions(trades_df, ["ts", "-symbol", "seq"])


def distinct_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct traded symbols in sorted order.

    Used for the symbol picker. Symbols are case-sensitive, with uppercase sorted first, and
    ``row_no`` starts at 1.
    """
    return trades.distinct_keys(read_table(spark, sf_dir, "trades"), "symbol")


def market_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute tick counts, earliest timestamps and maxima per market, per exchange and overall.

    Shows how much history exists and when it starts. ``scope`` is 'market', 'exchange' or 'all',
    and grouping keys unused by a scope are null. The maximum size and maximum price may come from
    different trades.
    """
    return trades.market_summary(read_table(spark, sf_dir, "trades"))


def volume_by_exchange_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute traded volume per exchange and side.

    Used for the volume breakdown chart. Sizes are summed in base units across all symbols.
    Unrecognized and null sides form their own groups, so no volume is omitted.
    """
    return trades.volumes(read_table(spark, sf_dir, "trades")).drop("num_ticks")


def rollup_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute average size, price and notional overall, per symbol, and per symbol and exchange.

    The rows form a hierarchy for an expandable table, with ``depth`` 0 at the root. Each average
    is computed from the underlying trades, not from the child averages.
    """
    return trades.rollup_averages(
        read_table(spark, sf_dir, "trades"), ["symbol", "exchange"]
    )


def trailing_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each sell, compute the volume-weighted average price of its symbol's last 100 sells.

    Shows recent sell prices across all exchanges. ``sell_no`` numbers each symbol's sells by time
    and offset. The first 99 use a partial window, and the price is null when a window has no
    volume.
    """
    sells = read_table(spark, sf_dir, "trades").where(col("side") == "sell")
    return trades.trailing_vwap(sells).select(
        "symbol", col("trade_no").alias("sell_no"), "seq", "ts", "average_price"
    )


def closed_bin_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate stored trades into five-second bins, excluding any still open at the as-of time.

    Batch counterpart of ``publish_closed_bins``. The bin of the last trade to arrive and all later
    bins are excluded unless the as-of time is more than one bin width past that bin's start.
    """
    trades_df = read_table(spark, sf_dir, "trades")
    last_bin_df = trades_df.agg(
        floor_time(max_by("ts", "seq"), "5 seconds").alias("last_bin")
    )
    bins = joins.attach_scalar(
        trades.bin_totals(trades_df).drop("seq_last"), last_bin_df
    )
    return bins.where(
        trades.is_bin_closed(col("last_bin"), lit(instant(AS_OF)), "5 seconds")
    )


def last_trade_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the latest trade per market against the snapshot from one hour earlier.

    A client can apply these changes to the older snapshot: for each market that traded, the old row
    is 'removed' and the new row is 'added'. Unchanged markets produce no rows.
    """
    trades_df = read_table(spark, sf_dir, "trades")
    earlier_df = trades_df.where(
        col("ts") < instant(AS_OF) - to_timedelta("60 minutes")
    )
    return changes.diff_tables(
        ordering.last_by(earlier_df, MARKET_KEY_COLUMNS),
        ordering.last_by(trades_df, MARKET_KEY_COLUMNS),
    )
