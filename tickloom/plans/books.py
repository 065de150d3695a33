"""Queries for samples, quotes, price ladders and trading costs over stored order books."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import times
from tickloom.operators import books, costs, joins, trades
from tickloom.plans.settings import AS_OF, EXCHANGE, SYMBOL
from tickloom.schemas import MARKET_KEY_COLUMNS
from tickloom.sources.tables import read_table


def _symbol_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return books.sample(read_table(spark, sf_dir, "books"), by=["symbol"])


def time_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the time keys used to store, sample and expire each book snapshot.

    Use this to check how a snapshot is bucketed: its one-second, five-second and one-minute bins,
    second of day, month partition, expiry time (one-hour TTL) and wire timestamp in epoch
    nanoseconds. All keys are in UTC regardless of the session time zone.
    """
    return read_table(spark, sf_dir, "books").select(
        "seq",
        "ts",
        times.floor_time("ts", "1 second").alias("ts_second"),
        times.floor_time("ts", "5 seconds").alias("ts_bin"),
        times.floor_time("ts", "1 minute").alias("ts_minute"),
        times.second_of_day("ts").alias("ts_cycle"),
        times.month_key("ts").alias("ts_month"),
        times.expiry_time("ts", "1 hour").alias("expires_at"),
        times.to_epoch_nanos("ts").alias("ts_ns"),
    )


def sample_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample books to the latest snapshot per market and second.

    Raw snapshots are too numerous to retain, so long-term analysis uses these samples. Each sample
    is a complete, unmodified snapshot, the latest by timestamp and offset. Seconds without a
    snapshot are omitted.
    """
    samples = books.sample(read_table(spark, sf_dir, "books"))
    return samples.select(*MARKET_KEY_COLUMNS, "ts_bin", "seq", "ts", "bid", "ask")


def recent_book_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one market's snapshot count and latest snapshot per recent five-second bin.

    Use this to check the liveness and update rate of the market's book feed. The lookback starts
    twenty seconds before the as-of time; snapshots after the as-of time are also included.
    """
    market_books = trades.filter_by_user_input(
        read_table(spark, sf_dir, "books"), symbol=SYMBOL, exchange=EXCHANGE
    )
    return books.book_bins(
        trades.recent(market_books, "20 seconds", AS_OF), "5 seconds"
    )


def quotes_l1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-second top-of-book quotes per symbol, with mid and spread.

    Each second uses its latest snapshot from any exchange. An empty side yields nulls instead of
    being forward-filled, and crossed books are kept with a negative spread.
    """
    return books.quotes(read_table(spark, sf_dir, "books"))


def consolidated_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best bid and offer across exchanges per symbol and second.

    Use this for order routing. ``is_crossed`` flags seconds where the best bid exceeds the best
    ask. There is a row for each second in which any exchange sent a snapshot. An exchange with no
    updates for a minute is excluded as stale, and price ties are broken by exchange name.
    """
    return books.consolidated_quotes(read_table(spark, sf_dir, "books"))


def ladder_l2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five levels on each side of every one-second sample.

    Use this to chart depth over time. Bid levels are numbered -1 to -5 and ask levels 1 to 5, so
    that both sides fit on one axis.
    """
    return books.ladder(_symbol_samples(spark, sf_dir))


def cumulative_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative size and notional value at each level of every one-second sample.

    This shows how much can be traded before the price moves past a given level. There is no depth
    limit. Levels are numbered from the best price, with negative numbers for bids.
    """
    return books.cumulative_depth(_symbol_samples(spark, sf_dir))


def slippage_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fill price and slippage for nine order sizes on both sides of each one-second sample.

    The curve shows how cost grows with size, from 10,000 to 3,000,000 in quote currency. Orders
    fill against a side's top 200 levels and are omitted if they cannot be fully filled. Sell
    orders, which fill against the bids, have a negative ``order_size``.
    """
    return costs.slippage_curve(_symbol_samples(spark, sf_dir))


def fill_by_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average fill price for selling five fixed quantities into each sample's top bids.

    This measures slippage for orders sized in base units: 1, 2, 3, 5 and 20. Only the top five bid
    levels are used. Every sample produces five rows, with a null price where depth is
    insufficient.
    """
    return costs.quantity_fills(_symbol_samples(spark, sf_dir))


def curated_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a wide table of fills, slippage and round-trip costs per market and second.

    Use this to chart liquidity at order sizes of 1k, 10k, 100k and 250k in quote currency. Orders
    can use the full book depth. Thin, empty and crossed books are kept, with nulls for metrics
    that cannot be computed.
    """
    samples = books.sample(read_table(spark, sf_dir, "books"))
    return costs.curate_books(
        samples.select("ts_bin", *MARKET_KEY_COLUMNS, "bid", "ask")
    )


def venue_cost_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each symbol's exchanges by the average round-trip cost of an order of 100,000.

    Use this to route large orders. The average only covers one-second samples with enough depth on
    both sides, so interpret it alongside ``num_fillable``. An exchange with no fillable samples has
    a null cost and rank.
    """
    return costs.rank_venues(read_table(spark, sf_dir, "books"))


def asof_trades_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each stored trade to the prevailing one-second quote for its symbol.

    This is the basis for execution quality analysis. The quote is the symbol's latest one-second
    sample at or before the trade, from any exchange and with no staleness limit. Trades are never
    dropped or duplicated; those before the first quote get nulls.
    """
    quotes = books.quotes(read_table(spark, sf_dir, "books"))
    return costs.with_prevailing_quote(read_table(spark, sf_dir, "trades"), quotes)


def lookup_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each stored trade to the closing quote for the same market and second.

    Unlike the as-of join, this can look ahead within the second and never matches an earlier
    second. Trades with no snapshot in their second get nulls. If multiple quotes match, the query
    fails instead of duplicating the trade.
    """
    join_keys = ["ts_bin", *MARKET_KEY_COLUMNS]
    stored_trades = read_table(spark, sf_dir, "trades")
    stored_trades = stored_trades.withColumn(
        "ts_bin", times.floor_time("ts", "1 second")
    )
    rename_map = {"ts": "book_ts", "bid": "best_bid", "ask": "best_ask"}
    quotes = books.quotes(read_table(spark, sf_dir, "books"), by=MARKET_KEY_COLUMNS)
    closing_quotes = quotes.select(*join_keys, *rename_map).withColumnsRenamed(
        rename_map
    )
    return joins.lookup_join(
        stored_trades.select("seq", *join_keys, "price"), closing_quotes, join_keys
    )


def effective_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the effective spread paid by takers, per market and hour.

    ``effective_bps`` is twice the distance from the same exchange's mid, signed by the taker's
    side, and ``quoted_bps`` is the book's quoted spread. Both are size-weighted over trades with a
    preceding two-sided book at most one minute old. Trades without a valid side, price or size are
    excluded.
    """
    stored_trades = read_table(spark, sf_dir, "trades")
    return costs.effective_spread(stored_trades, read_table(spark, sf_dir, "books"))


def trade_markouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute taker markouts per market at horizons of one, ten and sixty seconds.

    A markout compares a trade's price with a later mid in the same market. Markouts that rise with
    the horizon indicate informed takers and adverse selection for market makers. The average is
    size-weighted over trades with a two-sided book at most one minute old at the horizon.
    """
    return costs.markouts(
        read_table(spark, sf_dir, "trades"), read_table(spark, sf_dir, "books")
    )


def order_flow_imbalance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute top-of-book order flow imbalance per market and minute.

    Order placements and cancellations move prices before trades do, which makes this a standard
    short-term signal. One-sided books are skipped, duplicate snapshots count once, and a market's
    first snapshot has no predecessor to compare against.
    """
    return books.order_flow(read_table(spark, sf_dir, "books"))
