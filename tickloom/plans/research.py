"""Research queries that combine trades and order books."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import backtest, panel, routing
from tickloom.sources.history import run_sql
from tickloom.sources.tables import read_table
from tickloom.streaming.ingest import BookSamplingJob, CandleJob, read_summary_tables
from tickloom.workspace import materialize, create_scratch_folder

ORDER_SIZES = (1_000, 10_000, 100_000, 250_000)

HOURLY_TRADING_AND_SPREADS = """
    WITH hourly_candles AS (
        SELECT symbol, floor(unix_seconds(ts_bin) / :seconds) AS hour, count(*) AS num_candles,
               sum(volume) AS volume, max_by(closep, ts_bin) AS closep,
               try_divide(sum(notional), sum(volume)) AS vwap
        FROM candles GROUP BY 1, 2),
    quotes AS (
        SELECT symbol, ts_bin,
               array_max(filter(bid, level -> level.price > 0 AND level.size > 0).price) AS bid,
               array_min(filter(ask, level -> level.price > 0 AND level.size > 0).price) AS ask
        FROM book_samples),
    hourly_quotes AS (
        SELECT symbol, floor(unix_seconds(ts_bin) / :seconds) AS hour, count(*) AS num_samples,
               round(avg((ask - bid) / ((ask + bid) / 2) * 10000), 10) AS avg_spread_bps
        FROM quotes GROUP BY 1, 2)
    SELECT symbol, timestamp_seconds(hour * :seconds) AS ts_hour,
           coalesce(num_candles, 0) AS num_candles, coalesce(volume, 0) AS volume, closep, vwap,
           coalesce(num_samples, 0) AS num_samples, avg_spread_bps
    FROM hourly_candles FULL JOIN hourly_quotes USING (symbol, hour)"""


def aligned_price_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample all symbols to a common gap-free five-minute grid and materialize the result.

    Cross-symbol models need a value for every symbol at every timestamp. Empty bins forward-fill
    the last trade price and mid, along with their timestamps so that stale values can be detected.
    """
    trades_df, books_df = (
        read_table(spark, sf_dir, name) for name in ("trades", "books")
    )
    return materialize(panel.aligned_prices(trades_df, books_df, "5 minutes"))


def backtest_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a momentum strategy: position, cash and equity per symbol and five-minute bin.

    The strategy goes long 10,000 after a price rise over 12 candles and short after a fall. Orders
    walk the prevailing order book, so results are net of spread and slippage.
    """
    trades_df, books_df = (
        read_table(spark, sf_dir, name) for name in ("trades", "books")
    )
    return backtest.run(
        trades_df, books_df, backtest.momentum_strategy(bins=12, stake=10_000)
    )


def route_across_exchanges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the optimal split across exchanges for four order sizes, per second.

    This shows which exchanges hold a symbol's liquidity. Books from the last minute are
    consolidated and each order fills against the best levels. Every exchange that receives part of
    an order has a row with its notional and fill price.
    """
    return routing.split_orders(read_table(spark, sf_dir, "books"), ORDER_SIZES)


def summaries_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query hourly trading metrics and quoted spreads from stored candles and book samples.

    Raw books expire, but their samples are retained. History is backfilled into the two summary
    tables that the streaming jobs maintain, and the SQL query reads only those tables.
    """
    candles_dir = create_scratch_folder(spark, "candles")
    samples_dir = create_scratch_folder(spark, "samples")
    CandleJob(
        spark, candles_dir, history=read_table(spark, sf_dir, "trades")
    ).backfill()
    BookSamplingJob(spark, samples_dir).backfill(read_table(spark, sf_dir, "books"))
    tables = read_summary_tables(spark, candles_dir, samples_dir)
    return run_sql(spark, tables, HOURLY_TRADING_AND_SPREADS, {"seconds": 3600})
