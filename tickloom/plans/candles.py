"""OHLCV candle and return queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.payloads import filter_valid_messages
from tickloom.functions.times import floor_time
from tickloom.operators import candles, returns
from tickloom.plans.settings import WATCH_LIST
from tickloom.sources import wire
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize


def five_minute_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the full trade history into five-minute candles.

    Used for price charts and most research. Trades are aggregated across exchanges, and empty bins
    produce no row. Each candle has OHLC prices, VWAP, open-to-close return, volume by side, tick
    count and a range-based (Parkinson) variance. The input is not deduplicated, so compact the
    history first to exclude duplicates.
    """
    return candles.candles(read_table(spark, sf_dir, "trades"), "5 minutes")


def latest_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 100 five-minute candles for the watch list, oldest first.

    Used for a chart's initial load. The limit applies across all watch list symbols, not per
    symbol. Candles in the same bin are ordered by symbol descending, and ``row_no`` holds the sort
    order.
    """
    return candles.latest_candles(read_table(spark, sf_dir, "trades"), WATCH_LIST)


def candle_partials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute partial one-minute candles for each one-second batch of trade messages.

    These are the rows a consumer flushing once per second would write. A late trade produces an
    additional partial for its minute instead of being dropped. Each partial stores the timestamp
    and offset of its first and last trade so that merging yields the correct open and close.
    """
    trades_df = filter_valid_messages(
        wire.decode_trades(read_table(spark, sf_dir, "trade_topic"))
    )
    batched_df = trades_df.withColumn("block_ts", floor_time("broker_ts", "1 second"))
    return candles.partial_candles(batched_df, "1 minute", by=["block_ts", "symbol"])


def merge_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up materialized one-minute partials per exchange into 15-minute candles.

    This avoids rescanning the trades for coarser intervals: the partials are written first and are
    the merge's only input. The result is identical to aggregating the trades directly.
    """
    trades_df = read_table(spark, sf_dir, "trades")
    partials_df = materialize(
        candles.partial_candles(trades_df, "1 minute", by=["symbol", "exchange"])
    )
    return candles.finalize_candles(candles.merge_partials(partials_df, "15 minutes"))


def close_to_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each five-minute close with the previous close and the close-to-close return.

    Unlike the open-to-close return, this includes price moves across trading gaps: the previous
    close comes from the symbol's last non-empty bin, regardless of age. The return is null for a
    symbol's first candle and when the previous close is zero.
    """
    return returns.close_to_close(read_table(spark, sf_dir, "trades")).select(
        "symbol", col("ts_bin").alias("candle_st"), "closep", "prev_closep", "ret_c2c"
    )


def smoothed_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute EWMA volatility from each symbol's one-minute closes.

    Risk limits need an estimate that reacts to shocks and then decays. Each squared return is
    weighted 0.06 and the previous variance 0.94, over the symbol's full history. Non-positive
    prices and minutes without trades are skipped, and the value is null for a symbol's first
    minute.
    """
    return returns.ewma_volatility(read_table(spark, sf_dir, "trades"))


def return_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the strict upper triangle of the five-minute return correlation matrix.

    Shows which holdings hedge each other. A return requires positive closes in two adjacent bins,
    and each symbol pair is correlated over the ``num_bins`` bins where both have a return. Pairs
    with no overlapping bins are omitted. The correlation is null with fewer than three overlapping
    bins or if either return series is constant.
    """
    return returns.pairwise_correlations(
        returns.adjacent_returns(read_table(spark, sf_dir, "trades"))
    )
