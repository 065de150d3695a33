"""OHLCV candle aggregations per symbol and time bin.

A *partial* candle also stores the timestamp and offset of its first and last trade, and the
notional instead of the VWAP. Partial candles can therefore be merged in any order, with the same
result as aggregating all their trades. This is how late-arriving trades update a stored candle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    ln,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickloom.functions.columns import relative_change
from tickloom.functions.ranks import (
    ERA_COLUMNS,
    RANK_COLUMN,
    with_exact_rank,
    with_rank_in_era,
)
from tickloom.functions.times import Duration, floor_time
from tickloom.operators.ordering import tail

PARTIAL_CANDLE_SCHEMA = (
    "symbol string, ts_bin timestamp, openp double, highp double, lowp double, closep double,"
    " notional double, volume double, volume_buys double, volume_sells double,"
    " ts_first timestamp, seq_first bigint, ts_last timestamp, seq_last bigint"
)
_PRICE_COLUMNS = ("openp", "highp", "lowp", "closep")
_VOLUME_COLUMNS = ("volume", "volume_buys", "volume_sells")


def _size_where(condition: Column) -> Column:
    return when(condition, col("size")).otherwise(0.0)


def candles(trades: DataFrame, width: Duration = "5 minutes") -> DataFrame:
    """Aggregate trades across all exchanges into one candle per symbol and non-empty time bin.

    Any trade that is not a buy counts as a sell here. ``vola_pk_bps`` is the Parkinson (1980)
    range estimator expressed as a variance (no square root), multiplied by 10,000.
    """
    is_buy = col("side").eqNullSafe("buy")
    aggregated_df = (
        with_exact_rank(trades)
        .groupBy("symbol", floor_time("ts", width).alias("candle_st"))
        .agg(
            min_by("price", RANK_COLUMN).alias("openp"),
            F.max("price").alias("highp"),
            F.min("price").alias("lowp"),
            max_by("price", RANK_COLUMN).alias("closep"),
            F.sum(col("price") * col("size")).alias("notional"),
            F.sum("size").alias("volume"),
            F.sum(_size_where(is_buy)).alias("volume_buys"),
            F.sum(_size_where(~is_buy)).alias("volume_sells"),
            F.count("*").alias("num_ticks"),
        )
    )
    log_range = when(col("lowp") > 0, ln(try_divide("highp", "lowp")))
    return aggregated_df.select(
        "symbol",
        "candle_st",
        *_PRICE_COLUMNS,
        try_divide("notional", "volume").alias("vwap"),
        relative_change("closep", "openp").alias("ret_o2c"),
        *_VOLUME_COLUMNS,
        "num_ticks",
        (F.pow(log_range, 2) / (4 * ln(lit(2))) * 10_000).alias("vola_pk_bps"),
    )


def latest_candles(
    trades: DataFrame,
    symbols: Sequence[str],
    count: int = 100,
    width: Duration = "5 minutes",
) -> DataFrame:
    """Return the latest ``abs(count)`` candles across the given symbols.

    The result is sorted by time ascending, then symbol descending. A first pass over symbols and
    timestamps finds the start of the oldest candle needed. Only trades from that time onward are
    aggregated, so files containing only older trades are skipped.
    """
    filtered_df = trades.where(col("symbol").isin(*symbols))
    count = int(abs(count))
    bins_df = filtered_df.select(
        "symbol", unix_micros(floor_time("ts", width)).alias("start")
    ).distinct()
    latest_bins_df = bins_df.orderBy(desc("start")).limit(count)
    num_bins, min_start_us = latest_bins_df.agg(
        F.count("start"), F.min("start")
    ).first()
    if num_bins == count > 0:
        filtered_df = filtered_df.where(
            col("ts") >= timestamp_micros(lit(min_start_us))
        )
    return tail(candles(filtered_df, width), count, ["candle_st", "-symbol"])


def close_prices(trades: DataFrame, width: Duration) -> DataFrame:
    """Return the closing price, ``closep``, per symbol and ``ts_bin``."""
    return (
        with_exact_rank(trades)
        .groupBy("symbol", floor_time("ts", width).alias("ts_bin"))
        .agg(max_by("price", RANK_COLUMN).alias("closep"))
    )


def partial_candles(
    trades: DataFrame, width: Duration = "1 minute", by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Aggregate trades into one partial candle per key and time bin."""
    return merge_partials(preaggregate_candles(trades, width, by), width, by)


def preaggregate_candles(
    trades: DataFrame, width: Duration = "1 minute", by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Pre-aggregate trades into partial candles without sorting.

    The result may contain multiple rows per key and time bin. Trades whose side is neither 'buy'
    nor 'sell' count toward the total volume, but not the buy or sell volume.
    """
    return (
        with_rank_in_era(trades)
        .groupBy(*by, floor_time("ts", width).alias("ts_bin"), *ERA_COLUMNS)
        .agg(
            F.min("ts").alias("ts_first"),
            min_by("seq", RANK_COLUMN).alias("seq_first"),
            min_by("price", RANK_COLUMN).alias("openp"),
            F.max("ts").alias("ts_last"),
            max_by("seq", RANK_COLUMN).alias("seq_last"),
            max_by("price", RANK_COLUMN).alias("closep"),
            F.max("price").alias("highp"),
            F.min("price").alias("lowp"),
            F.sum(col("price") * col("size")).alias("notional"),
            F.sum("size").alias("volume"),
            F.sum(_size_where(col("side") == "buy")).alias("volume_buys"),
            F.sum(_size_where(col("side") == "sell")).alias("volume_sells"),
        )
    )


def merge_partials(
    partials: DataFrame, width: Duration = "1 minute", by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Merge partial candles into one per key and time bin.

    ``width`` must be a multiple of the input candles' width.
    """
    merged_df = partials.groupBy(*by, floor_time("ts_bin", width).alias("ts_bin")).agg(
        F.min(struct("ts_first", "seq_first", "openp")).alias("first"),
        F.max(struct("ts_last", "seq_last", "closep")).alias("last"),
        F.max("highp").alias("highp"),
        F.min("lowp").alias("lowp"),
        *[F.sum(name).alias(name) for name in ("notional", *_VOLUME_COLUMNS)],
    )
    return merged_df.select(
        *by,
        "ts_bin",
        *("first.openp", "highp", "lowp", "last.closep"),
        *("notional", *_VOLUME_COLUMNS),
        *("first.ts_first", "first.seq_first", "last.ts_last", "last.seq_last"),
    )


def finalize_candles(partials: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert fully merged partial candles to the output schema, with VWAP and ``extra_cols``."""
    vwap = try_divide("notional", "volume").alias("vwap")
    ts_cols = ("ts_first", "ts_last")
    return partials.select(
        "symbol",
        "ts_bin",
        *_PRICE_COLUMNS,
        vwap,
        *_VOLUME_COLUMNS,
        *ts_cols,
        *extra_cols,
    )
