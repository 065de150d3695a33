"""Resampling of all symbols onto a common, gap-free time grid for cross-sectional analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from tickloom.functions.times import Duration, bin_number, micros
from tickloom.operators import books, running
from tickloom.operators.joins import attach_scalar
from tickloom.workspace import materialize

_BINS_PER_BLOCK = 4096


def aligned_prices(
    trades: DataFrame, snapshots: DataFrame, width: Duration = "5 minutes"
) -> DataFrame:
    """Return one row per symbol and bin, from the symbol's first bin to the last bin of any symbol.

    ``last_price`` and ``mid`` are forward-filled without limit or look-ahead from the latest positive
    price and two-sided quote before the bin's end. ``trade_ts`` and ``quote_ts`` are their timestamps.
    """
    group_keys = ["symbol", bin_number("ts", width).alias("bin")]

    def last_positive(column: str) -> Column:
        return F.max(when(col(column) > 0, struct("ts", "seq", column)))

    trade_bins = trades.groupBy(*group_keys).agg(
        count("*").alias("num_ticks"),
        F.sum("size").alias("volume"),
        last_positive("price").alias("trade"),
    )
    grouped_quotes = books.with_spread(books.top_of_book(snapshots)).groupBy(
        *group_keys
    )
    observed_bins = materialize(
        trade_bins.join(
            grouped_quotes.agg(last_positive("mid").alias("quote")),
            ["symbol", "bin"],
            "full",
        )
    )
    forward_filled = running.with_running_aggregates(
        materialize(
            _build_time_grid(observed_bins).join(
                observed_bins, ["symbol", "bin"], "left"
            )
        ),
        ["symbol"],
        ["bin"],
        last_trade=running.latest("trade"),
        last_quote=running.latest("quote"),
    )
    return forward_filled.fillna(0, ["num_ticks", "volume"]).select(
        "symbol",
        timestamp_micros(col("bin") * micros(width)).alias("ts_bin"),
        *("num_ticks", "volume"),
        col("last_trade.price").alias("last_price"),
        col("last_trade.ts").alias("trade_ts"),
        "last_quote.mid",
        col("last_quote.ts").alias("quote_ts"),
    )


def _build_time_grid(observed_bins: DataFrame) -> DataFrame:
    """Generate each symbol's bins in blocks, so that a long history is spread across tasks."""
    first_bins = observed_bins.groupBy("symbol").agg(F.min("bin").alias("first"))
    block_end = least(col("start") + _BINS_PER_BLOCK - 1, "last")
    return (
        attach_scalar(first_bins, observed_bins.agg(F.max("bin").alias("last")))
        .withColumn("start", explode(sequence("first", "last", lit(_BINS_PER_BLOCK))))
        .repartition(
            observed_bins.sparkSession.sparkContext.defaultParallelism,
            "symbol",
            "start",
        )
        .select("symbol", explode(sequence("start", block_end)).alias("bin"))
    )
