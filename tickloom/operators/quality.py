"""Data quality checks for duplicates, missing records, late arrivals and feed gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import ColumnLike
from tickloom.functions.times import (
    Duration,
    floor_time,
    micros,
    micros_between,
    utc_date,
)
from tickloom.operators import books, running
from tickloom.schemas import MARKET_KEY_COLUMNS, TRADE_COLUMNS
from tickloom.sources.wire import decode_trades
from tickloom.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A distinct-count sketch keeps 2 ** 13 hashes, for a standard error of about 1.1%.
SKETCH_BITS = 13


def without_copies(trades: DataFrame) -> DataFrame:
    """Deduplicate trades, keeping the first arrival and summing ``copies`` across duplicates.

    The deduplication key is the market and trade id, or the market and offset if the id is null.
    """
    value_columns = [
        name
        for name in trades.columns
        if name not in (*MARKET_KEY_COLUMNS, "trade_id", "copies")
    ]
    fallback_key = when(isnull("trade_id"), col("seq")).alias("offset")
    return (
        trades.groupBy("trade_id", *MARKET_KEY_COLUMNS, fallback_key)
        .agg(
            min_by(struct(*value_columns), "seq").alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select("*", "first.*")
        .select(*trades.columns)
    )


def reconcile_trades(history: DataFrame, topic: DataFrame) -> DataFrame:
    """Compare stored trades with the trade topic over the offsets that both should cover."""
    start_offset = topic.agg(F.min("seq")).first()[0]
    end_offset = history.agg(F.max("seq")).first()[0]
    in_overlap = col("seq").between(lit(start_offset), lit(end_offset))
    trade = struct(*TRADE_COLUMNS)
    stored = (
        history.where(in_overlap)
        .groupBy("seq")
        .agg(count("*").alias("stored_copies"), first(trade).alias("stored"))
    )
    live = decode_trades(topic.where(in_overlap)).select(
        "seq", "reason", trade.alias("live")
    )
    status = (
        when(isnull("live"), "history_only")
        .when(isnotnull("reason"), "broken")
        .when(isnull("stored"), "live_only")
        .when(col("stored") == col("live"), "equal")
        .otherwise("differs")
    )
    return stored.join(live, "seq", "full").select(
        "seq",
        zeroifnull("stored_copies").alias("stored_copies"),
        status.alias("status"),
    )


def feed_health(trades: DataFrame, late_after: Duration = "60 seconds") -> DataFrame:
    """Report late and out-of-order trades and the longest arrival gap per exchange and arrival hour.

    A trade is out of order if an earlier arrival in the same market has a later event time.
    """
    arrivals = materialize(trades.select(*MARKET_KEY_COLUMNS, "seq", "ts", "broker_ts"))
    group_keys = ["exchange", floor_time("broker_ts", "1 hour").alias("ts_hour")]
    hourly_counts = (
        running.with_running_aggregates(
            arrivals, MARKET_KEY_COLUMNS, ["seq"], newest=running.running_max("ts")
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("num_trades"),
            count_if(micros_between("ts", "broker_ts") > micros(late_after)).alias(
                "num_late"
            ),
            count_if(col("ts") < col("newest")).alias("num_out_of_order"),
        )
    )
    return hourly_counts.join(_max_arrival_gaps(arrivals), ["exchange", "ts_hour"])


def _max_arrival_gaps(arrivals: DataFrame) -> DataFrame:
    prev_arrival_ts = running.running_max("broker_ts").before()
    return (
        running.with_running_aggregates(
            arrivals, ["exchange"], ["broker_ts", "seq"], heard=prev_arrival_ts
        )
        .groupBy("exchange", floor_time("broker_ts", "1 hour").alias("ts_hour"))
        .agg(F.max(micros_between("heard", "broker_ts")).alias("max_silence_us"))
    )


def _quantile_sketch(value: ColumnLike) -> Column:
    return percentile_approx(value, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
        "sketch"
    )


def _quantile_columns(unit: str) -> Sequence[Column]:
    return [
        get("sketch", index).alias(f"{name}_{unit}")
        for index, name in enumerate(QUANTILES)
    ]


def spread_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate quantiles of the quoted spread per market, over all two-sided books."""
    return (
        books.with_spread(books.top_of_book(snapshots))
        .where(isnotnull("spread_bps"))
        .groupBy(*MARKET_KEY_COLUMNS)
        .agg(count("*").alias("num_books"), _quantile_sketch("spread_bps"))
        .select(*MARKET_KEY_COLUMNS, "num_books", *_quantile_columns("bps"))
    )


def latency_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate quantiles of trade-to-broker latency per exchange and hour.

    This is a plain aggregation, so it also supports streaming DataFrames.
    """
    latency = micros_between("ts", "broker_ts")
    return (
        trades.groupBy("exchange", floor_time("broker_ts", "1 hour").alias("ts_hour"))
        .agg(
            count("*").alias("num_trades"),
            _quantile_sketch(latency),
            F.max(latency).alias("max_us"),
        )
        .select("exchange", "ts_hour", "num_trades", *_quantile_columns("us"), "max_us")
    )


def estimate_distinct_trades(trades: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trades per symbol, by day and over all days (null date).

    The overall estimate is merged from the daily sketches, so the trades are scanned only once.
    """
    trade_hash = xxhash64("exchange", "trade_id")
    daily_sketches = (
        trades.where(isnotnull("trade_id"))
        .groupBy("symbol", utc_date("ts").alias("trade_date"))
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg(trade_hash, SKETCH_BITS).alias("seen"),
        )
    )
    grouped = daily_sketches.groupingSets(
        [["symbol", "trade_date"], ["symbol"]], "symbol", "trade_date"
    )
    return grouped.agg(
        F.sum("rows").alias("num_ticks"),
        theta_sketch_estimate(theta_union_agg("seen", SKETCH_BITS)).alias(
            "approx_trades"
        ),
    )
