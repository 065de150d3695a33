"""Filters and aggregations for trades."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, max_by, try_divide, when

from tickloom.functions.times import (
    Duration,
    Instant,
    to_timedelta,
    floor_time,
    instant,
)
from tickloom.operators import running
from tickloom.operators.ordering import tail
from tickloom.schemas import TIME_ORDER_COLUMNS, TRADE_COLUMNS
from tickloom.workspace import materialize


def dollars() -> Column:
    """Return a trade's notional value in quote currency."""
    return col("price") * col("size")


def filter_by_user_input(rows: DataFrame, **filters: str) -> DataFrame:
    """Apply user-supplied equality filters, such as ``symbol="btc-usd"``.

    Filter values are upper-cased; stored values are not normalized.
    """
    for name, value in filters.items():
        if not value:
            raise ValueError(f"the {name} must not be empty")
        rows = rows.where(col(name) == value.upper())
    return rows


def filter_range(rows: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Filter to rows where ``column`` is between ``low`` and ``high``, inclusive."""
    return rows.where(col(column).between(low, high))


def recent(
    rows: DataFrame, lookback: Duration, as_of: Instant | None = None
) -> DataFrame:
    """Filter to rows at or after the as-of time minus ``lookback``."""
    return rows.where(col("ts") >= instant(as_of) - to_timedelta(lookback))


def latest_ticks(
    trades: DataFrame, symbols: Sequence[str], count: int = 10_000
) -> DataFrame:
    """Return the latest ``count`` trades across the given symbols, oldest first."""
    return tail(trades.where(col("symbol").isin(*symbols)), count)


def format_blotter(
    trades: DataFrame, highlight: Column, is_db: bool = True
) -> DataFrame:
    """Format trades for display, adding notional value, source and highlight columns."""
    return trades.select(
        *("ts", "exchange", "symbol", "side", "price", "size"),
        dollars().alias("dollars"),
        lit(is_db).cast("bigint").alias("is_db"),
        coalesce(highlight, lit(False)).alias("highlighted"),
    )


def stitch(history: DataFrame, live: DataFrame, cutoff: Column) -> DataFrame:
    """Union historical trades before ``cutoff`` (``is_db`` 1) with all live trades (``is_db`` 0).

    If the cutoff is null, such as before the first live trade, the full history is included.
    """
    before_cutoff = history.where(cutoff.isNull() | (col("ts") < cutoff))
    return before_cutoff.select(
        *TRADE_COLUMNS, lit(1).cast("bigint").alias("is_db")
    ).unionByName(live.select(*TRADE_COLUMNS, lit(0).cast("bigint").alias("is_db")))


class StoredOffsets:
    """Offsets of a static trade history, used to deduplicate live trades from the topic."""

    def __init__(self, history: DataFrame) -> None:
        self._offsets = history.select("seq")

    @cached_property
    def _greatest(self) -> int | None:
        return self._offsets.agg(F.max("seq")).first()[0]

    def only_new(self, live: DataFrame) -> DataFrame:
        """Return the ``live`` trades whose offsets are not in the history.

        ``live`` is read more than once. Only the overlapping offset range is anti-joined, and the
        history is no longer scanned once the topic has advanced past it.
        """
        min_seq, max_seq = live.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None or self._greatest is None or min_seq > self._greatest:
            return live
        in_overlap = col("seq").between(min_seq, min(max_seq, self._greatest))
        stored_offsets = self._offsets.where(in_overlap).distinct()
        unmatched = live.where(in_overlap).join(stored_offsets, "seq", "left_anti")
        return live.where(~in_overlap).unionByName(unmatched)


def tick_counts(
    trades: DataFrame, by: Sequence[str] = ("symbol", "exchange")
) -> DataFrame:
    """Count trades per key."""
    return trades.groupBy(*by).agg(F.count("*").alias("num_ticks"))


def volumes(trades: DataFrame, by: Sequence[str] = ("exchange", "side")) -> DataFrame:
    """Compute volume and trade count per key."""
    return trades.groupBy(*by).agg(
        F.sum("size").alias("volume"), F.count("*").alias("num_ticks")
    )


def bin_totals(
    trades: DataFrame, width: Duration = "5 seconds", **extra_aggs: Column
) -> DataFrame:
    """Compute trade count and volume per bin, plus the highest offset and its timestamp.

    ``extra_aggs`` are additional named aggregates to compute in the same pass.
    """
    return trades.groupBy(floor_time("ts", width).alias("ts_bin")).agg(
        F.max("seq").alias("seq_last"),
        max_by("ts", "seq").alias("ts_last"),
        F.count("*").alias("num_ticks"),
        F.sum("size").alias("volume"),
        *[value.alias(name) for name, value in extra_aggs.items()],
    )


def is_bin_closed(last_bin: Column, current_time: Column, width: Duration) -> Column:
    """Check whether ``ts_bin`` can be emitted: a later bin has started or the source is idle."""
    return (col("ts_bin") < last_bin) | (current_time - last_bin > to_timedelta(width))


def market_summary(trades: DataFrame) -> DataFrame:
    """Roll up tick count, first timestamp, max size and max price by market, exchange and total."""
    market_stats = trades.groupBy("exchange", "symbol").agg(
        F.count("*").alias("num_ticks"),
        F.min("ts").alias("first_ts"),
        F.max("size").alias("max_size"),
        F.max("price").alias("max_price"),
    )
    scope = when(grouping("exchange") == 1, "all").when(
        grouping("symbol") == 1, "exchange"
    )
    rolled_up = market_stats.rollup("exchange", "symbol").agg(
        scope.otherwise("market").alias("scope"),
        F.sum("num_ticks").alias("num_ticks"),
        F.min("first_ts").alias("first_ts"),
        F.max("max_size").alias("max_size"),
        F.max("max_price").alias("max_price"),
    )
    return rolled_up.select(
        "scope", "symbol", "exchange", "num_ticks", "first_ts", "max_size", "max_price"
    )


def rollup_averages(trades: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute average size, price and notional value at every rollup level of ``by``.

    If ``by`` is empty, the trades are returned unchanged. ``depth`` is the number of grouping keys
    for a row. Higher levels are rolled up from the leaf sums, so each trade is aggregated once.
    """
    if not by:
        return trades
    measures = {
        "avg_size": col("size"),
        "avg_price": col("price"),
        "avg_dollars": dollars(),
    }
    leaf_totals = trades.groupBy(*by).agg(
        F.count("*").alias("num_ticks"),
        *[F.sum(value).alias(name) for name, value in measures.items()],
    )
    depth = sum(1 - grouping(key) for key in by)
    rolled_up = leaf_totals.rollup(*by).agg(
        depth.cast("int").alias("depth"),
        *[(F.sum(name) / F.sum("num_ticks")).alias(name) for name in measures],
    )
    return rolled_up.select("depth", *by, *measures)


def distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of a column, numbered from 1 in ascending order."""
    return running.with_row_number(materialize(rows.select(key).distinct()), [key])


def trailing_vwap(trades: DataFrame, length: int = 100) -> DataFrame:
    """Number each symbol's trades and add the rolling VWAP over the last ``length`` trades."""
    numbered = running.with_running_aggregates(
        trades, ["symbol"], TIME_ORDER_COLUMNS, trade_no=running.count()
    )
    totals = running.with_rolling_sums(
        numbered, ["symbol"], "trade_no", length, _paid=dollars(), _traded=col("size")
    )
    return totals.select(
        *numbered.columns, try_divide("_paid", "_traded").alias("average_price")
    )
