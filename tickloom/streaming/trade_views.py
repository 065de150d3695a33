"""Live views of the trade topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickloom import schemas
from tickloom.functions.payloads import filter_valid_messages
from tickloom.functions.times import Duration, bin_number, floor_time
from tickloom.operators import quality, trades
from tickloom.operators.ordering import last_by, tail_by
from tickloom.sources import wire
from tickloom.streaming.job import StreamJob, force_evaluation
from tickloom.streaming.tails import LastNRows, LastNChangelog
from tickloom.workspace import cached


class TradeViewJob(StreamJob):
    """Base class for streaming jobs that consume the valid trades from a topic."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_messages(wire.decode_trades(stream)).select(
            *schemas.TRADE_COLUMNS, "broker_ts"
        )


class LastNTradesJob(TradeViewJob, LastNRows):
    """Maintain the last ``count`` trades per key, by arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        count: int = 30,
        by: Sequence[str] = ("symbol",),
    ) -> None:
        super().__init__(spark, folder, schemas.TRADES_SCHEMA, count, by)


class LiveVolumesJob(TradeViewJob):
    """Aggregate volume and trade count per exchange and side into the ``totals`` table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "exchange string, side string, volume double, num_ticks bigint"
        self.totals = self._table("totals", schema, self._added_up)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        increments_df = batch.withColumns({"volume": col("size"), "num_ticks": lit(1)})
        self.totals.merge(increments_df, batch_id)

    def view(self) -> DataFrame:
        """Return the current totals."""
        return self.totals.read()

    def _added_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("volume", "num_ticks")]
        return df.groupBy("exchange", "side").agg(*sum_exprs)


class SellSummaryJob(TradeViewJob):
    """Summarise sell trades into one row per symbol in the ``panel`` table.

    Each row holds the trade counts per exchange, the latest sell, the maximum size and price, the
    sizes of the last ``num_listed`` sells and the volume-weighted average price (VWAP) of the last
    ``num_averaged`` sells.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        num_listed: int = 10,
        num_averaged: int = 100,
    ) -> None:
        super().__init__(spark, folder)
        self.listed = num_listed
        self.averaged = num_averaged
        self._recent = self._table("recent", schemas.TRADES_SCHEMA, self._newest)
        self._totals = self._table(
            "totals",
            "symbol string, exchange string, num_ticks bigint, size double, price double",
            self._added_up,
        )
        self.panel = self._table("panel", self._panel().schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream).where(col("side") == "sell")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._totals.merge(batch.withColumn("num_ticks", lit(1)), batch_id)
            self._recent.merge(batch, batch_id)
        self.panel.replace(self._panel(), batch_id)

    def view(self) -> DataFrame:
        """Return the summary panel as of the latest batch."""
        return self.panel.read()

    def _newest(self, df: DataFrame) -> DataFrame:
        return tail_by(
            df, max(self.listed, self.averaged), ["symbol"], ["seq"], rank="recency"
        )

    def _added_up(self, df: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in ("size", "price")]
        return df.groupBy(*schemas.MARKET_KEY_COLUMNS).agg(
            F.sum("num_ticks").alias("num_ticks"), *max_exprs
        )

    def _panel(self) -> DataFrame:
        def when_in_last_n(count: int, value: Column) -> Column:
            return when(col("recency") <= count, value)

        exchange_counts = sort_array(collect_list(struct("exchange", "num_ticks")))
        totals_df = (
            self._totals.read()
            .groupBy("symbol")
            .agg(
                exchange_counts.alias("exchange_counts"),
                *[F.max(name).alias(f"max_{name}") for name in ("size", "price")],
            )
        )
        last_trade_exprs = {
            f"last_{name}": max_by(name, "seq")
            for name in ("seq", "ts", "price", "size")
        }
        recent_sizes = sort_array(
            collect_list(when_in_last_n(self.listed, struct("seq", "size")))
        )
        notional = F.sum(when_in_last_n(self.averaged, trades.dollars()))
        volume = F.sum(when_in_last_n(self.averaged, col("size")))
        recent_stats_df = (
            self._newest(self._recent.read())
            .groupBy("symbol")
            .agg(
                *[expr.alias(name) for name, expr in last_trade_exprs.items()],
                recent_sizes["size"].alias("last_sizes"),
                try_divide(notional, volume).alias("average_price"),
            )
        )
        return totals_df.join(recent_stats_df, "symbol").select(
            *("symbol", "exchange_counts", *last_trade_exprs),
            *("max_size", "max_price", "last_sizes", "average_price"),
        )


class TradeChangeFeedJob(TradeViewJob, LastNChangelog):
    """Log additions to and removals from each symbol's last ``count`` trades, by arrival order.

    Each update cycle is a tumbling window over the broker timestamp.
    """

    _ARRIVALS = "broker_ts timestamp, seq bigint, symbol string, ts timestamp, price double, size double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        count: int = 5,
        cycle: Duration = "1 second",
        part_span: Duration = "1 hour",
    ) -> None:
        cycle_ts = floor_time("broker_ts", cycle).alias("cycle_ts")
        partition_expr = bin_number("cycle_ts", part_span)
        super().__init__(
            spark,
            folder,
            self._ARRIVALS,
            cycle_ts,
            count,
            ["symbol"],
            part=partition_expr,
        )

    def view(self, added: bool = True, removed: bool = True) -> DataFrame:
        return super().view(added, removed).drop("broker_ts")


class LatencyQuantilesJob(TradeViewJob):
    """Estimate hourly quantiles of trade-to-topic latency for each exchange.

    Spark's state store holds one quantile sketch per exchange and hour. Each batch upserts the
    estimates for the sketches it updated.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        latency_fields = ", ".join(
            f"{name}_us bigint" for name in (*quality.QUANTILES, "max")
        )
        schema = (
            f"exchange string, ts_hour timestamp, num_trades bigint, {latency_fields}"
        )
        self.estimates = self._table(
            "estimates",
            schema,
            lambda df: last_by(df, ["exchange", "ts_hour"], ["num_trades"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return quality.latency_quantiles(super().prepare(stream))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.estimates.has(batch_id):
            force_evaluation(batch)
        self.estimates.merge(batch, batch_id)

    def view(self) -> DataFrame:
        """Return the quantile estimates as of the latest batch."""
        return self.estimates.read()
