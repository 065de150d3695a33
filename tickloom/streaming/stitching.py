"""A unified trades view that combines stored history with the live stream."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros, when

from tickloom import schemas
from tickloom.functions.payloads import filter_valid_messages
from tickloom.functions.times import Duration, Instant
from tickloom.operators import trades
from tickloom.operators.ordering import last_by, tail_by
from tickloom.sources import wire
from tickloom.streaming.job import (
    BATCH_ID_COLUMN,
    StreamJob,
    newest_per_symbol,
    add_batch_id,
)
from tickloom.workspace import cached

SummaryFunction = Callable[[DataFrame], DataFrame]


class StitchedTradesJob(StreamJob):
    """Combine recent historical trades with the latest live trades for each symbol.

    History covers the range from ``lookback`` before ``start_time`` up to the cutoff, the earliest
    timestamp of any live trade. The cutoff is committed with the live rows, so evicting them does
    not change it. Each function in ``summaries`` maps a symbol's rows in the view to one or more
    rows for the same symbol. Each batch recomputes and stores the summaries for the symbols it
    contains, or for all symbols if the cutoff changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        start_time: Instant | None = None,
        lookback: Duration = "60 minutes",
        rows_per_symbol: int = 5000,
        summaries: Mapping[str, SummaryFunction] | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.history = trades.recent(history, lookback, start_time)
        self.rows_per_symbol = rows_per_symbol
        self.live = self._table("live", schemas.TRADES_SCHEMA, self._newest)
        self._summaries = {}
        for name, summary_fn in (summaries or {}).items():
            schema = add_batch_id(summary_fn(self.view()), 0).schema
            table = self._table(f"summaries/{name}", schema, newest_per_symbol)
            self._summaries[name] = summary_fn, table

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_messages(wire.decode_trades(stream)).select(
            *schemas.TRADE_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            cutoff_micros = least(
                F.min(unix_micros("ts")), lit(self.live.notes().get("cut"))
            )
            metadata = {"cut": batch.agg(cutoff_micros).first()[0]}
            self.live.merge(batch, batch_id, metadata)
            for summary_fn, table in self._summaries.values():
                if table.notes() == metadata:
                    affected_df = self.view().join(
                        batch.select("symbol").distinct(), "symbol", "semi"
                    )
                    table.merge(
                        add_batch_id(summary_fn(affected_df), batch_id),
                        batch_id,
                        metadata,
                    )
                else:
                    table.replace(
                        add_batch_id(summary_fn(self.view()), batch_id),
                        batch_id,
                        metadata,
                    )

    def view(self) -> DataFrame:
        """Return the current stitched trades; ``is_db`` is 1 for historical rows, 0 for live."""
        live_df, metadata = self.live.read_with_notes()
        cutoff_ts = timestamp_micros(lit(metadata.get("cut")).cast("bigint"))
        return trades.stitch(self.history, live_df, cutoff_ts)

    def summary(self, name: str) -> DataFrame:
        """Return the named summary as of the latest batch."""
        summary_fn, table = self._summaries[name]
        return (
            summary_fn(self.view())
            if table.version() is None
            else table.read().drop(BATCH_ID_COLUMN)
        )

    def dashboard(self, symbol_input: str) -> DataFrame:
        """Return the rows of the 'last', 'filtered' and 'stored' dashboard panels.

        'last' holds the latest trade per symbol. 'filtered' and 'stored' hold the selected symbol's
        stitched and historical trades, respectively. Only persisted tables are read, so selecting
        another symbol does not re-read the topic.
        """
        stitched_df = self.view()

        def build_panel(name: str, df: DataFrame) -> DataFrame:
            return df.select(lit(name).alias("panel"), *schemas.TRADE_COLUMNS).drop(
                "trade_id"
            )

        return (
            build_panel("last", last_by(stitched_df, ["symbol"]))
            .unionByName(
                build_panel(
                    "filtered",
                    trades.filter_by_user_input(stitched_df, symbol=symbol_input),
                )
            )
            .unionByName(
                build_panel(
                    "stored",
                    trades.filter_by_user_input(self.history, symbol=symbol_input),
                )
            )
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return tail_by(df, self.rows_per_symbol, ["symbol"], ["seq"])


def last_arrivals(stitched: DataFrame) -> DataFrame:
    """Return the last row per symbol, ordering history by timestamp, then live rows by offset."""
    df = stitched.withColumn("stored_ts", when(col("is_db") == 1, col("ts")))
    latest_df = last_by(df, ["symbol"], ["-is_db", "stored_ts", "seq"])
    return latest_df.drop("stored_ts").orderBy("symbol")
