"""Periodically refreshed batch queries for dashboard panels over a growing history table."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tickloom import schemas
from tickloom.functions.times import EPOCH, MICROSECOND
from tickloom.operators.trades import latest_ticks
from tickloom.streaming.job import StreamJob


class PollingQueryJob(StreamJob):
    """Reruns ``query`` on every trigger and overwrites the ``result`` table with its output.

    Start it without an input stream. Each overwrite is atomic for readers. If ``schema`` is
    omitted, the query is built once up front to infer it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        query: Callable[[], DataFrame],
        schema: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.query = query
        self.result = self._table("result", schema or query().schema)

    def prepare(self) -> DataFrame:
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        return rate_reader.options(rowsPerBatch=1, numPartitions=1).load()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.refresh()

    def refresh(self) -> None:
        """Run the query immediately and overwrite the result."""
        self.result.replace(self.query(), (self.result.version() or 0) + 1)

    def view(self) -> DataFrame:
        """Return the result of the latest run."""
        return self.result.read()


class LatestTicksJob(PollingQueryJob):
    """Polls a history table for the latest ``count`` trades of the given symbols.

    Like ``HistoryTable.read``, ``read_history`` returns the trades since a timestamp, or all trades
    for None. A refresh reads back only to the oldest tick in the current result, so its cost does
    not grow with the history. It falls back to a full scan only if that returns too few trades,
    which can happen after a compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_history: Callable[[datetime | None], DataFrame],
        symbols: Sequence[str],
        count: int = 1000,
    ) -> None:
        super().__init__(
            spark, folder, self._newest, f"row_no bigint, {schemas.TRADES_SCHEMA}"
        )
        self.read_history = read_history
        self.symbols = symbols
        self.count = count

    def _newest(self) -> DataFrame:
        if (oldest_ts := self._oldest_on_show()) is not None:
            recent_trades = self.read_history(oldest_ts).where(
                col("symbol").isin(*self.symbols)
            )
            if recent_trades.count() >= self.count:
                return latest_ticks(recent_trades, self.symbols, self.count)
        return latest_ticks(self.read_history(None), self.symbols, self.count)

    def _oldest_on_show(self) -> datetime | None:
        first_row = (
            self.view().where(col("row_no") == 1).select(unix_micros("ts")).first()
        )
        return None if first_row is None else EPOCH + first_row[0] * MICROSECOND
