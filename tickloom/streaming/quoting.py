"""Streaming as-of joins of trades to quotes that handle arbitrarily late data on either side."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.payloads import filter_valid_messages
from tickloom.functions.times import Duration, bin_number, to_timedelta, floor_time
from tickloom.operators import books, costs
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordering import last_by
from tickloom.sources import wire
from tickloom.streaming.book_views import LiveQuotesJob
from tickloom.streaming.job import BATCH_ID_COLUMN, StreamJob, await_all, add_batch_id
from tickloom.streaming.stitching import StitchedTradesJob
from tickloom.workspace import materialize

_TRADE_COLUMNS = ("seq", "symbol", "ts", "exchange", "side", "size", "price")
_QUOTES_SCHEMA = "seq bigint, symbol string, ts timestamp, " + ", ".join(
    f"{name} double" for name in books.TOP_OF_BOOK_COLUMNS
)
_QUOTED_TRADES_SCHEMA = (
    "seq bigint, symbol string, ts timestamp, exchange string, side string, size double,"
    " price double, quote_ts timestamp, "
) + ", ".join(f"{name} double" for name in books.QUOTE_COLUMNS)


class TradeQuoteJoinJob(StreamJob):
    """Stores each trade with its symbol's prevailing one-second quote in the ``trades`` table.

    Start it with the trade and book streams. Each batch joins and upserts only its own trades and
    the stored trades that its quotes can affect. Trades and quotes are partitioned by
    ``part_span``, and the closing quote per symbol and partition covers any pruned partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, part_span: Duration = "1 hour"
    ) -> None:
        super().__init__(spark, folder)
        self.part_span = part_span
        self._part = bin_number("ts", part_span)
        closing_partition = bin_number("ts", 720 * to_timedelta(part_span))
        schema = f"{_QUOTED_TRADES_SCHEMA}, {BATCH_ID_COLUMN} bigint"
        self.trades = self._table("trades", schema, _get_latest_matches, self._part)
        self._quotes = self._table(
            "quotes", _QUOTES_SCHEMA, self._per_second, self._part
        )
        self._closing = self._table(
            "closing_quotes", _QUOTES_SCHEMA, self._per_part, closing_partition
        )

    def prepare(self, trade_stream: DataFrame, book_stream: DataFrame) -> DataFrame:
        trades = filter_valid_messages(wire.decode_trades(trade_stream)).select(
            *_TRADE_COLUMNS
        )
        top_of_book = books.top_of_book(
            filter_valid_messages(wire.decode_books(book_stream))
        )
        quotes = top_of_book.select(
            *self._quotes.schema.names, lit(True).alias("is_quote")
        )
        return trades.unionByName(quotes, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.trades.has(batch_id):
            return
        batch = materialize(batch)
        trades = batch.where(isnull("is_quote")).select(*_TRADE_COLUMNS)
        quotes = batch.where("is_quote")
        self._quotes.merge(quotes, batch_id)
        self._closing.merge(quotes, batch_id)

        if self.trades.version() is None:
            candidate_quotes = self._quotes.read()
        else:
            trades = materialize(trades.unionByName(self._affected_by(quotes)))
            candidate_quotes = self._quotes_for(trades)
        self.trades.merge(
            add_batch_id(
                costs.with_prevailing_quote(trades, candidate_quotes), batch_id
            ),
            batch_id,
        )

    def view(self) -> DataFrame:
        """The quoted trades as they stand."""
        return self.trades.read().drop(BATCH_ID_COLUMN)

    def _affected_by(self, quotes: DataFrame) -> DataFrame:
        """Return stored trades in or after a new quote's second, unless joined to a later quote."""
        time_ranges = _spans(quotes)
        stored_trades = self.trades.read(self._parts_reached_by(quotes))
        earliest_micros = time_ranges.agg(
            unix_micros(floor_time(F.min("since"), "1 second"))
        ).first()[0]
        stored_trades = stored_trades.where(
            col("ts") >= timestamp_micros(lit(earliest_micros).cast("bigint"))
        )
        return (
            join_lookup(stored_trades, time_ranges, ["symbol"])
            .where(col("ts") >= floor_time("since", "1 second"))
            .where(isnull("quote_ts") | (col("quote_ts") <= col("until")))
            .select(*_TRADE_COLUMNS)
        )

    def _quotes_for(self, trades: DataFrame) -> DataFrame:
        """Return the quotes in the time range of each symbol's trades, plus the preceding quote."""
        stored_quotes = self._quotes.read(self.trades.parts_of(trades)).unionByName(
            self._closing.read()
        )
        quotes = join_lookup(stored_quotes, _spans(trades), ["symbol"])
        preceding_quotes = last_by(quotes.where(col("ts") < col("since")), ["symbol"])
        return preceding_quotes.unionByName(
            quotes.where(col("ts").between(col("since"), col("until")))
        )

    def _per_second(self, quotes: DataFrame) -> DataFrame:
        return books.sample(quotes, ["symbol"])

    def _per_part(self, quotes: DataFrame) -> DataFrame:
        return books.sample(quotes, ["symbol"], self.part_span)

    def _parts_reached_by(self, quotes: DataFrame) -> list[int]:
        """Return the stored trade partitions that the new quotes can affect.

        These range from each quote's partition through the next one with a quote for its symbol.
        """
        partitions = self.trades.parts()
        key_columns = ["symbol", self._part.alias("part")]
        next_partition = lead("part", default=max(partitions, default=0))
        ranges = (
            self._closing.read()
            .select(*key_columns)
            .withColumn(
                "until",
                next_partition.over(Window.partitionBy("symbol").orderBy("part")),
            )
            .join(quotes.select(*key_columns).distinct(), ["symbol", "part"])
            .groupBy("part")
            .agg(F.max("until"))
            .collect()
        )
        return [
            partition
            for partition in partitions
            if any(first <= partition <= last for first, last in ranges)
        ]


def _get_latest_matches(trades: DataFrame) -> DataFrame:
    # Including ts in the deduplication key lets filters on it be pushed down to the file scan.
    return last_by(trades, ["seq", "ts"], [BATCH_ID_COLUMN])


def _spans(df: DataFrame) -> DataFrame:
    bounds = F.min("ts").alias("since"), F.max("ts").alias("until")
    return materialize(df.groupBy("symbol").agg(*bounds))


@dataclass(frozen=True)
class TradesAndQuotesView:
    """Joins each stitched trade to its prevailing quote from the rolling day of quotes.

    Both sides are bounded and evict rows over time, so they are joined at read time. A trade whose
    quote has been overwritten therefore gets the correct one without tracking any extra state.
    """

    trades: StitchedTradesJob
    quotes: LiveQuotesJob

    def start(
        self,
        trade_stream: DataFrame,
        book_stream: DataFrame,
        every: Duration | None = "1 second",
    ) -> list[StreamingQuery]:
        """Run both jobs concurrently."""
        return [
            self.trades.start(trade_stream, every=every),
            self.quotes.start(book_stream, every=every),
        ]

    def catch_up(self, trade_stream: DataFrame, book_stream: DataFrame) -> Self:
        """Process all available input from both streams, then stop."""
        await_all(*self.start(trade_stream, book_stream, every=None))
        return self

    def view(self) -> DataFrame:
        """Return the current trades joined to their prevailing quotes."""
        return costs.with_prevailing_quote(
            self.trades.view().drop("trade_id"), self.quotes.view()
        )
