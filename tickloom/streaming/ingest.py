"""Consumers that ingest the trade and book topics into tables."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import ceil
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.payloads import broken, filter_valid_messages
from tickloom.functions.times import (
    EPOCH,
    Duration,
    bin_number,
    floor_time,
    instant,
    micros_between,
)
from tickloom.operators import books, candles
from tickloom.operators.trades import StoredOffsets
from tickloom.sources import wire
from tickloom.sources.history import BookHistory, HistoryTable, TradeHistory
from tickloom.sources.logs import FolderTopic
from tickloom.streaming.job import BATCH_ID_COLUMN, StreamJob, add_batch_id
from tickloom.streaming.publishing import BookFeedHandler, FeedHandler, TradeFeedHandler
from tickloom.workspace import cached, materialize

# How often a book ingest job with a retention period checks for expired books.
EXPIRY_INTERVAL = timedelta(minutes=5)

# Target payload bytes for each task to decode, cache and sort when a backlog is repartitioned.
TASK_TEXT_BYTES = 32 << 20

_RUN_MESSAGES = 128
_BEFORE_ANY_BATCH = -1


def _rebalance_by_payload_size(messages: DataFrame) -> DataFrame:
    """Repartition the messages if any partition's payload size far exceeds the target.

    Spark sizes tasks by compressed bytes, and consecutive books of a market compress extremely
    well. Messages are shuffled in contiguous runs to preserve that compression in both the shuffle
    and the history table.
    """
    bytes_per_partition = messages.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("payload"))
    )
    sizes = [size or 0 for _, size in bytes_per_partition.collect()]
    if max(sizes, default=0) <= 2 * TASK_TEXT_BYTES:
        return messages
    num_partitions = max(ceil(sum(sizes) / TASK_TEXT_BYTES), len(sizes))
    with_run_ids = messages.withColumn(
        "_run", floor(monotonically_increasing_id() / _RUN_MESSAGES)
    )
    # Materialize so that run IDs stay stable even if a retried task reads rows in a different order.
    return materialize(with_run_ids).repartition(num_partitions, "_run").drop("_run")


class IngestJob(StreamJob):
    """Appends a topic's valid messages to a history table and its invalid ones to ``rejected``.

    ``views`` are additional consumers of the same topic. Instead of running their own queries, they
    receive each batch's valid rows from this job, so each message is parsed only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: HistoryTable,
        views: Sequence[StreamJob],
    ) -> None:
        super().__init__(spark, folder)
        self.history = history
        self.views = views
        self.rejected = self._log("rejected", schemas.REJECTED_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID is persisted in the checkpoint, so it uniquely identifies this writer.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        consumed_ts = lit(instant())
        with cached(self._decode(_rebalance_by_payload_size(batch))) as decoded:
            self.history.append(
                self._to_store(filter_valid_messages(decoded)), query_id, batch_id
            )
            self.rejected.append_if_any(broken(decoded, "broker_ts"), batch_id)
            for view in self.views:
                view.apply(
                    filter_valid_messages(decoded).withColumn("taken_ts", consumed_ts),
                    batch_id,
                )

    @abstractmethod
    def _decode(self, messages: DataFrame) -> DataFrame:
        """Decode the messages with the topic's decoder from ``wire``."""

    def _to_store(self, rows: DataFrame) -> DataFrame:
        return rows


class TradeIngestJob(IngestJob):
    """Stores each trade with its offset, skipping offsets present in ``already_stored``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        views: Sequence[StreamJob] = (),
        already_stored: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder, TradeHistory(spark, table), views)
        self._stored = None if already_stored is None else StoredOffsets(already_stored)

    def _decode(self, messages: DataFrame) -> DataFrame:
        return wire.decode_trades(messages)

    def _to_store(self, rows: DataFrame) -> DataFrame:
        return rows if self._stored is None else self._stored.only_new(rows)


class BookIngestJob(IngestJob):
    """Stores each book snapshot with its offset, expiring those older than ``lifetime`` if set."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        views: Sequence[StreamJob] = (),
        lifetime: Duration | None = None,
    ) -> None:
        super().__init__(spark, folder, BookHistory(spark, table), views)
        self.lifetime = lifetime
        self._last_expiry = EPOCH

    def _decode(self, messages: DataFrame) -> DataFrame:
        return wire.decode_books(messages)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        now = instant()
        if self.lifetime is not None and now - self._last_expiry >= EXPIRY_INTERVAL:
            self.history.expire(now, self.lifetime)
            self._last_expiry = now
        super().apply(batch, batch_id)


class CandleJob(StreamJob):
    """Incrementally updates candles from the trade topic, including arbitrarily late trades.

    If ``history`` is given, the table is first backfilled from those trades, and offsets already in
    the history are skipped when consuming the topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: Duration = "1 minute",
        history: DataFrame | None = None,
        part_span: Duration = "6 hours",
    ) -> None:
        super().__init__(spark, folder)
        self.width = width
        self.history = history
        self._stored = None if history is None else StoredOffsets(history)
        self.partials = self._table(
            "candles",
            candles.PARTIAL_CANDLE_SCHEMA,
            lambda partials: candles.merge_partials(partials, width),
            bin_number("ts_bin", part_span),
        )

    def backfill(self) -> Self:
        """Backfill the table from the history if it has no commits. Also called by ``start``."""
        if self.history is not None and self.partials.version() is None:
            history_partials = candles.partial_candles(self.history, self.width)
            self.partials.replace(history_partials, _BEFORE_ANY_BATCH)
        return self

    def start(
        self, *streams: DataFrame, every: Duration | None = "1 second"
    ) -> StreamingQuery:
        self.backfill()
        return super().start(*streams, every=every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_messages(wire.decode_trades(stream)).select(
            *schemas.TRADE_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._stored is None:
            self._merge(batch, batch_id)
        else:
            with cached(batch):
                self._merge(self._stored.only_new(batch), batch_id)

    def view(self) -> DataFrame:
        """Return the current candles."""
        return candles.finalize_candles(self.partials.read())

    def _merge(self, trades: DataFrame, batch_id: int) -> None:
        self.partials.merge(candles.preaggregate_candles(trades, self.width), batch_id)


class BookSamplingJob(StreamJob):
    """Downsamples to the last book per market and second, including late-arriving books."""

    def __init__(
        self, spark: SparkSession, folder: str, part_span: Duration = "1 hour"
    ) -> None:
        super().__init__(spark, folder)
        schema = f"{schemas.BOOKS_SCHEMA}, ts_bin timestamp"
        self.samples = self._table(
            "samples", schema, books.sample, bin_number("ts_bin", part_span)
        )

    def backfill(self, stored_books: DataFrame) -> Self:
        """Backfill the table from stored books if it has no commits."""
        if self.samples.version() is None:
            self.samples.replace(books.sample(stored_books), _BEFORE_ANY_BATCH)
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_messages(wire.decode_books(stream)).select(
            *schemas.BOOK_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        binned = batch.withColumn("ts_bin", floor_time("ts", "1 second"))
        self.samples.merge(binned, batch_id)

    def view(self) -> DataFrame:
        """Return the current samples."""
        return self.samples.read().select(
            *schemas.MARKET_KEY_COLUMNS, "ts_bin", "seq", "ts", "bid", "ask"
        )


def read_summary_tables(
    spark: SparkSession, candle_folder: str | None, sample_folder: str | None
) -> dict[str, DataFrame]:
    """Return the fully merged summary tables in these job folders, keyed by SQL table name."""
    tables = {}
    if candle_folder:
        partials = CandleJob(spark, candle_folder).partials.read()
        tables["candles"] = candles.finalize_candles(partials, "notional")
    if sample_folder:
        tables["book_samples"] = BookSamplingJob(spark, sample_folder).view()
    return tables


class FlushLatencyJob(StreamJob):
    """Logs how long each batch took to become readable. Use it as an ingest job's last view.

    ``flush_us`` is measured from when the batch was consumed from the topic, and ``max_age_us``
    from when the broker received its oldest message. Both end once the batch has been written to
    the history table and all preceding views.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.flushes = self._log(
            "flushes",
            f"{BATCH_ID_COLUMN} bigint, num_rows bigint, first_seq bigint, last_seq bigint,"
            " flushed_ts timestamp, flush_us bigint, max_age_us bigint",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        now = lit(instant())
        metrics = batch.agg(
            count("*").alias("num_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            now.alias("flushed_ts"),
            micros_between(F.min("taken_ts"), now).alias("flush_us"),
            micros_between(F.min("broker_ts"), now).alias("max_age_us"),
        )
        self.flushes.append(
            add_batch_id(metrics.where(col("num_rows") > 0), batch_id), batch_id
        )

    def view(self) -> DataFrame:
        """Return one row of latency metrics per batch that contained a valid message."""
        return self.flushes.read()


class StreamCopyJob(StreamJob):
    """Copies each row of any stream, such as a file source, to an append log exactly once."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        super().__init__(spark, folder)
        self.taken = self._log("taken", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.taken.append(batch, batch_id)

    def view(self) -> DataFrame:
        """Return all rows copied so far."""
        return self.taken.read()


@dataclass(frozen=True)
class FeedPipeline:
    """A feed handler and the two consumers of its topic: the history and summary table jobs."""

    feed: FeedHandler
    ingest: IngestJob
    summary: CandleJob | BookSamplingJob

    def start(
        self, messages: DataFrame, every: Duration = "1 second"
    ) -> list[StreamingQuery]:
        """Run the feed handler and its consumers concurrently."""
        return [
            self.feed.start(messages, every=every),
            self.ingest.start(self.feed.topic.stream(), every=every),
        ]

    def catch_up(self, messages: DataFrame) -> Self:
        """Process all available messages through every stage, then stop."""
        self.feed.catch_up(messages)
        self.ingest.catch_up(self.feed.topic.stream())
        return self


def trade_path(
    spark: SparkSession,
    folder: str,
    table: str,
    exchange: str,
    products: DataFrame,
    symbols: Sequence[str] | None = None,
) -> FeedPipeline:
    """Build the pipeline from raw messages to the trade topic, history and one-minute candles."""
    topic = FolderTopic(spark, f"{folder}/topic")
    feed = TradeFeedHandler(spark, f"{folder}/feed", topic, exchange, products, symbols)
    summary = CandleJob(spark, f"{folder}/candles")
    return FeedPipeline(
        feed, TradeIngestJob(spark, f"{folder}/ingest", table, [summary]), summary
    )


def book_path(
    spark: SparkSession,
    folder: str,
    table: str,
    exchange: str,
    products: DataFrame,
    symbols: Sequence[str] | None = None,
    lifetime: Duration | None = None,
) -> FeedPipeline:
    """Build the pipeline from raw messages to the book topic, history and one-second samples.

    ``lifetime`` sets the retention period of the history table. Samples never expire.
    """
    topic = FolderTopic(spark, f"{folder}/topic")
    feed = BookFeedHandler(spark, f"{folder}/feed", topic, exchange, products, symbols)
    summary = BookSamplingJob(spark, f"{folder}/samples")
    ingest = BookIngestJob(spark, f"{folder}/ingest", table, [summary], lifetime)
    return FeedPipeline(feed, ingest, summary)
