"""Feed handlers that decode raw exchange messages and publish them to downstream topics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from tickloom import schemas
from tickloom.functions.payloads import broken, filter_valid_messages
from tickloom.operators import feeds, level_book, order_book
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordering import last_by
from tickloom.sources import wire
from tickloom.sources.logs import Topic
from tickloom.streaming.job import (
    BATCH_ID_COLUMN,
    StreamJob,
    newest_per_symbol,
    add_batch_id,
)
from tickloom.workspace import cached, materialize


class FeedHandler(StreamJob):
    """Publishes to a topic and routes invalid messages to the ``rejected`` dead-letter log."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self.rejected = self._log(
            "rejected",
            "seq bigint, receipt_ts timestamp, reason string, payload string",
        )

    def _sort_out(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        self.rejected.append_if_any(broken(decoded, "receipt_ts"), batch_id)
        return filter_valid_messages(decoded)


class TradeFeedHandler(FeedHandler):
    """Publishes one trade per match of a listed product, optionally filtered to ``symbols``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        exchange: str,
        products: DataFrame,
        symbols: Sequence[str] | None = None,
    ) -> None:
        super().__init__(spark, folder, topic)
        self.exchange = exchange
        self.products = products
        self.symbols = symbols

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feeds.decode_matches(stream, self.exchange)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            trades = feeds.filter_subscribed(
                self._sort_out(batch, batch_id), self.products, self.symbols
            )
            self.topic.publish(wire.encode_trades(trades), batch_id)


class BookFeedHandler(FeedHandler):
    """Publishes a snapshot of a product's price-level book, up to ``depth``, after every message.

    Each batch replays and stores books only for the products that appear in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        exchange: str,
        products: DataFrame,
        symbols: Sequence[str] | None = None,
        depth: int = level_book.BOOK_DEPTH,
    ) -> None:
        super().__init__(spark, folder, topic)
        self.exchange = exchange
        self.products = products
        self.symbols = symbols
        self.depth = depth
        self.books = self._table(
            "books",
            f"{level_book.CHECKPOINT_SCHEMA}, {BATCH_ID_COLUMN} bigint",
            newest_per_symbol,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feeds.decode_depth(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.books.has(batch_id):
            return
        messages = self._sort_out(materialize(batch), batch_id)
        messages = feeds.filter_subscribed(messages, self.products, self.symbols)
        if self.books.version() is not None:
            affected_books = self.books.read().join(
                messages.select("symbol").distinct(), "symbol", "semi"
            )
            checkpoints = materialize(affected_books.drop(BATCH_ID_COLUMN))
            _validate_batch_order(
                messages, checkpoints.withColumnRenamed("seq", "last_seq")
            )
            messages = messages.unionByName(checkpoints, allowMissingColumns=True)
        books = level_book.replay_books(messages, self.depth).where(
            isnotnull("bid_json")
        )
        books = books.withColumn("exchange", lit(self.exchange))
        self.topic.publish(wire.encode_books(books), batch_id)
        self.books.merge(
            add_batch_id(level_book.build_checkpoints(messages), batch_id), batch_id
        )


class OrderFeedHandler(FeedHandler):
    """Publishes every edit to a resting order and logs sequence gaps per product.

    Each batch loads and upserts only the orders that its messages reference.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: Topic) -> None:
        super().__init__(spark, folder, topic)
        self.gaps = self._log(
            "gaps", "seq bigint, symbol string, expected bigint, received bigint"
        )
        self.positions = self._table("positions", order_book.POSITION_SCHEMA)
        self.orders = self._table(
            "orders",
            f"{order_book.RESTING_ORDER_SCHEMA}, removed boolean, {BATCH_ID_COLUMN} bigint",
            combine=lambda df: last_by(df, order_book.ORDER, [BATCH_ID_COLUMN]),
            prune=self._resting,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return order_book.decode_orders(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.orders.has(batch_id):
            return
        messages = self._sort_out(materialize(batch), batch_id)
        positions = self.positions.read(before=batch_id)
        if self.orders.version() is not None:
            _validate_batch_order(messages, positions)
        checked = materialize(order_book.check_sequence(messages, positions))
        self.gaps.append(order_book.gaps(checked), batch_id)
        self.positions.replace(order_book.final_positions(checked), batch_id)
        order_keys = checked.select(*order_book.ORDER).distinct()
        resting_orders = materialize(
            self.orders.read().join(order_keys, order_keys.columns, "semi")
        )
        updates = materialize(
            order_book.order_updates(
                checked, resting_orders.drop("removed", BATCH_ID_COLUMN)
            )
        )
        self.topic.publish(wire.encode_order_edits(order_book.edits(updates)), batch_id)
        self.orders.merge(
            add_batch_id(order_book.latest_order_updates(updates), batch_id), batch_id
        )

    def _resting(self, orders: DataFrame) -> DataFrame:
        """Filter out orders that were removed, or superseded by a snapshot in a committed batch."""
        committed_positions = self.positions.read(
            before=(self.orders.version() or 0) + 1
        )
        epochs = committed_positions.select("symbol", col("epoch").alias("current"))
        joined = join_lookup(orders.where(~col("removed")), epochs, ["symbol"], "left")
        return joined.where(col("epoch") >= coalesce("current", "epoch"))


class LatestBookFeedHandler(StreamJob):
    """Consumes a stream of stored books and publishes each market's latest book on change."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self.latest = self._table(
            "latest",
            schemas.BOOKS_SCHEMA,
            lambda books: last_by(books, schemas.MARKET_KEY_COLUMNS),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.latest.merge(batch, batch_id)
        join_keys = [*schemas.MARKET_KEY_COLUMNS, *schemas.TIME_ORDER_COLUMNS]
        changed = self.latest.read().join(
            self.latest.read(before=batch_id), join_keys, "left_anti"
        )
        self.topic.publish(wire.encode_latest_books(changed), batch_id)


class TopicRelay(StreamJob):
    """Forwards a topic's valid messages unchanged, preserving arrival order per symbol.

    ``decode`` is the topic's decoder from ``wire``. Invalid messages go to the ``rejected`` log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        decode: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self.decode = decode
        self.rejected = self._log("rejected", schemas.REJECTED_SCHEMA)
        self._sent = self._table(
            "sent",
            "symbol string, last_seq bigint",
            lambda df: df.groupBy("symbol").agg(F.max("last_seq").alias("last_seq")),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = self.decode(stream.withColumn("original", col("payload")))
        return decoded.select(
            "seq", "broker_ts", "symbol", "reason", col("original").alias("payload")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._sent.has(batch_id):
            return
        with cached(batch):
            messages = batch.where(isnull("reason"))
            _validate_batch_order(messages, self._sent.read())
            self.rejected.append_if_any(broken(batch, "broker_ts"), batch_id)
            self.topic.publish(messages, batch_id)
            self._sent.merge(messages.withColumnRenamed("seq", "last_seq"), batch_id)


def _validate_batch_order(messages: DataFrame, state: DataFrame) -> None:
    """Raise if a product's batches arrive out of order, which would otherwise corrupt its book."""
    first_seqs = messages.groupBy("symbol").agg(F.min("seq").alias("seq"))
    last_seqs = state.groupBy("symbol").agg(F.max("last_seq").alias("last_seq"))
    if (
        violation := first_seqs.join(last_seqs, "symbol")
        .where(col("seq") <= col("last_seq"))
        .first()
    ):
        raise ValueError(
            f"message {violation.seq} of {violation.symbol} came in a later batch than {violation.last_seq}"
        )
