"""Normalization and replay of captured exchange messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.payloads import filter_valid_messages
from tickloom.operators import feeds, level_book, order_book
from tickloom.plans.settings import EXCHANGE
from tickloom.sources import wire
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

# Columns required by the sequence check.
_HEADER = ("seq", "symbol", "sequence", "is_snapshot")


def _depth_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feeds.valid_depth_messages(read_table(spark, sf_dir, "feed_messages"))


def _order_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_valid_messages(
        order_book.decode_orders(read_table(spark, sf_dir, "order_messages"))
    )


def instrument_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the exchange's instrument catalog, reporting and dropping malformed product IDs.

    Each ``BASE-QUOTE`` ID yields one spot instrument with its base asset, quote asset and exact
    decimal tick size. Duplicate IDs resolve to the latest entry, even if its tick size is
    unparsable and therefore null.
    """
    products_df = read_table(spark, sf_dir, "products")
    feeds.report(feeds.malformed_products(products_df), "id", "malformed product ids")
    return feeds.instrument_catalog(products_df)


def route_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each raw message to a handler and report unknown message types.

    The output covers every message the exchange sent, which helps detect protocol changes. Routing
    uses only the top-level type; each handler validates its own required fields. A payload that is
    not a single JSON object is routed to 'unparsable'.
    """
    routed_df = materialize(feeds.route(read_table(spark, sf_dir, "feed_messages")))
    feeds.report(
        routed_df.where(col("route") == "unknown"), "msg_type", "unknown message types"
    )
    return routed_df


def normalize_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize ticker messages into best bid and ask records.

    Only valid tickers for listed products are kept. A missing or invalid event time falls back to
    the receipt time, so the output contains no nulls.
    """
    messages_df = read_table(spark, sf_dir, "feed_messages")
    return feeds.decode_listed_tickers(
        messages_df, read_table(spark, sf_dir, "products"), EXCHANGE
    )


def split_nested_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each nested snapshot into a bid row and an ask row.

    Each row holds the side's prices and quantities as parallel arrays in their original order. A
    snapshot is dropped entirely if any entry is unparsable.
    """
    snapshots_df = wire.decode_nested_books(read_table(spark, sf_dir, "nested_books"))
    return feeds.split_sides(filter_valid_messages(snapshots_df))


def rebuild_l2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each product's L2 (price-level) order book as of the end of the log.

    Recovers market state from captured messages by applying all subsequent updates to the latest
    snapshot in arrival order. Products without a snapshot are omitted. All levels are tracked, but
    only the top 2,000 per side are returned.
    """
    return level_book.final_books(_depth_messages(spark, sf_dir))


def l2_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price-level changes that were applied to the L2 books.

    Filters out updates before a product's first snapshot, negative sizes and deletes of nonexistent
    levels. ``change_no`` is the position of the change within its message.
    """
    return level_book.effective_changes(_depth_messages(spark, sf_dir))


def ticker_book_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each ticker with the best bid and ask of the book rebuilt up to that message.

    Exchange tickers are an independent reference: if ``agrees`` is false, updates were lost or the
    replay is incorrect. Book prices are null before the product's first snapshot and for an empty
    side.
    """
    tickers_df = feeds.valid_ticker_messages(read_table(spark, sf_dir, "feed_messages"))
    return level_book.check_tickers(_depth_messages(spark, sf_dir), tickers_df)


def check_sequence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each L3 (order-by-order) message as accepted, stale, gap or discarded.

    A single lost message would permanently corrupt a book, so only 'accepted' messages may be
    applied. A snapshot resets the product's sequence counter, and ``expected`` is the next expected
    sequence number. After a gap, no message is accepted until the next snapshot, even if the
    missing message arrives late.
    """
    headers_df = _order_messages(spark, sf_dir).select(*_HEADER)
    return order_book.check_sequence(materialize(headers_df)).drop(
        "is_snapshot", "epoch"
    )


def sequence_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sequence gap in the L3 feed and how long the product was out of sync.

    Measures feed reliability and snapshot recovery time. Each row has the ``expected`` and
    ``received`` sequence numbers, the count of subsequently discarded messages, and the time until
    the next snapshot (null if none arrived).
    """
    headers_df = _order_messages(spark, sf_dir).select(*_HEADER, "receipt_ts")
    return order_book.outages(order_book.check_sequence(materialize(headers_df)))


def rebuild_l3(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each product's resting orders as of the end of the log.

    Starting from the latest snapshot, accepted messages open, reduce, resize and remove orders. If
    a sequence gap follows that snapshot, the product keeps its orders as of the gap and ``in_sync``
    is false to mark them as stale.
    """
    orders_df = order_book.final_books(_order_messages(spark, sf_dir))
    return orders_df.withColumn("size", col("size").cast("double"))


def order_book_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the final L3 books into price levels with an order count per level.

    ``num_orders`` distinguishes one large order from many small ones, which the L2 feed cannot.
    Sizes are summed as exact decimals, zero-size orders are excluded, and there is no depth limit.
    """
    return order_book.aggregate_price_levels(
        order_book.final_books(_order_messages(spark, sf_dir))
    )


def enrich_order_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each trade in the L3 feed with the taker's order type.

    Separates market order flow from aggressive limit order flow. Only messages that pass the
    sequence check are used. The type is null if the taker order was received before the last
    snapshot or was already done.
    """
    messages_df = materialize(_order_messages(spark, sf_dir).drop("entries"))
    return order_book.trades_with_order_type(
        materialize(order_book.check_sequence(messages_df))
    )


def order_lifecycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the type, fills, outcome and lifetime of each received order.

    Used to analyze fill rates and cancellation behavior. Each valid message is counted once,
    whether or not its product was in sync. ``done_reason`` and ``lifetime_us`` are null for orders
    that are still open.
    """
    return order_book.lifecycles(_order_messages(spark, sf_dir))
