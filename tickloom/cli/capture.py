"""Commands that publish exchange messages to topics and ingest them into the history tables."""

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.cli.options import SCHEDULE_OPTIONS, Call, CommandRegistry
from tickloom.sources import wire
from tickloom.sources.files import PartitionedParquetTable, load_parquet
from tickloom.sources.logs import open_topic
from tickloom.sources.tables import read_parquet_stream
from tickloom.streaming import ingest, publishing
from tickloom.streaming.job import await_all

commands = CommandRegistry()

_SUBSCRIPTION_OPTIONS = ("--source", "--exchange", "--products", "--only")


def _load_subscription(call: Call) -> tuple[str, DataFrame, list[str] | None]:
    return (
        call.exchange,
        load_parquet(call.spark, call.products, schemas.PRODUCTS_SCHEMA),
        call.only,
    )


def _stream_raw_messages(call: Call) -> DataFrame:
    return read_parquet_stream(call.spark, call.source, schemas.FEED_MESSAGES_SCHEMA)


def _get_history_table_name(call: Call) -> str:
    if call.expire_after and call.channel != "books":
        raise SystemExit("only books expire")
    return f"{call.database}.{call.channel}"


@commands.taking(
    "channel", *_SUBSCRIPTION_OPTIONS, "--database", "--expire-after", *SCHEDULE_OPTIONS
)
def capture(call: Call) -> None:
    """Run the full pipeline: raw messages to topic, history table and candles or book samples."""
    pipeline_args = (
        call.spark,
        call.folder,
        _get_history_table_name(call),
        *_load_subscription(call),
    )
    if call.channel == "trades":
        pipeline = ingest.trade_path(*pipeline_args)
    else:
        pipeline = ingest.book_path(*pipeline_args, lifetime=call.expire_after)
    if call.once:
        pipeline.catch_up(_stream_raw_messages(call))
    else:
        await_all(*pipeline.start(_stream_raw_messages(call), call.every))


@commands.taking(*_SUBSCRIPTION_OPTIONS, "--topic", *SCHEDULE_OPTIONS)
def publish_trades(call: Call) -> None:
    """Publish an exchange's match messages as trades."""
    topic = open_topic(call.spark, call.topic)
    handler = publishing.TradeFeedHandler(
        call.spark, call.folder, topic, *_load_subscription(call)
    )
    call.run(handler, _stream_raw_messages(call))


@commands.taking(*_SUBSCRIPTION_OPTIONS, "--topic", "--depth", *SCHEDULE_OPTIONS)
def publish_books(call: Call) -> None:
    """Rebuild price-level (L2) order books and publish a snapshot after every message."""
    topic = open_topic(call.spark, call.topic)
    handler = publishing.BookFeedHandler(
        call.spark, call.folder, topic, *_load_subscription(call), call.depth
    )
    call.run(handler, _stream_raw_messages(call))


@commands.taking("--source", "--topic", *SCHEDULE_OPTIONS)
def publish_orders(call: Call) -> None:
    """Rebuild order-by-order (L3) books and publish every update."""
    handler = publishing.OrderFeedHandler(
        call.spark, call.folder, open_topic(call.spark, call.topic)
    )
    call.run(
        handler,
        read_parquet_stream(call.spark, call.source, schemas.ORDER_MESSAGES_SCHEMA),
    )


@commands.taking("--database", "--topic", *SCHEDULE_OPTIONS)
def publish_latest_books(call: Call) -> None:
    """Stream the book history table and publish each market's latest book when it changes."""
    handler = publishing.LatestBookFeedHandler(
        call.spark, call.folder, open_topic(call.spark, call.topic)
    )
    call.run(handler, call.book_history.stream())


@commands.taking("channel", "--topic", "--read", "--to", *SCHEDULE_OPTIONS)
def relay(call: Call) -> None:
    """Forward valid messages from one topic to another, preserving per-symbol order."""
    decode = wire.decode_trades if call.channel == "trades" else wire.decode_books
    job = publishing.TopicRelay(
        call.spark, call.folder, open_topic(call.spark, call.to), decode
    )
    call.run(job, call.consume(call.topic))


@commands.taking(
    "channel", "--topic", "--read", "--database", "--expire-after", *SCHEDULE_OPTIONS
)
def store(call: Call) -> None:
    """Append a topic's messages to its history table and quarantine the invalid ones."""
    job_args = (call.spark, call.folder, _get_history_table_name(call))
    if call.channel == "trades":
        job = ingest.TradeIngestJob(*job_args)
    else:
        job = ingest.BookIngestJob(*job_args, lifetime=call.expire_after)
    call.run(job, call.consume(call.topic))


@commands.taking("--source", "--symbol", *SCHEDULE_OPTIONS)
def follow(call: Call) -> None:
    """Incrementally ingest one symbol's files from a trades directory partitioned by symbol."""
    source = PartitionedParquetTable(call.spark, call.source, schemas.TRADES_SCHEMA)
    call.run(
        ingest.StreamCopyJob(call.spark, call.folder, schemas.TRADES_SCHEMA),
        source.stream(call.symbol),
    )
