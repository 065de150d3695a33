"""Streaming ingestion pipelines from raw messages to topics and tables.

Each query runs its job in a new scratch directory until all available input is processed, then
returns the job's persisted output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit

from tickloom.functions.payloads import filter_valid_messages
from tickloom.operators import running
from tickloom.operators.ordering import last_by
from tickloom.plans.settings import EXCHANGE
from tickloom.schemas import MARKET_KEY_COLUMNS
from tickloom.sources import wire
from tickloom.sources.logs import FolderTopic, PartitionedFileTopic
from tickloom.sources.tables import read_table, read_table_stream
from tickloom.streaming import ingest, publishing
from tickloom.streaming.job import await_all
from tickloom.workspace import (
    materialize,
    create_scratch_folder,
    allocate_scratch_table_name,
)

# Maximum bytes of backlog to process per micro-batch.
FLUSH_BYTES = 16 << 30


def _create_temp_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, create_scratch_folder(spark, "topic"))


def _union_topics(trades: DataFrame, books: DataFrame) -> DataFrame:
    tagged_trades_df = trades.select(lit("trades").alias("topic"), "*")
    return tagged_trades_df.unionByName(books.withColumn("topic", lit("orderbooks")))


def publish_trade_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the exchange's matches as trade messages and return them.

    Matches are normalized to the schema shared by all consumers: the side is converted to the taker
    side, timestamps to epoch nanoseconds, and a missing or invalid event time falls back to the
    receipt time. Unlisted products are skipped and malformed messages are quarantined.
    """
    topic = _create_temp_topic(spark)
    products_df = read_table(spark, sf_dir, "products")
    handler = publishing.TradeFeedHandler(
        spark, create_scratch_folder(spark, "feed"), topic, EXCHANGE, products_df
    )
    handler.catch_up(read_table_stream(spark, sf_dir, "feed_messages"))
    return wire.parse_payload_fields(topic.read(), wire.TRADE_PAYLOAD_SCHEMA)


def publish_book_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the full order book after each snapshot and update, and return the messages.

    This lets consumers of the book topic be stateless. Each message holds the top 2,000 levels per
    side; deeper levels remain in the job's state and may reappear later. Nothing is published for a
    product until its first snapshot.
    """
    topic = _create_temp_topic(spark)
    products_df = read_table(spark, sf_dir, "products")
    handler = publishing.BookFeedHandler(
        spark, create_scratch_folder(spark, "feed"), topic, EXCHANGE, products_df
    )
    handler.catch_up(read_table_stream(spark, sf_dir, "feed_messages"))
    published_df = filter_valid_messages(wire.decode_books(topic.read()))
    return published_df.select(
        "seq", *MARKET_KEY_COLUMNS, "ts", "receipt_ts", "bid", "ask"
    )


def publish_order_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish resting order updates from the L3 (order-by-order) feed and return them.

    Each update carries the order's new state, with size 0 if it was removed, so consumers do not
    need to apply deltas. Messages that fail the sequence check or affect no resting order produce
    no output, and sequence gaps are logged.
    """
    topic = _create_temp_topic(spark)
    handler = publishing.OrderFeedHandler(
        spark, create_scratch_folder(spark, "feed"), topic
    )
    handler.catch_up(read_table_stream(spark, sf_dir, "order_messages"))
    return wire.decode_order_edits(topic.read())


def republish_latest_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Republish the latest books to an outbound topic and return the last message per market.

    The topic serves clients that need the current book without consuming every update. A market is
    published only when a newer book is stored, so late data never overwrites newer state.
    """
    topic = _create_temp_topic(spark)
    handler = publishing.LatestBookFeedHandler(
        spark, create_scratch_folder(spark, "feed"), topic
    )
    handler.catch_up(read_table_stream(spark, sf_dir, "books"))
    published_df = wire.decode_latest_books(topic.read())
    return last_by(published_df, MARKET_KEY_COLUMNS, ["broker_ts"]).drop(
        "seq", "broker_ts"
    )


def ingest_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the trade topic and return the trade history table.

    Broker retention is limited, so this table is the system of record. Each offset is written
    exactly once, either to its monthly partition or to the job's dead-letter log. Late and resent
    trades are stored like any other trade.
    """
    job = ingest.TradeIngestJob(
        spark,
        create_scratch_folder(spark, "ingest"),
        allocate_scratch_table_name(spark, "trades"),
    )
    return (
        job.catch_up(read_table_stream(spark, sf_dir, "trade_topic"))
        .history.read()
        .drop("copies")
    )


def ingest_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the book topic and return the book history table.

    Each offset is written exactly once, either to its monthly partition or to the job's dead-letter
    log. Each side is sorted by numeric price, best first, and is otherwise stored as received,
    including zero sizes.
    """
    job = ingest.BookIngestJob(
        spark,
        create_scratch_folder(spark, "ingest"),
        allocate_scratch_table_name(spark, "books"),
    )
    return job.catch_up(read_table_stream(spark, sf_dir, "book_topic")).history.read()


def stream_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the one-minute candle table from the trade topic and return it.

    Charts query this table instead of raw trades. Each micro-batch is aggregated into partial
    candles and merged into the stored ones, so late trades always update the correct minute. A side
    other than 'buy' or 'sell' contributes to total volume but not to volume by side.
    """
    job = ingest.CandleJob(spark, create_scratch_folder(spark, "candles"))
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).view()


def backfill_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the one-minute candle table from history, then continue from the trade topic.

    Bootstraps the candle job when a trade history already exists. The two sources overlap, so
    messages whose offsets are already in the history are skipped to avoid double counting.
    """
    history_df = read_table(spark, sf_dir, "trades")
    job = ingest.CandleJob(
        spark, create_scratch_folder(spark, "candles"), history=history_df
    )
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).view()


def stream_sample_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the one-second book samples from the book topic and return them.

    Samples are retained after the raw books expire. A late book is still upserted into its
    one-second bin, but replaces the stored sample only if it is newer by timestamp and offset.
    """
    job = ingest.BookSamplingJob(spark, create_scratch_folder(spark, "samples"))
    return job.catch_up(read_table_stream(spark, sf_dir, "book_topic")).view()


def feed_to_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the trade pipeline end to end and return the candles.

    Raw matches are published to a trade topic, from which a single consumer writes the trade
    history and the one-minute candle table. ``ingest.trade_path`` connects the stages, and each
    stage resumes from its own checkpoint.
    """
    work_dir = create_scratch_folder(spark, "trade-path")
    table_name = allocate_scratch_table_name(spark, "trades")
    pipeline = ingest.trade_path(
        spark, work_dir, table_name, EXCHANGE, read_table(spark, sf_dir, "products")
    )
    return pipeline.catch_up(
        read_table_stream(spark, sf_dir, "feed_messages")
    ).summary.view()


def feed_to_book_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the order book pipeline end to end and return the one-second samples.

    Books are rebuilt from raw snapshots and updates and published to a book topic, from which a
    single consumer writes the book history and the sample table. ``ingest.book_path`` connects the
    stages, and each stage resumes from its own checkpoint.
    """
    work_dir = create_scratch_folder(spark, "book-path")
    table_name = allocate_scratch_table_name(spark, "books")
    pipeline = ingest.book_path(
        spark, work_dir, table_name, EXCHANGE, read_table(spark, sf_dir, "products")
    )
    return (
        pipeline.catch_up(read_table_stream(spark, sf_dir, "feed_messages"))
        .summary.view()
        .drop("seq")
    )


def publish_in_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Relay the trade and book topics to three-partition outbound topics and read them back.

    A consumer that keeps the last message per market must never end up with stale state, so
    messages are partitioned by symbol and written in arrival order. ``message_no`` numbers the
    messages within each topic and market.
    """
    relays, active_queries = [], []
    for source_table, decode in (
        ("trade_topic", wire.decode_trades),
        ("book_topic", wire.decode_books),
    ):
        topic = PartitionedFileTopic(
            spark, create_scratch_folder(spark, "topic"), partitions=3
        )
        relays.append(
            publishing.TopicRelay(
                spark, create_scratch_folder(spark, "relay"), topic, decode
            )
        )
        active_queries.append(
            relays[-1].start(read_table_stream(spark, sf_dir, source_table), every=None)
        )
    await_all(*active_queries)

    market_key_cols = inline(
        array(from_json("payload", "exchange string, symbol string"))
    )
    consumed_df = _union_topics(*(relay.topic.read() for relay in relays)).select(
        "*", market_key_cols
    )
    numbered_df = running.with_running_aggregates(
        materialize(consumed_df),
        ["topic", *MARKET_KEY_COLUMNS],
        ["topic_offset"],
        message_no=running.count(),
    )
    position_cols = ("topic", "topic_partition", "topic_offset")
    return numbered_df.select(
        *position_cols, "seq", *MARKET_KEY_COLUMNS, "message_no", "payload"
    )


def ingest_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure per-batch latency while updating the trade, book, candle and sample tables.

    Monitor these metrics when dashboards lag. ``flush_us`` is the time a batch took to become
    readable in its history and summary tables, and ``max_age_us`` is the age of its oldest message
    at that point. This query processes the topics as a backlog; by default, ``start`` triggers the
    same jobs once per second.
    """
    pipelines = (
        ("trade_topic", ingest.TradeIngestJob, ingest.CandleJob),
        ("book_topic", ingest.BookIngestJob, ingest.BookSamplingJob),
    )
    latency_jobs, active_queries = [], []
    for source_table, ingest_job_cls, summary_job_cls in pipelines:
        work_dir = create_scratch_folder(spark, "ingest")
        latency_jobs.append(ingest.FlushLatencyJob(spark, work_dir))
        job = ingest_job_cls(
            spark,
            work_dir,
            allocate_scratch_table_name(spark, "history"),
            [summary_job_cls(spark, work_dir), latency_jobs[-1]],
        )
        messages_df = read_table_stream(
            spark, sf_dir, source_table, maxBytesPerTrigger=str(FLUSH_BYTES)
        )
        active_queries.append(job.start(messages_df, every=None))
    await_all(*active_queries)
    return _union_topics(*(latency_job.view() for latency_job in latency_jobs))
