"""Streaming views over the topics.

Each query runs its job in a new scratch folder until all input is consumed, then returns the view.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from tickloom.functions.times import EPOCH, MICROSECOND, to_timedelta, instant
from tickloom.operators import trades
from tickloom.plans.settings import AS_OF, SYMBOL
from tickloom.schemas import MARKET_KEY_COLUMNS, TRADE_COLUMNS
from tickloom.sources.logs import FolderTopic
from tickloom.sources.tables import TABLE_SCHEMAS, read_table, read_table_stream
from tickloom.streaming import bins, book_views, trade_views
from tickloom.streaming.ingest import TradeIngestJob
from tickloom.streaming.job import await_all
from tickloom.streaming.polling import LatestTicksJob
from tickloom.streaming.quoting import TradeQuoteJoinJob, TradesAndQuotesView
from tickloom.streaming.stitching import (
    StitchedTradesJob,
    SummaryFunction,
    last_arrivals,
)
from tickloom.streaming.tails import LastNChangelog
from tickloom.workspace import create_scratch_folder, allocate_scratch_table_name

FREEZE_TIME = "2024-03-01 00:00:00"


def _create_stitched_trades(
    spark: SparkSession, sf_dir: str, **summaries: SummaryFunction
) -> StitchedTradesJob:
    folder = create_scratch_folder(spark, "stitched")
    history_df = read_table(spark, sf_dir, "trades")
    return StitchedTradesJob(spark, folder, history_df, AS_OF, summaries=summaries)


def stitch_history_live(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the last hour of stored trades with the latest 5,000 live trades per symbol.

    Including history keeps a chart from being empty when its stream starts. Historical rows
    (``is_db`` = 1) are cut off at the earliest live trade, so the two sources never overlap. The
    cutoff does not move when live rows are evicted.
    """
    return (
        _create_stitched_trades(spark, sf_dir)
        .catch_up(read_table_stream(spark, sf_dir, "trade_topic"))
        .view()
    )


def live_tick_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stitched trades per market.

    Counts reflect the current stitched view and are overwritten after each micro-batch. They
    decrease when trades are evicted, and markets with no remaining trades are dropped.
    """
    job = _create_stitched_trades(spark, sf_dir, tick_counts=trades.tick_counts)
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).summary(
        "tick_counts"
    )


def live_last_trade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most recently received trade per symbol in the stitched view.

    This backs the live price board. Live trades are ranked by arrival order, not exchange time. A
    symbol with no trades since the stream started falls back to its latest trade in the last hour
    of history, with ``is_db`` = 1.
    """
    job = _create_stitched_trades(spark, sf_dir, last_trade=last_arrivals)
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).summary(
        "last_trade"
    )


def trade_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three trade dashboard panels for an unnormalized, user-entered symbol.

    The ``panel`` column identifies each one: 'last' has the latest stitched trade per symbol by
    exchange time, 'filtered' has the selected symbol's stitched trades, and 'stored' has its last
    hour of history for comparison.
    """
    job = _create_stitched_trades(spark, sf_dir).catch_up(
        read_table_stream(spark, sf_dir, "trade_topic")
    )
    return job.dashboard("btc-usd")


def live_trades_and_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join the stitched trades to the rolling 24-hour quote view.

    This backs a live chart of trades against bid and ask. The two bounded views are joined at read
    time, so a trade whose quote has been overwritten gets the latest remaining earlier quote, or
    nulls if there is none.
    """
    quotes_job = book_views.LiveQuotesJob(spark, create_scratch_folder(spark, "quotes"))
    streams = [
        read_table_stream(spark, sf_dir, name) for name in ("trade_topic", "book_topic")
    ]
    return (
        TradesAndQuotesView(_create_stitched_trades(spark, sf_dir), quotes_job)
        .catch_up(*streams)
        .view()
    )


def stream_asof_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join live trades to one-second quotes, updating matches as late books arrive.

    Unlike ``live_trades_and_quotes``, this retains all trades indefinitely. Either topic may lag
    the other by any amount: stored matches that a new quote could affect are recomputed, so the
    table converges to the result of a batch join.
    """
    streams = [
        read_table_stream(spark, sf_dir, name) for name in ("trade_topic", "book_topic")
    ]
    return (
        TradeQuoteJoinJob(spark, create_scratch_folder(spark, "quoted"))
        .catch_up(*streams)
        .view()
    )


def refresh_latest_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Poll the history for one symbol's latest 1,000 ticks while the topic is being ingested.

    Intended for panels that must show exactly what is stored. Ingestion and polling run
    concurrently, and each refresh overwrites the full result. A final refresh runs once the topic
    is fully consumed.
    """
    stored_df = read_table(spark, sf_dir, "trades")
    folder = create_scratch_folder(spark, "ingest")
    table_name = allocate_scratch_table_name(spark, "trades")
    ingest_job = TradeIngestJob(spark, folder, table_name, already_stored=stored_df)

    def read_history(since: datetime | None) -> DataFrame:
        filtered_df = (
            stored_df if since is None else stored_df.where(col("ts") >= since)
        )
        return filtered_df.unionByName(
            ingest_job.history.read(since).select(*TRADE_COLUMNS)
        )

    poll_job = LatestTicksJob(
        spark, create_scratch_folder(spark, "ticks"), read_history, [SYMBOL], 1000
    )
    await_all(
        ingest_job.start(read_table_stream(spark, sf_dir, "trade_topic"), every=None),
        poll_job.start(every=None),
    )
    poll_job.refresh()
    return poll_job.view()


def stream_tail_by(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last 30 trades per symbol and side, in arrival order.

    This bounds the view of an unbounded stream without evicting inactive keys. ``recency`` is 1 for
    the latest arrival, regardless of exchange time, and a null side forms its own group.
    """
    job = trade_views.LastNTradesJob(
        spark, create_scratch_folder(spark, "tail"), 30, ["symbol", "side"]
    )
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).view()


def change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a per-second changelog of the last five trades per symbol.

    Clients can replicate the view by applying the changelog. A cycle is one second of broker time,
    independent of micro-batch boundaries. A trade added and evicted within the same cycle is never
    visible and produces no row.
    """
    job = trade_views.TradeChangeFeedJob(spark, create_scratch_folder(spark, "changes"))
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).view()


def watch_any_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return full-row changelogs for last-N views of the books and the raw messages.

    The job works with any table. Here it tracks the last five books per market and the last five
    messages of the entire feed. A cycle is a range of 100,000 offsets, and duplicate rows each
    count toward the limit.
    """
    cycle_col = expr("(seq - pmod(seq, 100000)) div 100000").alias("cycle_no")
    jobs = {
        name: LastNChangelog(
            spark,
            create_scratch_folder(spark, "watch"),
            TABLE_SCHEMAS[name],
            cycle_col,
            5,
            keys,
        )
        for name, keys in (("books", MARKET_KEY_COLUMNS), ("feed_messages", ()))
    }
    await_all(
        *(
            job.start(read_table_stream(spark, sf_dir, name), every=None)
            for name, job in jobs.items()
        )
    )
    book_changes_df, message_changes_df = (
        job.view().select(lit(name).alias("source"), "*") for name, job in jobs.items()
    )
    return book_changes_df.unionByName(message_changes_df, allowMissingColumns=True)


def sell_watch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize sell trades per symbol for a trader's monitoring panel.

    Each row has the counts per exchange, the last sell, the running maximum size and price, the
    last 10 sizes, and the volume-weighted average price (VWAP) of the last 100 sells. 'Last' refers
    to arrival order.
    """
    job = trade_views.SellSummaryJob(spark, create_scratch_folder(spark, "sells"))
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).view()


def approx_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of trade-to-broker latency per exchange and hour.

    Rising tail latency is an early sign of a degraded feed. Counts and maxima are exact. Quantiles
    are observed latencies in microseconds, with a relative rank error of about 0.1%. Negative
    values indicate clock skew.
    """
    job = trade_views.LatencyQuantilesJob(
        spark, create_scratch_folder(spark, "latency")
    )
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).view()


def snapshot_live_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a midnight snapshot of the live volumes together with the final volumes.

    Reports need a stable point-in-time snapshot. Messages before midnight are processed first, the
    live table is copied between micro-batches, and the stream then resumes with the remaining
    messages. ``stage`` is 'frozen' for the snapshot and 'final' for the live table.
    """
    messages_df = read_table(spark, sf_dir, "trade_topic")
    is_before_cutoff = col("broker_ts") < instant(FREEZE_TIME)
    folder = create_scratch_folder(spark, "volumes")
    topic = FolderTopic(spark, f"{folder}/topic")
    job = trade_views.LiveVolumesJob(spark, folder)

    topic.append(messages_df.where(is_before_cutoff), 0)
    snapshot_df = job.catch_up(topic.stream()).totals.freeze(f"{folder}/frozen")
    topic.append(messages_df.where(~is_before_cutoff), 1)
    final_df = job.catch_up(topic.stream()).totals.read()
    return snapshot_df.select(lit("frozen").alias("stage"), "*").unionByName(
        final_df.withColumn("stage", lit("final"))
    )


def publish_closed_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate live trades into five-second bins, excluding the bin that is still open.

    This keeps consumers from mistaking a partial bin for low activity. A bin is published once the
    most recently received trade belongs to a later bin, or once broker time shows that the source
    is idle. Late trades still update published bins.
    """
    job = bins.ClosedBinsJob(spark, create_scratch_folder(spark, "bins"))
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).view()


def stream_final_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate live trades into append-only five-second bins.

    Intended for consumers that cannot handle updates. A bin is written once later trades or the
    ten-second heartbeat pass its end time. Trades that arrive after that go to the job's late-trade
    log. Once the topic is fully consumed, the clock is advanced to two heartbeat intervals past the
    last message.
    """
    job = bins.FinalizedBinsJob(spark, create_scratch_folder(spark, "bins"))
    job.catch_up(read_table_stream(spark, sf_dir, "trade_topic"))
    messages_df = read_table(spark, sf_dir, "trade_topic")
    if max_broker_ts_us := messages_df.agg(F.max(unix_micros("broker_ts"))).first()[0]:
        job.advance_clock(
            EPOCH
            + max_broker_ts_us * MICROSECOND
            + 2 * to_timedelta(bins.HEARTBEAT_INTERVAL)
        )
    return job.catch_up(read_table_stream(spark, sf_dir, "trade_topic")).view()


def live_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a rolling 24-hour view of one-second quotes per symbol.

    Quotes are upserted by symbol and second of day (``ts_cycle``), keeping the last book received
    from any exchange. Each day overwrites the previous one, which bounds the view without a TTL.
    """
    job = book_views.LiveQuotesJob(spark, create_scratch_folder(spark, "quotes"))
    return job.catch_up(read_table_stream(spark, sf_dir, "book_topic")).view()


def live_ladder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a rolling 24-hour view of five-level price ladders per symbol.

    The upsert key is the same as in ``live_quotes``. A new book replaces all levels for its key,
    even if it has fewer. Rows are sorted by second, symbol and level, with bid levels negative.
    """
    job = book_views.LiveLadderJob(spark, create_scratch_folder(spark, "ladder"))
    return job.catch_up(read_table_stream(spark, sf_dir, "book_topic")).view()


def live_slippage_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last 30 slippage values per symbol and side for a 100,000 notional order.

    This shows the recent cost of a typical large order. Values come from the rolling 24-hour view
    of books, excluding those with insufficient depth on that side. The job's ``view`` returns the
    full curve for all nine order sizes.
    """
    job = book_views.LiveSlippageJob(spark, create_scratch_folder(spark, "slippage"))
    return job.catch_up(read_table_stream(spark, sf_dir, "book_topic")).tail()


def live_curated_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a rolling 24-hour view of fill prices, slippage and round-trip costs per market.

    The columns match ``curated_books``, and rows are upserted from the topic by market and second
    of day. Fills are computed only for the latest book per key in each micro-batch.
    """
    job = book_views.LiveCuratedBooksJob(spark, create_scratch_folder(spark, "curated"))
    return job.catch_up(read_table_stream(spark, sf_dir, "book_topic")).view()


def latest_nested_ladder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current price ladder per symbol from the stream of nested snapshots.

    The last snapshot received is used, and its empty sides are not filled from earlier ones. Each
    entry becomes a row, numbered in ladder display order: by time, symbol and descending price.
    """
    job = book_views.NestedLadderJob(spark, create_scratch_folder(spark, "nested"))
    return job.catch_up(read_table_stream(spark, sf_dir, "nested_books")).view()
