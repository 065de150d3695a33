"""Tests that streaming output is unaffected by batch boundaries, restarts and crashes.

Each job receives the edge-case data in three deliveries and is restarted for each one. During the
second delivery, a crash is injected after every commit. The job's tables are compacted in that
batch, and are read from two layers after the third.
"""

from collections import Counter
from collections.abc import Callable
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor

from tests.brute_force import OrderReplay, compute_expected_rows, load
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_duckdb,
    run_checks_concurrently,
    collect_values,
)
from tests.test_quality import assert_quantiles_within_bounds
from tickloom.functions.payloads import filter_valid_messages
from tickloom.operators.ordering import last_by
from tickloom.operators.trades import tick_counts
from tickloom.plans import feeds, ingestion, live, quality_sql
from tickloom.plans.settings import AS_OF, EXCHANGE
from tickloom.schemas import MARKET_KEY_COLUMNS
from tickloom.sources import live_table, wire
from tickloom.sources.logs import AppendLog, FolderTopic, PartitionedFileTopic
from tickloom.sources.tables import TABLE_SCHEMAS, read_table
from tickloom.storage import TempPath
from tickloom.streaming import bins, book_views, ingest, publishing, trade_views
from tickloom.streaming.quoting import TradeQuoteJoinJob, TradesAndQuotesView
from tickloom.streaming.stitching import StitchedTradesJob, last_arrivals
from tickloom.streaming.tails import LastNChangelog
from tickloom.workspace import allocate_scratch_table_name

pytestmark = pytest.mark.slow

NUM_DELIVERIES = 3


@pytest.fixture(scope="module")
def crashing():
    """Yield a mutable set of directories in which a crash is injected after every commit."""
    crash_dirs = set()
    original_publish = TempPath.publish_as

    def publish_and_crash(temp_path, target):
        published = original_publish(temp_path, target)
        if any(f"{crash_dir}/" in target.path for crash_dir in list(crash_dirs)):
            raise RuntimeError("staged crash")
        return published

    with patch.object(TempPath, "publish_as", publish_and_crash):
        with patch.object(live_table, "FOLD_LAYERS", 2):
            yield crash_dirs


def run_with_restarts(run_job: Callable[[], object]) -> None:
    for num_crashes in range(20):
        try:
            run_job()
        except StreamingQueryException as error:
            assert "staged crash" in str(error)
        else:
            assert num_crashes > 0
            return
    pytest.fail("the job makes no progress between crashes")


@pytest.fixture(scope="module")
def feed_in(spark, odd_tables, crashing):
    def run_job(
        base_dir,
        crash_dir,
        make_job,
        *source_names: str,
        newest_first=(),
        deliveries=NUM_DELIVERIES,
    ):
        sources = {
            name: AppendLog(spark, f"{base_dir}/{name}", TABLE_SCHEMAS[name])
            for name in source_names
        }

        def restart_job():
            job = make_job(spark, f"{base_dir}/job")
            return job.catch_up(*[source.stream() for source in sources.values()])

        for delivery in range(deliveries):
            for name, source in sources.items():
                rows = load(odd_tables, name)[:: -1 if name in newest_first else 1]
                start, end = (
                    len(rows) * i // deliveries for i in (delivery, delivery + 1)
                )
                source.append(
                    make_df(spark, TABLE_SCHEMAS[name], rows[start:end]).coalesce(1),
                    delivery,
                )
            if delivery != 1:
                job = restart_job()
                continue
            crashing.add(crash_dir)
            try:
                run_with_restarts(restart_job)
            finally:
                crashing.remove(crash_dir)
        return job

    return run_job


@pytest.fixture
def feed(feed_in, tmp_path, tmp_path_factory):
    return partial(feed_in, tmp_path, tmp_path_factory.getbasetemp())


@pytest.fixture
def expect(odd_tables):
    return lambda df, query: assert_same_rows(
        df, compute_expected_rows(query, odd_tables)
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/out")


@pytest.fixture
def subscription(spark, odd_tables):
    return {"exchange": EXCHANGE, "products": read_table(spark, odd_tables, "products")}


_QUOTED_TRADES_CASE = (
    partial(TradeQuoteJoinJob, part_span="10 seconds"),
    "trade_topic",
    "book_topic",
)
_LAST_30_ARRIVALS = partial(trade_views.LastNTradesJob, count=30, by=["symbol", "side"])
# Each case is (reference query for the view, topics delivered newest first, job factory, *input topics).
VIEWS = {
    "quoted trades": (live.stream_asof_quotes, (), *_QUOTED_TRADES_CASE),
    "quoted trades, late books": (
        live.stream_asof_quotes,
        ("book_topic",),
        *_QUOTED_TRADES_CASE,
    ),
    "quoted trades, late trades": (
        live.stream_asof_quotes,
        ("trade_topic",),
        *_QUOTED_TRADES_CASE,
    ),
    "candles": (ingestion.stream_candles, (), ingest.CandleJob, "trade_topic"),
    "samples": (
        ingestion.stream_sample_books,
        (),
        ingest.BookSamplingJob,
        "book_topic",
    ),
    "closed bins": (live.publish_closed_bins, (), bins.ClosedBinsJob, "trade_topic"),
    "change feed": (
        live.change_feed,
        (),
        trade_views.TradeChangeFeedJob,
        "trade_topic",
    ),
    "change feed, late cycles": (
        live.change_feed,
        ("trade_topic",),
        trade_views.TradeChangeFeedJob,
        "trade_topic",
    ),
    "sell watch": (live.sell_watch, (), trade_views.SellSummaryJob, "trade_topic"),
    "last arrivals": (live.stream_tail_by, (), _LAST_30_ARRIVALS, "trade_topic"),
    "quotes": (live.live_quotes, (), book_views.LiveQuotesJob, "book_topic"),
    "ladder": (live.live_ladder, (), book_views.LiveLadderJob, "book_topic"),
    "curated books": (
        live.live_curated_books,
        (),
        book_views.LiveCuratedBooksJob,
        "book_topic",
    ),
}


@pytest.fixture(scope="module")
def views(request, feed_in, odd_tables, tmp_path_factory):
    job_dirs = {name: tmp_path_factory.mktemp("view") for name in VIEWS}

    def check_view(name):
        query, newest_first, *job_and_topics = VIEWS[name]
        job = feed_in(
            job_dirs[name], job_dirs[name], *job_and_topics, newest_first=newest_first
        )
        assert_same_rows(job.view(), compute_expected_rows(query, odd_tables))

    return run_checks_concurrently(request, check_view)


@pytest.mark.parametrize("name", VIEWS)
def test_view(views, name):
    views[name].result()


def test_slippage_tail(feed, expect):
    expect(
        feed(book_views.LiveSlippageJob, "book_topic").tail(), live.live_slippage_tail
    )


def test_nested_ladder(feed, expect):
    job = feed(book_views.NestedLadderJob, "nested_books")
    expect(job.view(), live.latest_nested_ladder)
    expect(job.sides.read(), feeds.split_nested_books)


def test_backfilled_candles(spark, odd_tables, feed, expect):
    history_df = read_table(spark, odd_tables, "trades")
    job = feed(partial(ingest.CandleJob, history=history_df), "trade_topic")
    expect(job.view(), ingestion.backfill_candles)


def test_stitched_trades(spark, odd_tables, feed, expect):
    history_df = read_table(spark, odd_tables, "trades")
    summaries = {"counts": tick_counts, "last": last_arrivals}
    make_job = partial(
        StitchedTradesJob, history=history_df, start_time=AS_OF, summaries=summaries
    )
    job = feed(make_job, "trade_topic")
    expect(job.view(), live.stitch_history_live)
    expect(job.summary("counts"), live.live_tick_counts)
    expect(job.summary("last"), live.live_last_trade)
    expect(job.dashboard("btc-usd"), live.trade_dashboard)


def test_latency_quantiles(odd_tables, feed):
    estimates = collect_rows(
        feed(trade_views.LatencyQuantilesJob, "trade_topic").view()
    )
    groups = run_duckdb(odd_tables, quality_sql.LATENCIES_PER_HOUR).to_pylist()
    assert_quantiles_within_bounds(estimates, groups, "num_trades", "us")


@pytest.mark.parametrize(
    ("job_type", "source", "query"),
    [
        (ingest.TradeIngestJob, "trade_topic", ingestion.ingest_trades),
        (ingest.BookIngestJob, "book_topic", ingestion.ingest_books),
    ],
)
def test_ingestion_processes_each_offset_exactly_once(
    spark, odd_tables, feed, expect, job_type, source, query
):
    job = feed(
        partial(job_type, table=allocate_scratch_table_name(spark, "history")), source
    )
    expect(job.history.read().drop("copies"), query)
    offsets = collect_values(job.history.read(), "seq") + collect_values(
        job.rejected.read(), "seq"
    )
    assert sorted(offsets) == [row["seq"] for row in load(odd_tables, source)]


def test_trade_feed(feed, expect, topic, subscription):
    job = feed(
        partial(publishing.TradeFeedHandler, topic=topic, **subscription),
        "feed_messages",
    )
    expect(
        wire.parse_payload_fields(topic.read(), wire.TRADE_PAYLOAD_SCHEMA),
        ingestion.publish_trade_feed,
    )
    assert set(collect_values(job.rejected.read(), "reason")) == {
        "empty",
        "not_json",
        "bad_field",
    }


def test_book_feed(feed, expect, topic, subscription, any_slicing):
    feed(
        partial(publishing.BookFeedHandler, topic=topic, **subscription),
        "feed_messages",
    )
    published_df = filter_valid_messages(wire.decode_books(topic.read()))
    expect(
        published_df.drop("topic_partition", "broker_ts", "ts_ns"),
        ingestion.publish_book_feed,
    )


def test_order_feed(odd_tables, feed, expect, topic, any_slicing):
    job = feed(partial(publishing.OrderFeedHandler, topic=topic), "order_messages")
    expect(wire.decode_order_edits(topic.read()), ingestion.publish_order_feed)
    statuses = OrderReplay(load(odd_tables, "order_messages")).statuses
    gaps = [
        (s["seq"], s["expected"], s["sequence"])
        for s in statuses
        if s["status"] == "gap"
    ]
    assert (
        gaps
        and sorted(collect_values(job.gaps.read(), "seq", "expected", "received"))
        == gaps
    )


def test_latest_books_are_published_only_when_newer(feed, expect, topic):
    feed(partial(publishing.LatestBookFeedHandler, topic=topic), "books")
    published_df = wire.decode_latest_books(topic.read())
    latest_df = last_by(published_df, MARKET_KEY_COLUMNS, ["broker_ts"]).drop(
        "seq", "broker_ts"
    )
    expect(latest_df, ingestion.republish_latest_books)
    publish_order = collect_values(
        published_df.orderBy(*MARKET_KEY_COLUMNS, "broker_ts"),
        *MARKET_KEY_COLUMNS,
        "ts_latest",
        "seq",
    )
    assert publish_order == sorted(set(publish_order))


@pytest.mark.parametrize("deliveries", [1, 6, 24])
def test_every_trade_is_in_a_finalized_bin_or_logged_as_late(
    spark, odd_tables, feed, tmp_path, deliveries
):
    job = feed(bins.FinalizedBinsJob, "trade_topic", deliveries=deliveries)
    job.advance_clock("2030-01-01")
    job.catch_up(
        AppendLog(
            spark, f"{tmp_path}/trade_topic", TABLE_SCHEMAS["trade_topic"]
        ).stream()
    )

    late_seqs = collect_values(job.late.read(), "seq")
    ts_by_seq = {
        row["seq"]: row["ts"]
        for row in compute_expected_rows(ingestion.ingest_trades, odd_tables)
    }
    expected_counts = Counter(
        ts.timestamp() // 5 * 5 for seq, ts in ts_by_seq.items() if seq not in late_seqs
    )
    actual_counts = [
        (start.timestamp(), n)
        for start, n in collect_values(job.view(), "ts_bin", "num_ticks")
    ]
    assert sorted(actual_counts) == sorted(expected_counts.items())
    assert expected_counts.total() + len(late_seqs) == len(ts_by_seq)
    assert (
        0 < len(late_seqs) < len(ts_by_seq) / 2 if deliveries > 1 else late_seqs == []
    )


def test_trades_and_quotes_view(spark, odd_tables, feed, expect):
    def make_job(spark, job_dir):
        history_df = read_table(spark, odd_tables, "trades")
        trades_job = StitchedTradesJob(spark, f"{job_dir}/trades", history_df, AS_OF)
        return TradesAndQuotesView(
            trades_job, book_views.LiveQuotesJob(spark, f"{job_dir}/quotes")
        )

    expect(
        feed(make_job, "trade_topic", "book_topic").view(), live.live_trades_and_quotes
    )


@pytest.mark.parametrize(
    ("make_path", "published", "summary"),
    [
        (ingest.trade_path, ingestion.publish_trade_feed, ingestion.feed_to_candles),
        (ingest.book_path, ingestion.publish_book_feed, ingestion.feed_to_book_samples),
    ],
)
def test_pipeline_end_to_end(
    spark, odd_tables, feed, expect, subscription, make_path, published, summary
):
    table_name = allocate_scratch_table_name(spark, "history")
    pipeline = feed(
        partial(make_path, table=table_name, **subscription), "feed_messages"
    )
    expect(pipeline.summary.view().drop("seq"), summary)
    offsets = sorted(row["seq"] for row in compute_expected_rows(published, odd_tables))
    assert sorted(collect_values(pipeline.ingest.history.read(), "seq")) == offsets


def test_relayed_offsets_are_contiguous_and_in_source_order(
    spark, odd_tables, feed, tmp_path
):
    def make_job(spark, job_dir):
        topic = PartitionedFileTopic(spark, f"{tmp_path}/out", 3)
        return publishing.TopicRelay(spark, job_dir, topic, wire.decode_trades)

    job = feed(make_job, "trade_topic")
    relayed = collect_values(
        job.topic.read().orderBy("seq"), "topic_partition", "topic_offset", "seq"
    )
    for partition in range(3):
        offsets = [
            offset for row_partition, offset, _ in relayed if row_partition == partition
        ]
        assert offsets == list(range(len(offsets)))
    processed_seqs = [seq for *_, seq in relayed] + collect_values(
        job.rejected.read(), "seq"
    )
    assert sorted(processed_seqs) == [
        row["seq"] for row in load(odd_tables, "trade_topic")
    ]


@pytest.mark.parametrize("by", [(), MARKET_KEY_COLUMNS])
def test_last_n_changelog_matches_diffs_between_successive_views(odd_tables, feed, by):
    cycle = floor(col("seq") / 7).alias("cycle_no")
    job = feed(
        partial(
            LastNChangelog, schema=TABLE_SCHEMAS["books"], cycle=cycle, count=3, by=by
        ),
        "books",
    )

    rows, expected, view = load(odd_tables, "books"), [], Counter()
    for cycle_no in sorted({row["seq"] // 7 for row in rows}):
        seen = [
            ([row[key] for key in by], row["seq"])
            for row in rows
            if row["seq"] // 7 <= cycle_no
        ]
        newer_counts = [
            sum(other_key == key for other_key, _ in seen[n + 1 :])
            for n, (key, _) in enumerate(seen)
        ]
        view, prev_view = (
            Counter(
                seq for (_, seq), num_newer in zip(seen, newer_counts) if num_newer < 3
            ),
            view,
        )
        expected += [(cycle_no, "added", seq) for seq in (view - prev_view).elements()]
        expected += [
            (cycle_no, "removed", seq) for seq in (prev_view - view).elements()
        ]
    assert sorted(
        collect_values(job.view(), "cycle_no", "change_type", "seq")
    ) == sorted(expected)
    assert Counter(collect_values(job.tail.view(), "seq")) == view
