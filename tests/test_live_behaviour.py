"""Test live view state between micro-batches: eviction, clock advances, updates and refreshes."""

import json
import time
from collections import Counter
from datetime import timedelta
from itertools import count
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.brute_force import compute_expected_rows
from tests.helpers import (
    assert_same_rows,
    ts_at,
    book,
    make_df,
    message,
    collect_rows,
    run_duckdb,
    trade,
    make_trades_df,
    collect_values,
)
from tickloom import schemas
from tickloom.functions.times import instant
from tickloom.operators.trades import latest_ticks, tick_counts
from tickloom.plans import ingestion, ingestion_sql
from tickloom.sources.logs import AppendLog, FolderTopic, KafkaTopic, open_topic
from tickloom.streaming import bins, book_views, ingest, publishing, trade_views
from tickloom.streaming.polling import LatestTicksJob, PollingQueryJob
from tickloom.streaming.quoting import TradeQuoteJoinJob
from tickloom.streaming.stitching import StitchedTradesJob
from tickloom.workspace import allocate_scratch_table_name


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends rows to a named source and returns it as a stream."""
    batch_ids = count()

    def append_batch(*rows, source="topic", schema=schemas.TOPIC_SCHEMA):
        log = AppendLog(spark, f"{tmp_path}/{source}", schema)
        rows = map(message, rows) if schema == schemas.TOPIC_SCHEMA else rows
        log.append(make_df(spark, schema, rows).coalesce(1), next(batch_ids))
        return log.stream()

    return append_batch


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/job"


def make_raw_message(seq, **body):
    payload = json.dumps({"product_id": "BTC-USD", **body})
    return {"seq": seq, "receipt_ts": ts_at(seq), "payload": payload}


def wait_for(condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def test_eviction_reduces_counts_without_moving_history_cutoff(spark, send, folder):
    history_df = make_trades_df(
        spark, *[trade(n, m * 60) for n, m in enumerate([-70, -30, -5, -4])]
    )
    options = {"rows_per_symbol": 2, "summaries": {"counts": tick_counts}}
    job = StitchedTradesJob(spark, folder, history_df, ts_at(0), **options)
    assert sorted(collect_values(job.view(), "seq")) == [1, 2, 3]

    job.catch_up(
        send(trade(10, -300, exchange="TIDEGATE"), trade(11, -60, symbol="IDLE-USD"))
    )
    assert ("TIDEGATE", 1) in collect_values(
        job.summary("counts"), "exchange", "num_ticks"
    )
    job.catch_up(send(trade(12, 1), trade(13, 2)))
    assert sorted(collect_values(job.view(), "seq", "is_db")) == [
        (1, 1),
        (11, 0),
        (12, 0),
        (13, 0),
    ]
    assert set(collect_values(job.summary("counts"), "exchange")) == {"NORTHPIER"}
    assert set(collect_values(job.dashboard("x' OR '1' = '1"), "panel")) == {"last"}


def test_open_bin_is_hidden_until_clock_advances(spark, send, folder):
    job = bins.ClosedBinsJob(spark, folder).catch_up(
        send(*[trade(n, n) for n in range(12)])
    )

    def collect_closed_bins():
        return sorted(collect_values(job.view(), "ts_bin", "num_ticks"))

    assert collect_closed_bins() == [(ts_at(0), 5), (ts_at(5), 5)]
    job.advance_clock(ts_at(19))
    assert len(collect_closed_bins()) == 2
    job.advance_clock(ts_at(20))
    assert collect_closed_bins() == [(ts_at(0), 5), (ts_at(5), 5), (ts_at(10), 2)]
    job.catch_up(send(trade(12, 3), trade(13, 26)))
    assert collect_closed_bins() == [(ts_at(0), 6), (ts_at(5), 5), (ts_at(10), 2)]


def test_finalized_bins_are_appended_once(spark, send, folder):
    job = bins.FinalizedBinsJob(spark, folder)

    def collect_finalized_bins():
        return sorted(collect_values(job.view(), "ts_bin", "num_ticks"))

    job.catch_up(send(*[trade(n, n) for n in range(12)]))
    assert collect_finalized_bins() == [(ts_at(0), 5), (ts_at(5), 5)]
    job.advance_clock(ts_at(20))
    job.catch_up(send(trade(12, 3), trade(13, 12)))
    assert collect_finalized_bins() == [(ts_at(0), 5), (ts_at(5), 5), (ts_at(10), 3)]


def test_wall_clock_closes_last_bin_of_idle_source(spark, send, folder):
    job = bins.FinalizedBinsJob(spark, folder, wall_clock=True)
    query = job.start(send(trade(1, 1)))
    try:
        wait_for(lambda: job.view().count() == 1)
    finally:
        query.stop()


def test_change_feed_merges_cycle_spanning_two_batches(spark, send, folder):
    job = trade_views.TradeChangeFeedJob(spark, folder, count=2)
    job.catch_up(send(trade(1, 0), trade(2, 0), trade(3, 1)))
    job.catch_up(send(trade(4, 1.1), trade(5, 1.2)))
    assert sorted(collect_values(job.view(removed=False), "seq")) == [1, 2, 4, 5]
    assert sorted(collect_values(job.view(added=False), "seq", "cycle_ts")) == [
        (1, ts_at(1)),
        (2, ts_at(1)),
    ]


def test_next_day_book_overwrites_all_levels_in_same_time_slot(spark, send, folder):
    job = book_views.LiveLadderJob(spark, folder)
    job.catch_up(send(book(1, 0, bid=[(99, 1), (98, 1)]), book(2, 1, bid=[])))
    job.catch_up(send(book(3, 86_400.5, bid=[(97, 1)], ask=[])))
    assert collect_values(job.view(), "ts_bin", "price") == [
        (ts_at(1), 101),
        (ts_at(86_400), 97),
    ]


def test_trades_rematch_previous_quote_when_their_quote_is_replaced(
    spark, send, folder
):
    job = TradeQuoteJoinJob(spark, folder, part_span="10 seconds")
    trade_stream = send(trade(1, 100.5), trade(2, 500), source="trades")
    job.catch_up(trade_stream, send(book(1, 9.5), book(2, 100.2)))
    assert sorted(collect_values(job.view(), "seq", "quote_ts")) == [
        (1, ts_at(100.2)),
        (2, ts_at(100.2)),
    ]
    job.catch_up(trade_stream, send(book(3, 100.8)))
    assert sorted(collect_values(job.view(), "seq", "quote_ts")) == [
        (1, ts_at(9.5)),
        (2, ts_at(100.8)),
    ]


def test_polling_query_picks_up_new_rows_across_restart(spark, send, folder, tmp_path):
    history = AppendLog(spark, f"{tmp_path}/history", schemas.TRADES_SCHEMA)
    for seq in (1, 2):
        job = PollingQueryJob(
            spark, folder, lambda: latest_ticks(history.read(), ["BTC-USD"], 1)
        )
        query = job.start(every="200 milliseconds")
        try:
            send(trade(seq, seq), source="history", schema=schemas.TRADES_SCHEMA)
            wait_for(lambda: collect_values(job.view(), "seq") == [seq])
        finally:
            query.stop()


def test_latest_ticks_reads_incrementally_with_full_scan_fallback(spark, folder):
    stored_trades, since_args = [trade(n, n) for n in range(5)], []

    def read_history(since):
        since_args.append(since)
        return make_trades_df(
            spark,
            *[row for row in stored_trades if since is None or row["ts"] >= since],
        )

    def refresh_and_collect():
        job.refresh()
        return collect_values(job.view().orderBy("row_no"), "seq")

    job = LatestTicksJob(spark, folder, read_history, ["BTC-USD"], count=2)
    assert refresh_and_collect() == [3, 4]
    stored_trades += [trade(5, 3.5), trade(6, 0.5)]
    assert refresh_and_collect() == [5, 4] and since_args == [None, ts_at(3)]
    del stored_trades[4]
    assert refresh_and_collect() == [3, 5] and since_args[2:] == [ts_at(3.5), None]


def test_stored_books_expire_during_ingestion(spark, send, folder, monkeypatch):
    monkeypatch.setattr(ingest, "EXPIRY_INTERVAL", timedelta(0))
    job = ingest.BookIngestJob(
        spark, folder, allocate_scratch_table_name(spark, "books"), lifetime="1 hour"
    )
    job.catch_up(send(book(1, 0), book(2, 0, ts=instant())))
    job.catch_up(send(book(3, 0, ts=instant())))
    assert sorted(collect_values(spark.table(job.history.name), "seq")) == [2, 3]
    assert job.history.retired_files() == []


def test_expiry_does_not_duplicate_retried_batch(spark, send, folder, monkeypatch):
    monkeypatch.setattr(ingest, "instant", lambda: ts_at(0))
    table_name = allocate_scratch_table_name(spark, "books")
    stream = send(book(1, -7200), book(2, 0))

    def run_job():
        return ingest.BookIngestJob(
            spark, folder, table_name, lifetime="1 hour"
        ).catch_up(stream)

    for _ in range(2):
        with patch.object(
            AppendLog, "append_if_any", side_effect=RuntimeError("staged crash")
        ):
            with pytest.raises(StreamingQueryException, match="staged crash"):
                run_job()
    assert collect_values(run_job().history.read(), "seq") == [2]


def test_pipeline_stages_run_concurrently(spark, send, folder):
    def send_match(seq, **fields):
        row = make_raw_message(
            seq, type="match", trade_id=seq, side="buy", price="5", size="2", **fields
        )
        return send(row, schema=schemas.FEED_MESSAGES_SCHEMA)

    products_df = make_df(
        spark, schemas.PRODUCTS_SCHEMA, [(1, "BTC-USD"), (2, "ETH-USD")]
    )
    table_name = allocate_scratch_table_name(spark, "trades")
    pipeline = ingest.trade_path(
        spark, folder, table_name, "NORTHPIER", products_df, ["BTC-USD"]
    )
    queries = pipeline.start(send_match(1))
    try:
        wait_for(lambda: collect_values(pipeline.summary.view(), "volume_sells") == [2])
        send_match(2, product_id="ETH-USD")
        send_match(3)
        wait_for(lambda: collect_values(pipeline.summary.view(), "volume_sells") == [4])
        wait_for(
            lambda: sorted(collect_values(pipeline.ingest.history.read(), "seq"))
            == [1, 3]
        )
    finally:
        for query in queries:
            query.stop()


def test_book_feed_retains_levels_beyond_depth_and_rejects_out_of_order_batches(
    spark, send, folder
):
    topic = FolderTopic(spark, f"{folder}/topic")
    products_df = make_df(spark, schemas.PRODUCTS_SCHEMA, [(1, "BTC-USD")])
    job = publishing.BookFeedHandler(
        spark, folder, topic, "NORTHPIER", products_df, depth=1
    )

    def process_message(seq, **body):
        job.catch_up(
            send(make_raw_message(seq, **body), schema=schemas.FEED_MESSAGES_SCHEMA)
        )

    process_message(1, type="snapshot", bids=[["99", "2"], ["100", "1"]], asks=[])
    process_message(5, type="l2update", changes=[["buy", "100.00", "0"]])
    payloads = map(json.loads, collect_values(topic.read().orderBy("seq"), "payload"))
    assert [payload["bid"] for payload in payloads] == [{"100.0": 1}, {"99.0": 2}]
    with pytest.raises(
        StreamingQueryException, match="message 3 of BTC-USD came in a later"
    ):
        process_message(3, type="l2update", changes=[])


def test_kafka_offsets_map_to_unique_seq_across_partitions(spark):
    topic = open_topic(spark, "kafka://broker:9092/trades?partitions=2")
    assert topic == KafkaTopic(spark, "broker:9092", "trades", 2)
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = make_df(
        spark, schema, [(0, 7, ts_at(0), b"{}"), (1, 7, ts_at(0), None)]
    )
    assert collect_values(topic.envelopes(records_df), "seq", "payload") == [
        (14, "{}"),
        (15, None),
    ]


def test_kafka_records_are_keyed_by_symbol_and_ordered_by_offset_header(spark):
    rows = [(seq * 37 % 100, "AB"[seq % 2], "{}") for seq in range(100)]
    messages_df = make_df(
        spark, "seq bigint, symbol string, payload string", rows
    ).repartition(5)
    records_df = KafkaTopic(spark, "broker:9092", "trades").records(messages_df)
    records = collect_values(
        records_df.withColumn("task", spark_partition_id()), "key", "task", "headers"
    )
    for symbol in "AB":
        assert (
            len({partition_id for key, partition_id, _ in records if key == symbol})
            == 1
        )
        offsets = [
            int(headers[0]["value"]) for key, _, headers in records if key == symbol
        ]
        assert offsets == sorted(seq for seq, key, _ in rows if key == symbol)


def test_every_flush_is_logged_with_latency(spark, odd_tables):
    flushes = collect_rows(ingestion.ingest_freshness(spark, odd_tables))
    queries_by_topic = {
        "trades": ingestion.ingest_trades,
        "orderbooks": ingestion.ingest_books,
    }
    assert {row["topic"]: row["num_rows"] for row in flushes} == {
        topic: len(compute_expected_rows(query, odd_tables))
        for topic, query in queries_by_topic.items()
    }
    assert all(0 < row["flush_us"] < row["max_age_us"] for row in flushes)


def test_relayed_topics_contain_all_valid_messages_in_order(spark, tables):
    relayed_df = ingestion.publish_in_order(spark, tables)
    expected = run_duckdb(tables, ingestion_sql.RELAYED_MESSAGES).to_pylist()
    assert_same_rows(relayed_df.drop("topic_partition", "topic_offset"), expected)
    assignments = set(collect_values(relayed_df, "topic", "symbol", "topic_partition"))
    assert (
        len(assignments) == len({assignment[:2] for assignment in assignments})
        and len({assignment[::2] for assignment in assignments}) == 6
    )


def test_highly_compressible_backlog_is_split_into_small_partitions(
    spark, send, folder, monkeypatch
):
    monkeypatch.setattr(ingest, "TASK_TEXT_BYTES", 100_000, raising=False)
    levels = [(price, 1) for price in range(1, 60)]
    backlog = [message(book(n, n, levels)) for n in range(4_000)]
    backlog[7]["payload"] = None
    topic = AppendLog(spark, f"{folder}/topic", schemas.TOPIC_SCHEMA)
    topic.append(make_df(spark, schemas.TOPIC_SCHEMA, backlog).coalesce(1), 0)

    partition_counts = Counter()
    view = SimpleNamespace(
        apply=lambda batch_df, _: partition_counts.update(
            collect_values(batch_df, spark_partition_id())
        )
    )
    job = ingest.BookIngestJob(
        spark, folder, allocate_scratch_table_name(spark, "books"), [view]
    )
    job.catch_up(topic.stream())
    assert (
        partition_counts.total() == len(backlog) - 1
        and max(partition_counts.values()) <= len(backlog) / 4
    )
    assert sorted(collect_values(job.history.read(), "seq")) == [
        n for n in range(4_000) if n != 7
    ]
    assert collect_values(job.rejected.read(), "seq") == [7]
