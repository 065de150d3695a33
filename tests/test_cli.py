import subprocess
import sys
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import tickloom
from tests.brute_force import compute_expected_rows
from tests.helpers import (
    FAST_JVM_OPTIONS,
    assert_same_rows,
    ts_at,
    make_df,
    message,
    trade,
    collect_values,
)
from tickloom import schemas
from tickloom.cli import COMMANDS, main
from tickloom.plans import books, ingestion, live, storage, trades
from tickloom.plans.catalog import discover_queries
from tickloom.plans.settings import AS_OF
from tickloom.sources import wire
from tickloom.sources.files import PartitionedParquetTable
from tickloom.sources.history import BookHistory, TradeHistory
from tickloom.sources.logs import FolderTopic
from tickloom.sources.tables import read_table, get_table_path
from tickloom.streaming.ingest import StreamCopyJob


@pytest.fixture
def result_of(spark, tmp_path):
    run_ids = count()

    def run(*arguments):
        output_path = f"{tmp_path}/result-{next(run_ids)}"
        main([*arguments, "--out", output_path])
        return spark.read.parquet(output_path)

    return run


@pytest.fixture
def subscription(odd_tables):
    source, products = (
        get_table_path(odd_tables, name) for name in ("feed_messages", "products")
    )
    return [
        "--source",
        source,
        "--products",
        products,
        "--exchange",
        "NORTHPIER",
        "--once",
    ]


@pytest.fixture
def once(tmp_path):
    return ["--folder", f"{tmp_path}/job", "--once"]


@pytest.fixture(scope="module")
def stored(spark, odd_tables):
    """Load the edge-case trades and books into history tables and return the --database option."""
    TradeHistory(spark, "odd.trades").append(
        read_table(spark, odd_tables, "trades"), "import"
    )
    BookHistory(spark, "odd.books").append(
        read_table(spark, odd_tables, "books"), "import"
    )
    return ["--database", "odd"]


def test_every_command_and_query_has_help_text(capsys):
    for function, _ in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([function.__name__.replace("_", "-"), "--help"])
    main(["queries"])
    listing = capsys.readouterr().out
    for name in discover_queries():
        main(["describe", name])
        summary, description = capsys.readouterr().out.split("\n\n")
        assert summary in listing and description


def test_query_command_runs_catalog_query(result_of, odd_tables):
    actual_df = result_of("query", "last_trade", "--data", odd_tables)
    assert_same_rows(actual_df, compute_expected_rows(trades.last_trade, odd_tables))


@pytest.mark.parametrize(
    ("command", "query"),
    [
        ("market-trades --symbol btc-usd --exchange NorthPier", trades.filter_trades),
        (
            "trades-in-range --column size --between 1000 10000",
            trades.filter_size_range,
        ),
    ],
)
def test_commands_filter_trade_history(result_of, stored, odd_tables, command, query):
    assert_same_rows(
        result_of(*command.split(), *stored), compute_expected_rows(query, odd_tables)
    )


def test_book_bins_returns_recent_books_for_market(result_of, stored, odd_tables):
    market_args = ["--symbol", "BTC-USD", "--exchange", "NORTHPIER"]
    window_args = ["--as-of", AS_OF, "--lookback", "20 seconds", "--width", "5 seconds"]
    actual_df = result_of("book-bins", *market_args, *window_args, *stored)
    assert_same_rows(
        actual_df, compute_expected_rows(books.recent_book_bins, odd_tables)
    )


def test_poll_ticks_matches_latest_ticks(result_of, stored, once):
    common_args = ["--symbols", "BTC-USD", "ETH-USD", *stored]
    polled_df = result_of("poll-ticks", "--ticks", "7", *common_args, *once)
    assert_same_rows(polled_df, result_of("latest-ticks", "--count", "7", *common_args))


def test_publishes_latest_books_from_history(spark, stored, odd_tables, once, tmp_path):
    main(["publish-latest-books", *stored, "--topic", f"{tmp_path}/topic", *once])
    published_df = wire.decode_latest_books(
        FolderTopic(spark, f"{tmp_path}/topic").read()
    )
    expected = compute_expected_rows(ingestion.republish_latest_books, odd_tables)
    assert_same_rows(published_df.drop("seq", "broker_ts"), expected)


def test_view_commands_apply_settings_and_advance_clock(
    spark, result_of, once, tmp_path
):
    topic, folder_args = f"{tmp_path}/topic", once[:2]
    FolderTopic(spark, topic).append(
        make_df(spark, schemas.TOPIC_SCHEMA, [message(trade(1, 7))]), 0
    )
    view_args = ["closed-bins", "--set", "width=1 minute"]
    main(
        ["keep", *view_args, "--topics", topic, "--read", "maxFilesPerTrigger=9", *once]
    )
    assert result_of("show", *view_args, *folder_args).isEmpty()
    main(
        ["advance-clock", "closed-bins", *folder_args, "--as-of", ts_at(70).isoformat()]
    )
    assert collect_values(result_of("show", *view_args, *folder_args), "ts_bin") == [
        ts_at(0)
    ]
    with pytest.raises(SystemExit, match="colour"):
        main(["show", "closed-bins", "--set", "colour=red", *folder_args])


def test_backfills_candles(spark, result_of, odd_tables, once, tmp_path):
    topic = f"{tmp_path}/topic"
    FolderTopic(spark, topic).append(read_table(spark, odd_tables, "trade_topic"), 0)
    main(
        [
            "backfill-candles",
            get_table_path(odd_tables, "trades"),
            "--topic",
            topic,
            *once,
        ]
    )
    expected = compute_expected_rows(ingestion.backfill_candles, odd_tables)
    assert_same_rows(result_of("show", "candles", *once[:2]), expected)


def test_loads_and_streams_files(spark, result_of, tables, odd_tables, once, tmp_path):
    transactions_df = result_of(
        "load-parquet", get_table_path(tables, "chain_transactions")
    )
    assert_same_rows(
        transactions_df, compute_expected_rows(storage.load_chain_transactions, tables)
    )
    (tmp_path / "ticks.csv").write_text("sym,size\nA,3\n")
    assert collect_values(
        result_of("load-csv", f"{tmp_path}/ticks.csv"), "sym", "size"
    ) == [("A", 3)]

    source_table = PartitionedParquetTable(
        spark, f"{tmp_path}/export", schemas.TRADES_SCHEMA
    )
    source_table.add(read_table(spark, odd_tables, "trades"))
    main(["follow", "--source", source_table.path, "--symbol", "BTC-USD", *once])
    copied_df = StreamCopyJob(spark, once[1], schemas.TRADES_SCHEMA).view()
    assert_same_rows(
        copied_df, compute_expected_rows(storage.follow_partitioned_folder, odd_tables)
    )


def test_builds_ladder_from_nested_snapshots(result_of, odd_tables, once):
    ladder_df = result_of(
        "nested-ladder", "--source", get_table_path(odd_tables, "nested_books"), *once
    )
    assert_same_rows(
        ladder_df, compute_expected_rows(live.latest_nested_ladder, odd_tables)
    )


def test_trade_pipeline_end_to_end(result_of, subscription, odd_tables, tmp_path):
    topic = f"{tmp_path}/topic"
    db_args = ["--database", "command_line"]
    main(
        [
            "publish-trades",
            *subscription,
            "--topic",
            topic,
            "--folder",
            f"{tmp_path}/feed",
        ]
    )
    main(
        [
            "store",
            "trades",
            "--topic",
            topic,
            *db_args,
            "--folder",
            f"{tmp_path}/in",
            "--once",
        ]
    )
    main(
        [
            "keep",
            "candles",
            "--topics",
            topic,
            "--folder",
            f"{tmp_path}/candles",
            "--once",
        ]
    )
    main(
        [
            "stitch",
            "--topic",
            topic,
            *db_args,
            "--folder",
            f"{tmp_path}/stitch",
            "--once",
        ]
    )
    main(["compact", *db_args])

    candles_df = result_of("show", "candles", "--folder", f"{tmp_path}/candles")
    assert_same_rows(
        candles_df, compute_expected_rows(ingestion.feed_to_candles, odd_tables)
    )
    sql_candles_df = result_of(
        "sql", "FROM candles", "--candles", f"{tmp_path}/candles", *db_args
    )
    assert_same_rows(sql_candles_df.drop("notional"), candles_df)
    relay_args = [
        "--to",
        f"{tmp_path}/out?partitions=2",
        "--folder",
        f"{tmp_path}/relay",
        "--once",
    ]
    main(["relay", "trades", "--topic", topic, *relay_args])
    assert pq.read_table(tmp_path / "out").num_rows == pq.read_table(topic).num_rows
    for command in ("latest-candles", "latest-ticks"):
        assert (
            result_of(command, "--symbols", "BTC-USD", "--count", "2", *db_args).count()
            == 2
        )
    statement = "SELECT seq FROM trades WHERE symbol = :symbol"
    stored_df = result_of("sql", statement, "--value", "symbol=ETH-USD", *db_args)
    panels_df = result_of(
        "dashboard", "--symbol", "eth-usd", "--folder", f"{tmp_path}/stitch"
    )
    filtered_df = panels_df.where("panel = 'filtered'")
    assert (
        sorted(collect_values(filtered_df, "seq"))
        == sorted(collect_values(stored_df, "seq"))
        != []
    )


@pytest.mark.slow
def test_history_persists_across_processes(subscription, odd_tables, tmp_path):
    def run_in_new_process(*arguments):
        settings = [
            f"spark.sql.warehouse.dir={tmp_path}/tables",
            "spark.sql.shuffle.partitions=2",
        ]
        settings.append(f"spark.driver.extraJavaOptions={FAST_JVM_OPTIONS}")
        command = [
            sys.executable,
            "-m",
            "tickloom",
            *[f"--conf={s}" for s in settings],
            *arguments,
        ]
        root = Path(tickloom.__file__).parents[1]
        return subprocess.check_output(command, cwd=root, text=True, timeout=300)

    run_in_new_process(
        "capture", "books", *subscription, "--folder", f"{tmp_path}/path"
    )
    for expired_path in run_in_new_process(
        "expire", "--as-of", "2024-02-29T13:00:59"
    ).splitlines():
        Path(expired_path.removeprefix("file:")).unlink()
    sample_args = [
        "--samples",
        f"{tmp_path}/path/samples",
        "--out",
        f"{tmp_path}/samples",
    ]
    run_in_new_process("sql", "SELECT ts FROM book_samples", *sample_args)
    expected_ts = [
        book["ts"]
        for book in compute_expected_rows(ingestion.feed_to_book_samples, odd_tables)
    ]
    assert sorted(pq.read_table(tmp_path / "samples")["ts"].to_pylist()) == sorted(
        expected_ts
    )

    files = (tmp_path / "tables").rglob("*.parquet")
    retained_seqs = [
        seq for file in files for seq in pq.read_table(file)["seq"].to_pylist()
    ]
    published = compute_expected_rows(ingestion.publish_book_feed, odd_tables)
    assert (
        sorted(retained_seqs)
        == [book["seq"] for book in published if book["ts"] >= ts_at(60)]
        != []
    )
