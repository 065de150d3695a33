import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    ts_at,
    book,
    make_books_df,
    get_physical_plan,
    setting,
    trade,
    make_trades_df,
    collect_values,
)
from tickloom.operators.candles import latest_candles
from tickloom.sources.history import BookHistory, HistoryTable, TradeHistory, run_sql
from tickloom.sources.tables import read_table
from tickloom.storage import HadoopPath
from tickloom.workspace import allocate_scratch_table_name

SECONDS_PER_DAY = 86_400


def list_data_files(history):
    return sorted(Path(history.files.path.removeprefix("file:")).rglob("*.parquet"))


@pytest.fixture
def trades(spark):
    history = TradeHistory(spark, allocate_scratch_table_name(spark, "trades"))
    history.append(
        make_trades_df(spark, trade(1, 0), trade(1, 0), trade(2, 1, trade_id=None)), "a"
    )
    next_month_duplicate = trade(3, SECONDS_PER_DAY, price=5, trade_id=1)
    return history.append(
        make_trades_df(spark, next_month_duplicate, trade(4, 1, trade_id=None)), "b"
    )


def test_append_is_idempotent_and_persists_after_reopening(spark, trades):
    for _ in range(2):
        trades.append(make_trades_df(spark, trade(9, 0)), "c")
    assert sorted(collect_values(TradeHistory(spark, trades.name).read(), "seq")) == [
        1,
        1,
        2,
        3,
        4,
        9,
    ]


def test_sync_discovers_partition_written_by_another_process(trades):
    march_dir = list_data_files(trades)[-1].parent
    shutil.copytree(march_dir, march_dir.with_name("ts_month=202404"))
    assert collect_values(trades.sync().read(since="2024-03-01"), "seq") == [3, 3]


def test_batches_share_a_partition_and_expire_as_one_range(spark):
    history = BookHistory(spark, allocate_scratch_table_name(spark, "books"))
    for batch_id in range(6):
        history.append(
            make_books_df(spark, book(batch_id, -7200 if batch_id in (0, 1, 3) else 0)),
            "job",
            batch_id,
        )
    later_files = list_data_files(history)[4:]
    assert spark.sql(f"SHOW PARTITIONS {history.name}__files").count() == 1

    reopened = BookHistory(spark, history.name).expire(ts_at(0))
    assert [
        (batch_range.first, batch_range.last) for batch_range in reopened._hidden()
    ] == [(0, 3)]
    for path in reopened.retired_files():
        Path(path.removeprefix("file:")).write_text(
            "made-up damage that no reader may meet"
        )
    assert sorted(collect_values(spark.table(history.name), "seq")) == [2, 4, 5]
    assert set(later_files) < set(list_data_files(history))


def test_retry_completes_partially_committed_batch(spark, trades):
    batch_df = make_trades_df(spark, trade(8, 0), trade(9, SECONDS_PER_DAY))
    original_publish = HadoopPath.publish_as

    def fail_on_march_partition(source, target):
        if "ts_month=202403" in target.path:
            raise InterruptedError
        return original_publish(source, target)

    with patch.object(HadoopPath, "publish_as", fail_on_march_partition), pytest.raises(
        InterruptedError
    ):
        trades.append(batch_df, "c")
    resumed = TradeHistory(spark, trades.name).compact().append(batch_df, "c")
    assert sorted(collect_values(resumed.read(), "seq")) == [1, 2, 4, 8, 9]


def test_files_are_sorted_by_symbol_and_time(spark, odd_tables):
    history = TradeHistory(spark, allocate_scratch_table_name(spark, "trades"))
    unsorted_df = read_table(spark, odd_tables, "trades")
    for step in (lambda: history.append(unsorted_df, "a"), history.compact):
        for file in list_data_files(step()):
            keys = pq.read_table(file, columns=["symbol", "ts"])
            assert keys == keys.sort_by([("symbol", "ascending"), ("ts", "ascending")])


def test_time_range_prunes_month_partitions(trades):
    march_df = trades.read(since="2024-03-01", until="2024-03-02")
    assert collect_values(march_df, "seq") == [3]
    assert "ts_month=202402" not in get_physical_plan(march_df)


def test_repeated_compaction_preserves_duplicate_counts(trades):
    for _ in range(2):
        rows = collect_values(trades.compact().read(), "seq", "copies")
        assert sorted(rows) == [(1, 3), (2, 1), (4, 1)]
    assert len(list_data_files(trades)) == 1


def test_compaction_splits_trades_with_same_timestamp_across_files(spark):
    history = TradeHistory(spark, allocate_scratch_table_name(spark, "trades"))
    history.append(make_trades_df(spark, *[trade(n, 0) for n in range(800)]), "burst")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in list_data_files(history.compact())
        ]
    assert sum(row_counts) == 800 and max(row_counts) < 200


@pytest.mark.parametrize("failing_step", [1, 2, 3])
@pytest.mark.parametrize("takes_effect", [False, True])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    trades, failing_step, takes_effect
):
    original_hide = HistoryTable._hide
    steps = iter(range(1, 9))

    def hide_with_injected_failure(history, batches, **kwargs):
        should_fail = next(steps) == failing_step
        if takes_effect or not should_fail:
            original_hide(history, batches, **kwargs)
        if should_fail:
            raise InterruptedError

    with patch.object(HistoryTable, "_hide", hide_with_injected_failure), pytest.raises(
        InterruptedError
    ):
        trades.compact()
    assert sum(collect_values(trades.read(), "copies")) == 5
    assert sorted(collect_values(trades.compact().read(), "seq", "copies")) == [
        (1, 3),
        (2, 1),
        (4, 1),
    ]


def test_expiry_deletes_old_files_and_keeps_fresh_files(spark):
    history = BookHistory(spark, allocate_scratch_table_name(spark, "books"))
    history.append(make_books_df(spark, book(5, 60)), "fresh")
    fresh_files = list_data_files(history)
    history.append(
        make_books_df(spark, book(1, -40 * SECONDS_PER_DAY), book(2, -7200)),
        "old 'one'",
    )
    history.append(
        make_books_df(spark, book(3, -3599.000001), book(4, -3599)), "straddling"
    )

    assert sorted(collect_values(history.expire(ts_at(0), "1 hour").read(), "seq")) == [
        4,
        5,
    ]
    files = list_data_files(history)
    assert sum(pq.read_metadata(file).num_rows for file in files) == 2
    assert set(fresh_files) < set(files)
    assert list_data_files(history.expire(ts_at(0), "1 hour")) == files
    assert list_data_files(history.expire(ts_at(SECONDS_PER_DAY), "1 hour")) == []


def test_expiry_soft_deletes_files_written_by_another_run(spark):
    writer = BookHistory(spark, allocate_scratch_table_name(spark, "books"))
    writer.append(
        make_books_df(spark, book(1, -7200), book(2, -60), book(3, 0)), "it's \\ old"
    )
    files = list_data_files(writer)

    reopened = BookHistory(spark, writer.name)
    for as_of, expected_seqs in ((ts_at(0), [2, 3]), (ts_at(3550), [3])):
        assert (
            sorted(collect_values(reopened.expire(as_of).read(), "seq"))
            == expected_seqs
        )
        assert sorted(collect_values(spark.table(writer.name), "seq")) == expected_seqs
        assert sorted(collect_values(writer.read(), "seq")) == expected_seqs
    assert set(files) < set(list_data_files(reopened))

    for path in reopened.retired_files():
        Path(path.removeprefix("file:")).unlink()
    assert [pq.read_metadata(file).num_rows for file in list_data_files(reopened)] == [
        1
    ]
    assert reopened.expire(ts_at(3550)).retired_files() == []
    assert collect_values(reopened.read(), "seq") == [3]


def test_compact_since_skips_earlier_partitions(trades):
    february_files = [file for file in list_data_files(trades) if "202402" in str(file)]
    assert sorted(collect_values(trades.compact(since="2024-03-15").read(), "seq")) == [
        1,
        1,
        2,
        3,
        4,
    ]
    assert set(february_files) < set(list_data_files(trades))


def test_latest_row_queries_read_only_required_partitions(spark):
    # Days -1 and 0 are in February and days 1 and 2 in March, but all four are in one week.
    days = [-90, -60, -1, 0, 1, 2]
    trades_df = make_trades_df(
        spark,
        *[trade(n, day * SECONDS_PER_DAY, price=n + 1) for n, day in enumerate(days)],
    )
    history = TradeHistory(spark, allocate_scratch_table_name(spark, "trades")).append(
        trades_df, "all"
    )
    assert history.newest_months(lambda df: df.count() >= 2).count() == 2
    assert collect_values(history.latest_ticks(["BTC-USD"], 3), "seq") == [3, 4, 5]
    assert history.latest_ticks(["BTC-USD"], 99).count() == 6
    for count in (1, 9):
        weekly_args = (["BTC-USD"], count, "1 week")
        assert_same_rows(
            history.latest_candles(*weekly_args),
            latest_candles(trades_df, *weekly_args),
        )


def test_bound_parameters_prevent_sql_injection(spark, trades):
    tables = {"trades": trades.read()}
    statement = "SELECT * FROM trades WHERE symbol = :symbol"
    assert_same_rows(
        run_sql(spark, tables, statement, {"symbol": "BTC-USD"}), trades.read()
    )
    assert run_sql(spark, tables, statement, {"symbol": "x' OR '1' = '1"}).isEmpty()
