import csv
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.brute_force import load
from tests.helpers import (
    assert_same_rows,
    ts_at,
    trade,
    make_trades_df,
    collect_values,
    write_tables,
)
from tickloom import schemas
from tickloom.plans.storage import load_csv_files
from tickloom.sources import files
from tickloom.sources.tables import read_table_stream
from tickloom.streaming.ingest import StreamCopyJob

HEADER = "timestamp,sym,exchange,side,size,price,dollars"
COLUMN_PARSERS = {
    "ts": datetime.fromisoformat,
    "sym": str,
    "exchange": str,
    "side": str,
}
COLUMN_PARSERS |= {"size": int, "price": float, "dollars": float}


def test_csv_parsing_matches_stdlib_csv_reader(spark, tables):
    expected = [
        {"file_id": upload["file_id"]}
        | {
            name: COLUMN_PARSERS[name](text) if text else None
            for name, text in zip(COLUMN_PARSERS, fields)
        }
        for upload in load(tables, "stock_files")
        for fields in csv.reader((upload["content"] or "").splitlines()[1:])
        if fields
    ]
    assert_same_rows(load_csv_files(spark, tables), expected)


def test_malformed_csv_values_become_null(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        '2024-02-29T12:00:00.000001Z, A ,"SÜD, ""OLD""",buy,3,1.5,4.5,surplus',
        "",
        "soon,B,,sell,2.5,n/a",
    ]
    contents = [None, "", HEADER, "\r\n".join([HEADER, *lines])]
    ticks_df = load_csv_files(
        spark, write_tables(tmp_path, stock_files=enumerate(contents))
    )
    assert collect_values(ticks_df, *ticks_df.columns) == [
        (3, ts_at(1e-6), " A ", 'SÜD, "OLD"', "buy", 3, 1.5, 4.5),
        (3, None, "B", None, "sell", None, None, None),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    contents = [
        f"{HEADER}\n,A,X,buy,3,2,6\n   \n",
        "timestamp,exchange,sym,side,size,dollars,price\r\n,Y,B,sell,2,5.5,2.75\r\n",
        "sym,remark,size\n  \nC,new,many",
    ]
    ticks_df = load_csv_files(
        spark, write_tables(tmp_path, stock_files=enumerate(contents))
    )
    assert collect_values(
        ticks_df.orderBy("file_id", "sym"), *ticks_df.drop("ts").columns
    ) == [
        (0, None, None, None, None, None, None),
        (0, "A", "X", "buy", 3, 2.0, 6.0),
        (1, "B", "Y", "sell", 2, 2.75, 5.5),
        (2, "  ", None, None, None, None, None),
        (2, "C", None, None, None, None, None),
    ]


def test_load_csv_widens_types_across_files_with_special_character_names(
    spark, tmp_path
):
    contents = {
        "a +%20[1].csv": "x,y\n1,1\n",
        "{b}*.csv": "y,x\nno,1.5\n",
        "c.csv": "x\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    loaded_df = files.load_csv(spark, str(tmp_path))
    assert sorted(collect_values(loaded_df, "x", "y")) == [(1.0, "1"), (1.5, "no")]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        files.load_csv(spark, f"{tmp_path}/nowhere")
    with pytest.raises(FileNotFoundError, match="trade_topic"):
        read_table_stream(spark, str(tmp_path), "trade_topic")


def test_load_parquet_reads_nanosecond_timestamps(spark, tmp_path):
    timestamps = [ts_at(1e-6), None]
    path = f"{tmp_path}/export.parquet"
    pq.write_table(
        pa.table({"ts": pa.array(timestamps, pa.timestamp("ns", "UTC"))}), path
    )
    loaded_df = files.load_parquet(spark, path, "ts timestamp", in_nanos=["ts"])
    assert collect_values(loaded_df, "ts") == timestamps


def test_partition_overwrite_preserves_other_partition_files_and_values(
    spark, tmp_path
):
    symbols = ["007", "a/b=c", "btc-usd", " Ø%20", "BTC-USD"]
    table = files.PartitionedParquetTable(spark, str(tmp_path), schemas.TRADES_SCHEMA)
    table.add(
        make_trades_df(spark, *[trade(n, 0, symbol=s) for n, s in enumerate(symbols)])
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    table.replace_partitions(make_trades_df(spark, trade(9, 0)))
    assert collect_values(table.read().orderBy("seq"), "symbol") == symbols
    assert [file.parent.name for file in original_files if not file.exists()] == [
        "symbol=BTC-USD"
    ]


@pytest.mark.parametrize("symbol", ["", "a/b, {c}*"])
def test_partition_stream_can_start_before_partition_exists(spark, tmp_path, symbol):
    table = files.PartitionedParquetTable(
        spark, f"{tmp_path}/data", schemas.TRADES_SCHEMA
    )
    for seq, batch_symbol in enumerate(["other", symbol, symbol]):
        table.add(make_trades_df(spark, trade(seq, 0, symbol=batch_symbol)))
        job = StreamCopyJob(spark, f"{tmp_path}/job", schemas.TRADES_SCHEMA)
        job.catch_up(table.stream(symbol))
    assert_same_rows(job.view(), table.read().where("seq > 0"))
    assert collect_values(job.view(), "symbol") == [symbol, symbol]


def test_numeric_looking_strings_are_not_cast(spark, tmp_path):
    data_dir = write_tables(tmp_path, stock_files=[(1, f"{HEADER}\n,007,,,1,2,2\n")])
    assert collect_values(load_csv_files(spark, data_dir), "sym", "price") == [
        ("007", 2.0)
    ]
