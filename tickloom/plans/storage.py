"""Queries that load, write and maintain stored data. Each query runs on a scratch copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom import schemas
from tickloom.functions.payloads import broken
from tickloom.functions.times import to_timedelta, instant
from tickloom.operators.ordering import tail
from tickloom.plans.settings import AS_OF, SYMBOL
from tickloom.sources import files, wire
from tickloom.sources.history import BookHistory, TradeHistory
from tickloom.sources.logs import AppendLog
from tickloom.sources.tables import read_table, get_table_path
from tickloom.streaming.ingest import StreamCopyJob
from tickloom.workspace import (
    materialize,
    create_scratch_folder,
    allocate_scratch_table_name,
)

STOCK_TICKS = (
    "file_id bigint, ts timestamp, sym string, exchange string, side string, size bigint,"
    " price double, dollars double"
)


def expire_books(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order book history after applying a one-hour retention period.

    Raw books are by far the largest dataset, and their samples are stored separately. The books are
    loaded into a new history table, which is then expired as of the end of the history. Retained
    rows are unchanged, and expiration is idempotent.
    """
    history = BookHistory(spark, allocate_scratch_table_name(spark, "books"))
    history.append(read_table(spark, sf_dir, "books"), "import")
    return history.expire(AS_OF, "1 hour").read().select(*schemas.BOOK_COLUMNS)


def compact_trade_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trade history after deduplicating redelivered and resent trades.

    Duplicates inflate counts and volumes. The deduplication key is the market and trade ID, with
    the offset as a fallback when the ID is null. The first row to arrive is kept, and ``copies``
    holds the number of rows it represents.
    """
    history = TradeHistory(spark, allocate_scratch_table_name(spark, "trades"))
    history.append(read_table(spark, sf_dir, "trades"), "import")
    return history.compact().read().select(*schemas.TRADE_COLUMNS, "copies")


def rejected_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantine table of malformed messages from both topics, with rejection reasons.

    A malformed message must not stop ingestion or be dropped silently. ``reason`` is 'empty',
    'not_json' or 'bad_field'. The raw payload is preserved so that it can be repaired and
    replayed.
    """
    trades = wire.decode_trades(read_table(spark, sf_dir, "trade_topic"))
    books = wire.decode_books(read_table(spark, sf_dir, "book_topic"))
    rejected_trades = broken(trades, "broker_ts").withColumn("topic", lit("trades"))
    rejected_books = broken(books, "broker_ts").withColumn("topic", lit("orderbooks"))
    schema = f"topic string, {schemas.REJECTED_SCHEMA}"
    quarantine = AppendLog(spark, create_scratch_folder(spark, "quarantine"), schema)
    quarantine.append(rejected_trades.unionByName(rejected_books), 0)
    return quarantine.read()


def replace_symbol_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all trades partitioned by symbol, then overwrite partitions with the latest 1,000.

    Dynamic partition overwrite refreshes an export without a full rewrite. Symbols present in the
    latest trades retain only those trades, and all other partitions are left untouched.
    """
    trades = read_table(spark, sf_dir, "trades")
    table = files.PartitionedParquetTable(
        spark, create_scratch_folder(spark, "by-symbol"), schemas.TRADES_SCHEMA
    )
    table.add(trades)
    table.replace_partitions(materialize(tail(trades, 1000, ["seq"])))
    return table.read()


def follow_partitioned_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream one symbol's trades from a partitioned table that is written in two batches.

    This is the consumer side of a partitioned export. The job runs after each batch and resumes
    from its checkpoint, so each file is processed once. Only that symbol's partition is listed.
    """
    trades = read_table(spark, sf_dir, "trades")
    table = files.PartitionedParquetTable(
        spark, create_scratch_folder(spark, "by-symbol"), schemas.TRADES_SCHEMA
    )
    copy_job = StreamCopyJob(
        spark, create_scratch_folder(spark, "follower"), schemas.TRADES_SCHEMA
    )
    is_recent = col("ts") >= instant(AS_OF) - to_timedelta("5 minutes")
    for batch_df in (trades.where(~is_recent), trades.where(is_recent)):
        table.add(batch_df)
        copy_job.catch_up(table.stream(SYMBOL))
    return copy_job.view()


def load_chain_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load 15 columns from an external file of blockchain transactions.

    The explicit schema keeps columns added upstream from changing the result and prunes the large
    nested columns. Rows and values are returned unchanged.
    """
    path = get_table_path(sf_dir, "chain_transactions")
    return files.load_parquet(spark, path, schemas.CHAIN_TRANSACTIONS_SCHEMA)


def load_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stock ticks from all uploaded CSV files into one typed DataFrame.

    Uploads are saved as files and read back using each file's own header and inferred types.
    ``file_id`` identifies each row's source upload. Values that cannot be cast become null
    instead of failing the load.
    """
    upload_dir = create_scratch_folder(spark, "uploads")
    if not files.save_uploads(read_table(spark, sf_dir, "stock_files"), upload_dir):
        return spark.createDataFrame([], STOCK_TICKS)
    ticks = files.load_csv(
        spark, upload_dir, ["sym", "exchange", "side"], file_column="file_id"
    )
    ticks = ticks.withColumn("file_id", files.parse_upload_id("file_id"))
    return files.conform_to_schema(
        ticks.drop("ts").withColumnRenamed("timestamp", "ts"), STOCK_TICKS
    )
