"""Readers for input tables, each stored as a file or folder named ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.storage import HadoopPath

# Spark's minimum file split size, and the minimum stored message bytes per parsing task.
SCAN_TASK_BYTES = 4 << 20
PARSE_TASK_BYTES = 128 << 10

TABLE_SCHEMAS = {
    "trades": schemas.TRADES_SCHEMA,
    "books": schemas.BOOKS_SCHEMA,
    "trade_topic": schemas.TOPIC_SCHEMA,
    "book_topic": schemas.TOPIC_SCHEMA,
    "feed_messages": schemas.FEED_MESSAGES_SCHEMA,
    "order_messages": schemas.ORDER_MESSAGES_SCHEMA,
    "nested_books": schemas.NESTED_BOOKS_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "stock_files": schemas.STOCK_FILES_SCHEMA,
    "chain_transactions": schemas.CHAIN_TRANSACTIONS_SCHEMA,
}


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = get_table_path(folder, name)
    return _repartition_for_parsing(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(path), path
    )


def read_table_stream(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a stream, including files added later."""
    path = get_table_path(folder, name)
    return _repartition_for_parsing(
        read_parquet_stream(spark, path, TABLE_SCHEMAS[name], **options), path
    )


def _repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition a message file that is too small for Spark to split but expensive to parse."""
    size_bytes = (
        HadoopPath(df.sparkSession, path).file_size()
        if "payload" in df.columns
        else None
    )
    if size_bytes is None:
        return df
    num_partitions = min(
        size_bytes // PARSE_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, "seq")
        if num_partitions > 1 + 2 * size_bytes // SCAN_TASK_BYTES
        else df
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a single Parquet file, or all files under a folder, as a stream.

    ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
    """
    # Spark cannot stream from a plain path to a single file, but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    escaped_name = re.sub(r"([\\{}\[\]*?,])", r"\\\1", name)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(f"{parent}{separator}{{{escaped_name}}}")
