"""Append-only sinks for streaming jobs: Parquet logs, file-backed topics and Kafka topics."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.columns import named_struct
from tickloom.operators import running
from tickloom.sources.live_table import VersionedTable
from tickloom.sources.tables import read_parquet_stream
from tickloom.storage import HadoopPath
from tickloom.workspace import materialize


class AppendLog:
    """An append-only Parquet log that writes each batch ID exactly once.

    Each batch is written to a hidden path and then renamed, so it becomes visible atomically and a
    batch replayed after a restart is skipped. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self.schema = schema
        if not self.folder.exists():
            self.folder.create()

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already committed."""
        return self._place_of(batch_id).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        if not self.has(batch_id):
            temp_dir = self.folder.draft("_pending")
            df.select(StructType.fromDDL(self.schema).names).write.parquet(
                temp_dir.path
            )
            temp_dir.publish_as(self._place_of(batch_id))

    def append_if_any(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch only if non-empty. Intended for materialized, usually empty input."""
        if not df.isEmpty():
            self.append(df, batch_id)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(self.folder.path)

    def stream(self, **options: str) -> DataFrame:
        """Stream all rows as they are appended."""
        return read_parquet_stream(self.spark, self.folder.path, self.schema, **options)

    def _place_of(self, batch_id: int) -> HadoopPath:
        return self.folder / f"batch-{batch_id:012d}"


class Topic(Protocol):
    """A topic of JSON messages, ordered per symbol."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch of messages with ``seq``, ``symbol`` and ``payload`` columns."""

    def stream(self, **options: str) -> DataFrame:
        """Stream the messages with the schema ``schemas.TOPIC_SCHEMA``."""


class FolderTopic(AppendLog):
    """A file-backed topic that preserves the offsets assigned by the producer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, schemas.TOPIC_SCHEMA)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch of messages exactly once."""
        metadata_columns = {"topic_partition": lit(0), "broker_ts": current_timestamp()}
        self.append(messages.withColumns(metadata_columns), batch_id)


class PartitionedFileTopic(AppendLog):
    """A file-backed topic with Kafka-style partitions and per-partition offsets.

    Messages are hash-partitioned by symbol. Within a partition, ``topic_offset`` starts at 0 and
    increases in order of batch, then ``seq``. The number of partitions must never change.
    """

    def __init__(self, spark: SparkSession, folder: str, partitions: int) -> None:
        super().__init__(spark, folder, f"{schemas.TOPIC_SCHEMA}, topic_offset bigint")
        self.partitions = partitions
        self._lengths = VersionedTable(
            spark,
            f"{folder}/_state/lengths",
            "topic_partition int, length bigint",
            lambda df: df.groupBy("topic_partition").agg(
                F.sum("length").alias("length")
            ),
        )

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch of messages exactly once."""
        if self.has(batch_id):
            return
        partition = pmod(xxhash64("symbol"), lit(self.partitions)).cast("int")
        partitioned_df = materialize(
            messages.select("seq", "payload", partition.alias("topic_partition"))
        )
        self._lengths.merge(partitioned_df.withColumn("length", lit(1)), batch_id)
        numbered_df = running.with_running_aggregates(
            partitioned_df, ["topic_partition"], ["seq"], place=running.count()
        )
        base_offsets_df = broadcast(self._lengths.read(before=batch_id))
        metadata_columns = {
            "topic_offset": coalesce("length", lit(0)) + col("place") - 1,
            "broker_ts": current_timestamp(),
        }
        self.append(
            numbered_df.join(base_offsets_df, "topic_partition", "left").withColumns(
                metadata_columns
            ),
            batch_id,
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath.

    ``partitions`` is an upper bound on the topic's partition count and must never change. It is
    used to interleave per-partition offsets into a single unique ``seq``.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 1

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch of messages at least once."""
        writer = self.records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        )
        writer.option("kafka.enable.idempotence", "true").save()

    def records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records keyed by symbol, with ``seq`` in a header.

        Kafka only guarantees order per producer, so one task sends all of a symbol's batch rows.
        """
        seq_header = named_struct(
            key=lit("seq"), value=col("seq").cast("string").cast("binary")
        )
        return (
            messages.repartition("symbol")
            .sortWithinPartitions("seq")
            .select(
                col("symbol").alias("key"),
                col("payload").alias("value"),
                array(seq_header).alias("headers"),
            )
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream messages from the earliest available offset."""
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        reader = self.spark.readStream.format("kafka").option(
            "startingOffsets", "earliest"
        )
        return self.envelopes(reader.options(**kafka_options, **options).load())

    def envelopes(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to ``schemas.TOPIC_SCHEMA``."""
        partition_error = raise_error(
            f"{self.name} has more than {self.partitions} partitions"
        )
        partition = when(col("partition") < self.partitions, col("partition"))
        return records.select(
            (
                col("offset") * self.partitions + partition.otherwise(partition_error)
            ).alias("seq"),
            col("partition").alias("topic_partition"),
            col("timestamp").alias("broker_ts"),
            col("value").cast("string").alias("payload"),
        )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``kafka://host:port/name`` or a folder. Both accept ``?partitions=n``."""
    location, _, partitions = address.partition("?partitions=")
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"), int(partitions or 1))
    return (
        PartitionedFileTopic(spark, location, int(partitions))
        if partitions
        else FolderTopic(spark, location)
    )
