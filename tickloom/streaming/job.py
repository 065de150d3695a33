"""Base class and shared helpers for streaming jobs."""

import logging
import time
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.times import Duration, micros
from tickloom.sources.live_table import VersionedTable
from tickloom.sources.logs import AppendLog
from tickloom.workspace import scratch_scope

logger = logging.getLogger(__name__)

# Records which batch wrote each row in tables whose rows can be updated.
BATCH_ID_COLUMN = "batch_no"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one shared folder.

    Restarting a job on the same folder resumes it from the checkpoint. Spark may then replay the
    last batch, so ``apply`` must write only to sinks that are idempotent by batch ID.

    Most jobs keep their state in tables instead of Spark's keyed state store. Each micro-batch is
    then an ordinary query: it reuses the batch operators, spreads a hot key across many tasks, and
    never has to drop late rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.name = f"{type(self).__name__} in {self.folder}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations, such as decoding, to the stream before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the outputs with one prepared micro-batch."""

    def start(
        self, *streams: DataFrame, every: Duration | None = "1 second"
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or ``availableNow`` if it is None."""
        writer = (
            self.prepare(*streams)
            .writeStream.queryName(self.name)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._apply_in_scope)
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{micros(every)} microseconds").start()

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all available input, then stop."""
        await_all(self.start(*streams, every=None))
        return self

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with scratch_scope():
            self.apply(batch, batch_id)
        logger.info(
            "%s: batch %d took %.1f s",
            self.name,
            batch_id,
            time.monotonic() - start_time,
        )

    def _table(
        self, name: str, schema: str | StructType, *args, **options
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, *args, **options
        )

    def _log(self, name: str, schema: str) -> AppendLog:
        return AppendLog(self.spark, f"{self.folder}/{name}", schema)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def force_evaluation(batch: DataFrame) -> None:
    """Evaluate a batch and discard its rows. Stateful queries commit state only when evaluated."""
    batch.write.format("noop").mode("append").save()


def add_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a column with the ID of the batch writing the rows."""
    return rows.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))


def newest_per_symbol(rows: DataFrame) -> DataFrame:
    """Return all rows from each symbol's latest batch, as tagged by ``add_batch_id``."""
    batch_rank = rank().over(
        Window.partitionBy("symbol").orderBy(desc(BATCH_ID_COLUMN))
    )
    return rows.withColumn("_age", batch_rank).where(col("_age") == 1).drop("_age")
