"""Streaming last-N views of any table, and changelogs of the rows added to and removed from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from tickloom.operators import changes
from tickloom.operators.ordering import tail_by
from tickloom.streaming.job import StreamJob
from tickloom.workspace import materialize

# Number of occurrences of a row in the changelog. A negative value retracts an earlier entry.
_MULTIPLICITY_COLUMN = "_times"


class LastNRows(StreamJob):
    """Maintain the last ``count`` rows per key, or for the whole table. Idle keys never expire.

    Duplicate rows each count towards the limit. Distinct rows should have distinct ``order_by``
    values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        count: int,
        by: Sequence[str] = (),
        order_by: Sequence[str] = ("seq",),
    ) -> None:
        super().__init__(spark, folder)
        self.count = count
        self.by = by
        self.order_by = order_by
        self.kept = self._table("kept", schema, self._newest)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.kept.merge(batch, batch_id)

    def view(self) -> DataFrame:
        """Return the retained rows; ``recency`` is 1 for the latest row of each key."""
        return self._newest(self.kept.read(), rank="recency")

    def _newest(self, df: DataFrame, rank: str | None = None) -> DataFrame:
        return tail_by(df, self.count, self.by, self.order_by, rank)


class LastNChangelog(StreamJob):
    """Maintain a last-N view (``tail``) and log the full rows added and removed in each cycle.

    ``cycle`` is a named, non-null expression that assigns each row to an update cycle, such as a
    one-second window or an offset range. This makes the changelog independent of micro-batch
    boundaries. When a batch continues a cycle started by an earlier batch, it appends corrections,
    which are netted out on read. ``part`` is a monotonically increasing integer expression of the
    cycle, used to partition the changelog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        cycle: Column,
        count: int,
        by: Sequence[str] = (),
        order_by: Sequence[str] = ("seq",),
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.tail = LastNRows(spark, folder, schema, count, by, order_by)
        self._cycle = cycle
        template_df = self.tail.kept.read().select(
            cycle,
            lit("").alias("change_type"),
            "*",
            lit(1).cast("bigint").alias(_MULTIPLICITY_COLUMN),
        )
        self._cycle_name = template_df.columns[0]
        self._entries = self._table(
            "changes", template_df.schema, _sum_multiplicities, part
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch.select(self.tail.kept.schema.names))
        if not self._entries.has(batch_id):
            self._entries.merge(self._news(incoming_df), batch_id)
        self.tail.apply(incoming_df, batch_id)

    def view(self, added: bool = True, removed: bool = True) -> DataFrame:
        """Return the changelog; ``added`` and ``removed`` select the change types to include."""
        change_types = [
            change_type
            for change_type, enabled in (
                (changes.ADDED, added),
                (changes.REMOVED, removed),
            )
            if enabled
        ]
        return _explode_by_multiplicity(
            self._entries.read().where(col("change_type").isin(change_types))
        )

    def _news(self, incoming_df: DataFrame) -> DataFrame:
        """Recompute the changelog from the batch's first cycle on, retracting existing entries."""
        tail, cycle_name = self.tail, self._cycle_name
        first_cycle_df = materialize(
            incoming_df.select(self._cycle).agg(F.min(cycle_name).alias("first"))
        )
        is_open_cycle = col(cycle_name) >= first_cycle_df.scalar()
        existing_df = self._entries.read(self._parts_from(incoming_df)).where(
            is_open_cycle
        )
        evicted_df = _explode_by_multiplicity(
            existing_df.where(col("change_type") == changes.REMOVED)
        )
        candidates_df = (
            incoming_df.unionByName(tail.kept.read())
            .unionByName(evicted_df.select(incoming_df.columns))
            .select(self._cycle, "*")
        )
        changelog_df = changes.tail_changelog(
            candidates_df, tail.count, tail.by, tail.order_by, cycle_name
        )
        retractions_df = existing_df.withColumn(
            _MULTIPLICITY_COLUMN, -col(_MULTIPLICITY_COLUMN)
        )
        return retractions_df.unionByName(
            changelog_df.where(is_open_cycle).withColumn(_MULTIPLICITY_COLUMN, lit(1))
        )

    def _parts_from(self, incoming_df: DataFrame) -> list[int] | None:
        if self._entries.part is None:
            return None
        batch_partitions = self._entries.parts_of(incoming_df.select(self._cycle))
        return [
            partition
            for partition in self._entries.parts()
            if batch_partitions and partition >= min(batch_partitions)
        ]


def _sum_multiplicities(entries: DataFrame) -> DataFrame:
    totals_df = entries.groupBy(entries.drop(_MULTIPLICITY_COLUMN).columns).agg(
        F.sum(_MULTIPLICITY_COLUMN).alias(_MULTIPLICITY_COLUMN)
    )
    return totals_df.where(col(_MULTIPLICITY_COLUMN) != 0)


def _explode_by_multiplicity(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        _MULTIPLICITY_COLUMN, explode(sequence(lit(1), _MULTIPLICITY_COLUMN))
    ).drop(_MULTIPLICITY_COLUMN)
