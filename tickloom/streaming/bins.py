"""Streaming trade aggregations that expose each time bin only after it closes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom import schemas
from tickloom.functions.payloads import filter_valid_messages
from tickloom.functions.times import (
    EPOCH,
    Duration,
    Instant,
    bin_number,
    floor_time,
    instant,
    micros,
)
from tickloom.operators import trades
from tickloom.sources import wire
from tickloom.storage import CommitLog, HadoopPath
from tickloom.streaming.job import StreamJob
from tickloom.workspace import cached, materialize

HEARTBEAT_INTERVAL = "10 seconds"
_TOTALS_SCHEMA = "ts_bin timestamp, ts_last timestamp, num_ticks bigint, volume double"
_OPEN_TOTALS_SCHEMA = f"{_TOTALS_SCHEMA}, seq_last bigint"


def _micros_to_timestamp(epoch_micros: int | None) -> Column:
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


class ClosedBinsJob(StreamJob):
    """Maintains per-bin totals, hiding the open bin. Late trades update already published bins.

    The open bin is the one containing the last trade to arrive. It is also published once the clock
    is more than one bin width past its start. Broker timestamps and ``advance_clock`` both advance
    the clock.
    """

    def __init__(
        self, spark: SparkSession, folder: str, width: Duration = "5 seconds"
    ) -> None:
        super().__init__(spark, folder)
        self.width = width
        partition_expr = bin_number("ts_bin", "1 day")
        self._bins = self._table(
            "bins", _OPEN_TOTALS_SCHEMA, _merge_totals, partition_expr
        )
        self._clock = CommitLog(HadoopPath(spark, self.folder) / "clock", keep=16)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Invalid messages also advance the clock, so keep them with a null timestamp (and no bin).
        ts = when(isnull("reason"), col("ts")).alias("ts")
        return wire.decode_trades(stream).select("seq", "broker_ts", ts, "size")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        metadata = self._bins.notes()
        has_bin = isnotnull("ts_bin")
        with cached(
            trades.bin_totals(batch, self.width, heard=F.max("broker_ts"))
        ) as totals:
            metadata["clock"], last_bin = totals.agg(
                greatest(F.max(unix_micros("heard")), lit(metadata.get("clock"))),
                F.max(
                    when(
                        has_bin,
                        struct("seq_last", unix_micros("ts_bin").alias("start")),
                    )
                ),
            ).first()
            if last_bin is not None and last_bin.seq_last >= metadata.get(
                "last_seq", last_bin.seq_last
            ):
                metadata |= {"last_seq": last_bin.seq_last, "last_bin": last_bin.start}
            self._bins.merge(totals.where(has_bin), batch_id, metadata)

    def advance_clock(self, now: Instant | None = None) -> None:
        """Advance the clock to ``now`` so that the last bin of an idle source is published."""
        now_micros = micros(instant(now) - EPOCH)
        if now_micros > (self._clock.newest() or 0):
            self._clock.write(now_micros, {})

    def view(self) -> DataFrame:
        """Return the currently published bins."""
        bins, metadata = self._bins.read_with_notes()
        clock = greatest(
            _micros_to_timestamp(metadata.get("clock")),
            _micros_to_timestamp(self._clock.newest()),
        )
        last_bin = _micros_to_timestamp(metadata.get("last_bin"))
        closed_bins = bins.where(
            trades.is_bin_closed(
                last_bin, floor_time(clock, HEARTBEAT_INTERVAL), self.width
            )
        )
        return closed_bins.drop("seq_last").withColumn("last_bin", last_bin)


def _merge_totals(bins: DataFrame) -> DataFrame:
    return bins.groupBy("ts_bin").agg(
        F.max("seq_last").alias("seq_last"),
        max_by("ts_last", "seq_last").alias("ts_last"),
        F.sum("num_ticks").alias("num_ticks"),
        F.sum("volume").alias("volume"),
    )


class FinalizedBinsJob(StreamJob):
    """Appends each bin to the ``bins`` log once, when event time is ``lateness`` past its end.

    Heartbeats are unioned with the trades to close the last bin of an idle source. They come from
    ``advance_clock`` and, optionally, the wall clock. A trade whose bin has already closed goes to
    the ``late`` log, so every trade is either counted or logged. Open bins are stored in a table
    because Spark's built-in watermark would silently drop such trades.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: Duration = "5 seconds",
        lateness: Duration = "0 seconds",
        wall_clock: bool = False,
    ) -> None:
        super().__init__(spark, folder)
        self.width = width
        self.lateness = lateness
        self.wall_clock = wall_clock
        self.bins = self._log("bins", _TOTALS_SCHEMA)
        self.late = self._log("late", schemas.TRADES_SCHEMA)
        self._open = self._table("open", _OPEN_TOTALS_SCHEMA)
        self._clock = self._log("clock", "ts timestamp")

    def advance_clock(self, now: Instant | None = None) -> None:
        """Emit a heartbeat at ``now`` to close the bins that have ended by then."""
        now_micros = micros(instant(now) - EPOCH)
        single_row = self.spark.range(1, numPartitions=1)
        self._clock.append(
            single_row.select(_micros_to_timestamp(now_micros).alias("ts")),
            batch_id=now_micros,
        )

    def view(self) -> DataFrame:
        """Return the bins finalized so far."""
        return self.bins.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        clock_stream = self._clock.stream()
        if self.wall_clock:
            rate_stream = (
                self.spark.readStream.format("rate").option("numPartitions", 1).load()
            )
            clock_stream = clock_stream.unionByName(
                rate_stream.select(col("timestamp").alias("ts"))
            )
        heartbeats = clock_stream.select(
            floor_time("ts", HEARTBEAT_INTERVAL).alias("ts")
        )
        valid_trades = filter_valid_messages(wire.decode_trades(stream)).select(
            *schemas.TRADE_COLUMNS
        )
        return valid_trades.unionByName(heartbeats, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._open.has(batch_id):
            return
        with cached(batch):
            prev_max_ts = self._open.notes().get("seen")
            max_ts = batch.agg(
                greatest(F.max(unix_micros("ts")), lit(prev_max_ts))
            ).first()[0]
            new_trades = batch.where(isnotnull("seq"))
            is_late = self._is_closed("ts", prev_max_ts)
            self.late.append_if_any(new_trades.where(is_late), batch_id)

            batch_totals = trades.bin_totals(new_trades.where(~is_late), self.width)
            totals = materialize(
                _merge_totals(batch_totals.unionByName(self._open.read()))
            )
        is_final = self._is_closed("ts_bin", max_ts)
        self.bins.append_if_any(totals.where(is_final), batch_id)
        self._open.replace(totals.where(~is_final), batch_id, {"seen": max_ts})

    def _is_closed(self, ts_col: str, max_ts: int | None) -> Column:
        """Check whether the bin of ``ts_col`` is closed, given the max event time in epoch micros."""
        if max_ts is None:
            return lit(False)
        return col(ts_col) < floor_time(
            _micros_to_timestamp(max_ts - micros(self.lateness)), self.width
        )
