"""Historical trade and order book storage in catalog tables partitioned by month."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.times import (
    Duration,
    Instant,
    to_timedelta,
    expiry_time,
    instant,
    month_key,
    to_epoch_nanos,
)
from tickloom.operators import candles, trades
from tickloom.operators.quality import without_copies
from tickloom.sources.tables import read_parquet_stream
from tickloom.storage import TempPath, CommitLog, HadoopPath

logger = logging.getLogger(__name__)

_MAINTENANCE_WRITER = "maintenance"
_RETAINED_LOG_ENTRIES = 16
# Data files are named <month>-<writer>.<batch>.<rest>; the <month>-<writer> prefix is the *series*.
_FILE_SERIES_SQL = "substring_index(_metadata.file_name, '.', 1)"
_FILE_BATCH_ID_SQL = "CAST(split_part(_metadata.file_name, '.', 2) AS BIGINT)"


class _BatchRange(NamedTuple):
    """An inclusive range of batch IDs for one writer in one month partition."""

    series: str
    first: int
    last: int

    @property
    def month(self) -> int:
        return int(self.series.rpartition("-")[0])


class HistoryTable:
    """A Parquet table partitioned by month, with its active rows exposed as the view ``name``.

    Appends are idempotent per writer and batch ID. Both are recorded in file names rather than in
    the catalog, so catalog metadata does not grow with them. Maintenance writes new files and
    *retires* (logically deletes) ranges of old batches. A commit log hides either the new or the
    old files, so the swap is atomic for readers and an interrupted run loses no data. Maintenance
    may run concurrently with ingestion, but not with other maintenance.

    Retired files written by this instance are deleted immediately. Files from other runs are never
    deleted here: they stay hidden until their owner deletes the paths in ``retired_files``.

    The constructor creates the database and table if they do not exist.
    """

    columns: str
    sort_by: tuple[str, ...]

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        database, _, table = name.lower().rpartition(".")
        database = database or spark.catalog.currentDatabase()
        self.name = f"{database}.{table}"
        self._table = f"{self.name}__files"
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
        database_location = unquote(spark.catalog.getDatabase(database).locationUri)
        self.files = HadoopPath(spark, database_location) / f"{table}.months"
        self._journal = CommitLog(self.files / "_hidden", _RETAINED_LOG_ENTRIES)
        self._progress: dict[str, CommitLog] = {}
        self._written: dict[str, range] = {}
        self._known_months: set[int] = set()
        if not spark.catalog.tableExists(self.name):
            self._create()

    def append(self, df: DataFrame, writer: str, batch_id: int = 0) -> Self:
        """Append a writer's next batch, sorted within each file. Skip it if already committed."""
        writer = _hash_writer_name(writer)
        if batch_id <= self._last_complete(writer):
            return self
        staging_dir = self.files / "_staged" / f"{writer}.{batch_id}"
        if not staging_dir.exists():
            staging_dir = self._write(df).publish_as(staging_dir)
            prior_ids = self._written.get(writer, range(0))
            self._written[writer] = range(
                prior_ids.start if batch_id - 1 in prior_ids else batch_id, batch_id + 1
            )
        self._deliver(staging_dir, writer, batch_id)
        self._progress_of(writer).write(batch_id, {})
        if isinstance(staging_dir, TempPath):
            staging_dir.remove()
        return self

    def read(
        self, since: Instant | None = None, until: Instant | None = None
    ) -> DataFrame:
        """Return rows with ``since <= ts < until``, pruning partitions outside that range."""
        df = self._visible()
        if since is not None:
            start = instant(since)
            df = df.where(
                (col("ts_month") >= _to_month_key(start)) & (col("ts") >= start)
            )
        if until is not None:
            end = instant(until)
            df = df.where((col("ts_month") <= _to_month_key(end)) & (col("ts") < end))
        return df

    def sync(self) -> Self:
        """Update the catalog with partitions added and files retired by other processes.

        Only needed without a metastore, where each process has its own in-memory catalog.
        """
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            self._add_months(_list_month_partitions(self.files))
            self._publish_view()
        return self

    def newest_months(self, has_enough_rows: Callable[[DataFrame], bool]) -> DataFrame:
        """Read the latest 1, 2, 4, ... months until ``has_enough_rows`` holds or all are read."""
        df = self.read()
        months = _list_month_partitions(self.files)
        lookback_months = 1
        while lookback_months < len(months):
            recent_df = df.where(col("ts_month") >= months[-lookback_months])
            if has_enough_rows(recent_df):
                return recent_df
            lookback_months *= 2
        return df

    def stream(self, **options: str) -> DataFrame:
        """Stream rows as they are written. Rows rewritten by maintenance are emitted again."""
        options = {"ignoreMissingFiles": "true", **options}
        return read_parquet_stream(self.spark, self.files.path, self.columns, **options)

    def expire(
        self, as_of: Instant | None = None, lifetime: Duration = "1 hour"
    ) -> Self:
        """Delete rows whose ``lifetime`` (TTL) has elapsed at ``as_of``.

        Each writer's batches are retired up to the last one containing an expired row, and their
        unexpired rows are rewritten. Later batches are left unchanged.
        """
        self._tidy()
        as_of = instant(as_of)
        is_expired = expiry_time("ts", lifetime) <= as_of
        last_month = _to_month_key(
            as_of - to_timedelta(lifetime) + to_timedelta("1 second")
        )
        old_ranges = self._batches_up_to_last(
            (col("ts_month") <= last_month) & is_expired
        )
        return self._exchange(
            old_ranges,
            self._visible()
            .where(_build_batch_predicate(old_ranges))
            .where(~is_expired),
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], since: Instant | None = None
    ) -> Self:
        """Rewrite all month partitions, or those from ``since`` onward, applying ``transform``.

        Each rewritten partition is sorted across its files. ``transform`` may drop or merge rows
        but must not move them to a month that has no rows.
        """
        self._tidy()
        first_month = 0 if since is None else _to_month_key(instant(since))
        old_ranges = self._batches_up_to_last(col("ts_month") >= first_month)
        transformed_df = transform(
            self._visible().where(_build_batch_predicate(old_ranges))
        )
        # Including the offset in the range keys lets rows with the same timestamp be split up.
        return self._exchange(
            old_ranges,
            transformed_df.repartitionByRange("ts_month", *self.sort_by, "seq"),
        )

    def retired_files(self) -> list[str]:
        """List the files no longer visible to readers, which the table owner may delete."""
        return [
            file.path
            for batch_range in self._hidden()
            for file in self._files_of(batch_range)
        ]

    def _create(self) -> None:
        # An in-memory catalog loses its tables on exit and cannot create a table whose default
        # location is non-empty, so data is stored in a sibling directory and re-registered here.
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({self.columns}, ts_month int)"
            " USING parquet PARTITIONED BY (ts_month)"
        )
        self._sql(
            "ALTER TABLE IDENTIFIER(:table) SET LOCATION :files", files=self.files.path
        )
        self.files.create()
        self._add_months(_list_month_partitions(self.files))
        self._publish_view()

    def _defaults(self) -> dict[str, Column]:
        return {"ts_ns": to_epoch_nanos("ts")}

    def _write(self, df: DataFrame) -> TempPath:
        missing_columns = {
            name: default
            for name, default in self._defaults().items()
            if name not in df.columns
        }
        enriched_df = df.withColumns(missing_columns | {"ts_month": month_key("ts")})
        typed_df = enriched_df.to(StructType.fromDDL(f"{self.columns}, ts_month int"))
        temp_dir = (self.files / "_staged").draft("pending")
        sorted_df = typed_df.sortWithinPartitions("ts_month", *self.sort_by)
        sorted_df.write.partitionBy("ts_month").parquet(temp_dir.path)
        return temp_dir

    def _deliver(self, staging_dir: HadoopPath, writer: str, batch_id: int) -> None:
        """Move a staged batch into its partitions. After a crash, move the remaining files."""
        months = _list_month_partitions(staging_dir)
        self._add_months(months)
        for month in months:
            source, target = (
                folder / f"ts_month={month}" for folder in (staging_dir, self.files)
            )
            for name in source.names():
                (source / name).publish_as(
                    target / f"{month}-{writer}.{batch_id}.{name}"
                )
        self.spark.catalog.refreshTable(self._table)

    def _add_months(self, months: Sequence[int]) -> None:
        if new_months := sorted(set(months) - self._known_months):
            partition_specs = " ".join(
                f"PARTITION (ts_month = {month})" for month in new_months
            )
            self._sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {partition_specs}"
            )
            self._known_months.update(new_months)

    def _progress_of(self, writer: str) -> CommitLog:
        commit_log = CommitLog(self.files / "_writers" / writer, _RETAINED_LOG_ENTRIES)
        return self._progress.setdefault(writer, commit_log)

    def _last_complete(self, writer: str) -> int:
        last_batch_id = self._progress_of(writer).newest()
        return -1 if last_batch_id is None else last_batch_id

    def _batches_up_to_last(self, condition: Column) -> list[_BatchRange]:
        """Return committed batches up to the last matching ``condition``, per month and writer."""
        last_committed = {
            writer: self._last_complete(writer)
            for writer in (self.files / "_writers").names()
        }
        last_matches_df = (
            self._visible()
            .where(condition)
            .groupBy(expr(_FILE_SERIES_SQL))
            .agg(F.max(expr(_FILE_BATCH_ID_SQL)))
        )
        return [
            _BatchRange(
                series,
                0,
                min(last_id, last_committed.get(series.rpartition("-")[2], -1)),
            )
            for series, last_id in last_matches_df.collect()
        ]

    def _exchange(self, old_ranges: Sequence[_BatchRange], df: DataFrame) -> Self:
        """Write ``df`` as a hidden batch, then atomically swap it in for ``old_ranges``."""
        if old_ranges:
            retired_ranges = self._hidden()
            batch_id = self._journal.read().get("rewrites", 0)
            new_ranges = {
                _BatchRange(
                    f"{r.month}-{_hash_writer_name(_MAINTENANCE_WRITER)}",
                    batch_id,
                    batch_id,
                )
                for r in old_ranges
            }
            self._hide([*retired_ranges, *new_ranges], rewrites=batch_id + 1)
            self.append(df, _MAINTENANCE_WRITER, batch_id)
            last_ids = {r.series: r.last for r in old_ranges}
            self._hide(
                [
                    *(r for r in retired_ranges if r.last > last_ids.get(r.series, -1)),
                    *old_ranges,
                ]
            )
            self._tidy()
        return self

    def _visible(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table).where(
            f"NOT ({_build_batch_predicate(self._hidden())})"
        )

    def _hidden(self) -> list[_BatchRange]:
        return [_BatchRange(*entry) for entry in self._journal.read().get("hidden", [])]

    def _hide(self, ranges: Sequence[_BatchRange], **metadata: int) -> None:
        entry = self._journal.read() | metadata | {"hidden": ranges}
        self._journal.write((self._journal.newest() or 0) + 1, entry)
        self._publish_view()

    def _publish_view(self) -> None:
        view, table = (
            f"`{name.replace('.', '`.`')}`" for name in (self.name, self._table)
        )
        query = f"SELECT * FROM {table} WHERE NOT ({_build_batch_predicate(self._hidden())})"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _files_of(self, batch_range: _BatchRange) -> dict[HadoopPath, int]:
        """Map each existing file in the range to its batch ID."""
        partition_dir = self.files / f"ts_month={batch_range.month}"
        names = [
            name
            for name in partition_dir.names()
            if name.startswith(f"{batch_range.series}.")
        ]
        batch_ids = {partition_dir / name: int(name.split(".")[1]) for name in names}
        return {
            file: n
            for file, n in batch_ids.items()
            if batch_range.first <= n <= batch_range.last
        }

    def _tidy(self) -> None:
        """Delete hidden files written by this instance and drop empty ranges from the log."""
        hidden_ranges = self._hidden()
        for batch_range in hidden_ranges:
            owned_batch_ids = self._written.get(
                batch_range.series.rpartition("-")[2], ()
            )
            for file, batch_id in self._files_of(batch_range).items():
                if batch_id in owned_batch_ids:
                    TempPath(self.spark, file.path).remove()
        remaining_ranges = [r for r in hidden_ranges if self._files_of(r)]
        if hidden_ranges:
            self.spark.catalog.refreshTable(self._table)
            self._hide(remaining_ranges)
        if remaining_ranges:
            logger.info("%s: retired files of earlier runs await deletion", self.name)

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self._table, **params})


class TradeHistory(HistoryTable):
    """All trades ingested from the topic. ``copies`` is 1 until the table is compacted."""

    columns = f"{schemas.TRADES_SCHEMA}, ts_ns bigint, copies bigint"
    sort_by = ("symbol", "ts")

    def compact(self, since: Instant | None = None) -> Self:
        """Deduplicate redelivered and resent trades, merging them into each trade's first row."""
        return self.rewrite(without_copies, since)

    def latest_ticks(self, symbols: Sequence[str], count: int = 10_000) -> DataFrame:
        """Run ``trades.latest_ticks`` on only as many recent months as needed."""
        symbol_filter = col("symbol").isin(*symbols)
        recent_df = self.newest_months(
            lambda df: df.where(symbol_filter).count() >= count
        )
        return trades.latest_ticks(
            recent_df.select(*schemas.TRADE_COLUMNS), symbols, count
        )

    def latest_candles(
        self, symbols: Sequence[str], count: int = 100, width: Duration = "5 minutes"
    ) -> DataFrame:
        """Run ``candles.latest_candles`` on only as many recent months as needed."""
        # The oldest bin may start in the previous month, so require one extra candle per symbol.
        required_count = abs(count) + len(symbols)
        recent_df = self.newest_months(
            lambda df: candles.latest_candles(
                df, symbols, required_count, width
            ).count()
            == required_count
        )
        return candles.latest_candles(recent_df, symbols, count, width)

    def _defaults(self) -> dict[str, Column]:
        return {**super()._defaults(), "copies": lit(1)}


class BookHistory(HistoryTable):
    """All unexpired order book snapshots ingested from the topic."""

    columns = f"{schemas.BOOKS_SCHEMA}, ts_ns bigint"
    sort_by = ("symbol", "exchange", "ts")


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL with ``tables`` as temp views. ``:name`` parameters are bound, not interpolated."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, dict(params or {}))


def _to_month_key(timestamp: datetime) -> int:
    return timestamp.year * 100 + timestamp.month


def _list_month_partitions(folder: HadoopPath) -> list[int]:
    names = [name for name in folder.names() if name.startswith("ts_month=")]
    return sorted(int(name.partition("=")[2]) for name in names)


def _hash_writer_name(writer: str) -> str:
    """Hash a writer name into an ID that is safe to use in file names and SQL."""
    return hashlib.sha256(writer.encode()).hexdigest()[:16]


def _build_batch_predicate(ranges: Sequence[_BatchRange]) -> str:
    """Build a SQL predicate for files in ``ranges``. Spark evaluates it before opening any file."""
    conditions = [
        f"{_FILE_SERIES_SQL} = '{r.series}' AND {_FILE_BATCH_ID_SQL} >= {r.first} AND {_FILE_BATCH_ID_SQL} <= {r.last}"
        for r in ranges
    ]
    return " OR ".join(conditions) or "false"
