"""Live views of order book snapshots."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from tickloom import schemas
from tickloom.functions.payloads import filter_valid_messages
from tickloom.functions.times import Duration, to_timedelta, floor_time, second_of_day
from tickloom.operators import books, costs, feeds, running
from tickloom.operators.ordering import last_by, tail_by
from tickloom.operators.reshape import move_columns, explode_parallel_arrays
from tickloom.sources import wire
from tickloom.streaming.job import StreamJob
from tickloom.workspace import cached


class RollingDayJob(StreamJob):
    """Maintains a ring buffer of the last book received for each key and second of the day.

    Each day's books overwrite the previous day's slots, which bounds the view at 86,400 rows per
    key without a TTL. A slot that receives no new book keeps its previous one. Subclasses implement
    ``reduce`` to define what is stored for each book, and ``view`` to define the output.
    """

    by: tuple[str, ...] = ("symbol",)

    def __init__(
        self, spark: SparkSession, folder: str, part_span: Duration = "1 hour"
    ) -> None:
        super().__init__(spark, folder)
        empty_books = spark.createDataFrame([], schemas.BOOKS_SCHEMA)
        partition_expr = floor(
            col("ts_cycle") / to_timedelta(part_span).total_seconds()
        )
        schema = self.reduce(_add_slot_columns(empty_books)).schema
        self.slots = self._table("slots", schema, self._last_arrivals, partition_expr)

    @abstractmethod
    def reduce(self, snapshots: DataFrame) -> DataFrame:
        """Replace each book's bid and ask sides with the columns the view needs."""

    @abstractmethod
    def view(self) -> DataFrame:
        """Return the current contents of the view."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _add_slot_columns(
            filter_valid_messages(wire.decode_books(stream)).select(
                *schemas.BOOK_COLUMNS
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.slots.merge(self.reduce(batch), batch_id)

    def _last_arrivals(self, df: DataFrame) -> DataFrame:
        return last_by(df, ["ts_cycle", *self.by], ["seq"])


def _add_slot_columns(snapshots: DataFrame) -> DataFrame:
    slot_columns = {
        "ts_bin": floor_time("ts", "1 second"),
        "ts_cycle": second_of_day("ts"),
    }
    return snapshots.withColumns(slot_columns)


class LiveQuotesJob(RollingDayJob):
    """A rolling day of top-of-book quotes per symbol, using the last update from any exchange."""

    def reduce(self, snapshots: DataFrame) -> DataFrame:
        return books.top_of_book(snapshots)

    def view(self) -> DataFrame:
        return books.with_spread(self.slots.read()).select(
            "symbol", "ts_cycle", "ts", "ts_bin", "exchange", *books.QUOTE_COLUMNS
        )


class LiveLadderJob(RollingDayJob):
    """A rolling day of price ladders per symbol."""

    depth = 5

    def reduce(self, snapshots: DataFrame) -> DataFrame:
        return books.with_levels(snapshots, self.depth)

    def view(self) -> DataFrame:
        return books.ladder(self.slots.read(), self.depth).orderBy(
            "ts_bin", "symbol", "level"
        )


class LiveSlippageJob(RollingDayJob):
    """A rolling day of slippage curves per symbol."""

    def reduce(self, snapshots: DataFrame) -> DataFrame:
        return books.with_levels(snapshots, costs.CURVE_DEPTH)

    def view(self) -> DataFrame:
        return costs.slippage_curve(self.slots.read())

    def tail(self, amount: int = 100_000, count: int = 30) -> DataFrame:
        """Return the latest ``count`` points per symbol and side for one order size."""
        points = costs.slippage_curve(self.slots.read(), [amount]).drop("ts")
        return tail_by(points, count, ["symbol", "side"], ["ts_bin"])


class LiveCuratedBooksJob(RollingDayJob):
    """A rolling day of fills, slippage and two-way costs per market."""

    by = schemas.MARKET_KEY_COLUMNS

    def reduce(self, snapshots: DataFrame) -> DataFrame:
        # Fills are expensive to compute, so deduplicate the batch to one book per slot first.
        return costs.curate_books(self._last_arrivals(snapshots))

    def view(self) -> DataFrame:
        return move_columns(
            self.slots.read().drop("seq", "ts", "ts_cycle"), front=["ts_bin"]
        )


class NestedLadderJob(StreamJob):
    """Splits nested snapshots into the ``sides`` log and keeps the last row per symbol and side."""

    _SIDES = (
        "seq bigint, ts timestamp, symbol string, side string, price array<double>,"
        " qty array<double>"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sides = self._log("sides", self._SIDES)
        self.latest = self._table(
            "latest",
            self._SIDES,
            lambda sides: last_by(sides, ["symbol", "side"], ["seq"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feeds.split_sides(
            filter_valid_messages(wire.decode_nested_books(stream))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.sides.append(batch, batch_id)
            self.latest.merge(batch, batch_id)

    def view(self) -> DataFrame:
        """Return one row per book entry, numbered by time, symbol and descending price."""
        entries = explode_parallel_arrays(self.latest.read().drop("seq"))
        return running.with_row_number(
            entries, ["ts", "symbol", "-price", "side", "qty"]
        )
