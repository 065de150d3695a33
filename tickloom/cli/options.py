"""Shared CLI option definitions, the command context and the command registry."""

import argparse
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.times import Instant
from tickloom.operators.level_book import BOOK_DEPTH
from tickloom.plans.catalog import discover_queries
from tickloom.session import build_session
from tickloom.sources.history import BookHistory, TradeHistory
from tickloom.sources.logs import open_topic
from tickloom.streaming import bins, book_views, ingest, quoting, trade_views
from tickloom.streaming.job import StreamJob, await_all

# Live views whose only inputs are topics.
VIEWS = {
    "candles": ingest.CandleJob,
    "closed-bins": bins.ClosedBinsJob,
    "final-bins": bins.FinalizedBinsJob,
    "last-arrivals": trade_views.LastNTradesJob,
    "volumes": trade_views.LiveVolumesJob,
    "sell-watch": trade_views.SellSummaryJob,
    "changes": trade_views.TradeChangeFeedJob,
    "latency": trade_views.LatencyQuantilesJob,
    "book-samples": ingest.BookSamplingJob,
    "quotes": book_views.LiveQuotesJob,
    "ladder": book_views.LiveLadderJob,
    "slippage": book_views.LiveSlippageJob,
    "curated-books": book_views.LiveCuratedBooksJob,
    "quoted-trades": quoting.TradeQuoteJoinJob,
}


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


_KEY_VALUE_OPTION = {
    "action": "append",
    "default": [],
    "type": assignment,
    "metavar": "NAME=VALUE",
}

OPTIONS = {
    # Query and job selection
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "a ready-made query",
    },
    "view": {"choices": VIEWS},
    "bins": {"choices": ("closed-bins", "final-bins")},
    "channel": {"choices": ("trades", "books")},
    "statement": {
        "help": "Spark SQL on the tables 'trades' and 'books', with :name markers"
    },
    "--value": {**_KEY_VALUE_OPTION, "help": "the text that a marker stands for"},
    "--set": {
        **_KEY_VALUE_OPTION,
        "help": "an argument of the view's class, such as by=symbol,side",
    },
    "--conf": {**_KEY_VALUE_OPTION, "help": "a Spark setting"},
    # Sources and sinks
    "path": {"help": "a file or folder"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--source": {"required": True, "help": "Parquet file or folder to follow"},
    "--topic": {"required": True, "help": "a folder, or kafka://host:port/name"},
    "--topics": {
        "required": True,
        "nargs": "+",
        "help": "the topic; to join, trades and books",
    },
    "--folder": {
        "required": True,
        "help": "shared folder for the job's checkpoint and tables",
    },
    "--products": {
        "required": True,
        "help": "Parquet file of the exchange's product list",
    },
    "--database": {
        "default": "market",
        "help": "where the tables 'trades' and 'books' are",
    },
    "--candles": {
        "metavar": "FOLDER",
        "help": "a job's one-minute candles, as 'candles'",
    },
    "--samples": {
        "metavar": "FOLDER",
        "help": "a job's one-second books, as 'book_samples'",
    },
    "--to": {
        "required": True,
        "help": "the outbound topic, such as FOLDER?partitions=3",
    },
    "--storage": {
        **_KEY_VALUE_OPTION,
        "help": "a Hadoop setting for this read, such as an S3 region",
    },
    "--schema": {
        "default": schemas.CHAIN_TRANSACTIONS_SCHEMA,
        "help": "DDL; by default that of a ledger",
    },
    "--in-nanos": {
        "nargs": "+",
        "default": [],
        "help": "timestamps stored in nanoseconds",
    },
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing its head"
    },
    # Filters and limits
    "--exchange": {"required": True},
    "--symbol": {"required": True},
    "--symbols": {"required": True, "nargs": "+"},
    "--only": {
        "nargs": "+",
        "metavar": "SYMBOL",
        "help": "follow these symbols instead of all",
    },
    "--column": {"default": "size", "choices": ("size", "price", "seq", "trade_id")},
    "--between": {
        "required": True,
        "nargs": 2,
        "type": float,
        "metavar": ("LOW", "HIGH"),
    },
    "--depth": {
        "type": int,
        "default": BOOK_DEPTH,
        "help": "levels per side (%(default)s)",
    },
    "--count": {"type": int, "default": 100, "help": "how many rows (%(default)s)"},
    "--ticks": {
        "type": int,
        "default": 1000,
        "help": "how many trades to keep (%(default)s)",
    },
    "--rows-per-symbol": {
        "type": int,
        "default": 5000,
        "help": "live trades kept (%(default)s)",
    },
    # Time ranges, retention and triggers
    "--as-of": {"help": "ISO-8601 time; now by default"},
    "--since": {"help": "ISO-8601 time; leave the months before it alone"},
    "--lookback": {
        "default": "60 minutes",
        "help": "span before the as-of time (%(default)s)",
    },
    "--lifetime": {
        "default": "1 hour",
        "help": "how long a book is kept (%(default)s)",
    },
    "--expire-after": {
        "metavar": "LIFETIME",
        "help": "also expire stored books while running",
    },
    "--width": {"default": "5 minutes", "help": "width of a bin (%(default)s)"},
    "--every": {
        "default": "1 second",
        "help": "time between two batches (%(default)s)",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when the present input is used up",
    },
    "--read": {
        **_KEY_VALUE_OPTION,
        "help": "an option of the topic's source, such as maxBytesPerTrigger=...",
    },
}
SCHEDULE_OPTIONS = ("--folder", "--every", "--once")


class Call(argparse.Namespace):
    """Parsed arguments for a command, with a lazily created SparkSession."""

    @cached_property
    def spark(self) -> SparkSession:
        """The active session, or a new one built with the ``--conf`` settings."""
        return SparkSession.getActiveSession() or build_session(
            settings=dict(self.conf)
        )

    @cached_property
    def trade_history(self) -> TradeHistory:
        """The trade history table in ``--database``."""
        return TradeHistory(self.spark, f"{self.database}.trades")

    @cached_property
    def book_history(self) -> BookHistory:
        """The book history table in ``--database``."""
        return BookHistory(self.spark, f"{self.database}.books")

    def stored_trades(self, since: Instant | None = None) -> DataFrame:
        """Read trades from ``since`` onward, without the history table's internal columns."""
        return self.trade_history.read(since).select(*schemas.TRADE_COLUMNS)

    def consume(self, address: str) -> DataFrame:
        """Read a topic as a stream, using the ``--read`` options."""
        return open_topic(self.spark, address).stream(**dict(self.read))

    def run(self, job: StreamJob, *streams: DataFrame) -> None:
        """Start a job with the ``--every`` or ``--once`` trigger and await its termination."""
        await_all(job.start(*streams, every=None if self.once else self.every))


Command = Callable[[Call], DataFrame | None]


class CommandRegistry(list[tuple[Command, Sequence[str]]]):
    """A module's commands, each paired with the ``OPTIONS`` keys it accepts."""

    def taking(self, *options: str) -> Callable[[Command], Command]:
        """Register the decorated function as a command of the same name with the given options."""

        def register(handler: Command) -> Command:
            self.append((handler, options))
            return handler

        return register
