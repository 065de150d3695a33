"""Commands that query and maintain the history tables."""

from pyspark.sql import DataFrame

from tickloom.cli.options import Call, CommandRegistry
from tickloom.functions.times import to_timedelta, instant
from tickloom.operators import books, trades
from tickloom.sources.history import HistoryTable, run_sql
from tickloom.streaming.ingest import read_summary_tables

commands = CommandRegistry()

_MARKET_OPTIONS = ("--symbol", "--exchange")


@commands.taking("--symbols", "--count", "--width", "--database", "--out")
def latest_candles(call: Call) -> DataFrame:
    """Read the latest candles for the given symbols, oldest first."""
    return call.trade_history.latest_candles(call.symbols, call.count, call.width)


@commands.taking("--symbols", "--count", "--database", "--out")
def latest_ticks(call: Call) -> DataFrame:
    """Read the latest trades for the given symbols, oldest first."""
    return call.trade_history.latest_ticks(call.symbols, call.count)


@commands.taking(*_MARKET_OPTIONS, "--database", "--out")
def market_trades(call: Call) -> DataFrame:
    """Read one market's trades. Symbol and exchange are case-insensitive."""
    return trades.filter_by_user_input(
        call.stored_trades(), symbol=call.symbol, exchange=call.exchange
    )


@commands.taking("--column", "--between", "--database", "--out")
def trades_in_range(call: Call) -> DataFrame:
    """Read the trades whose value in a column falls within an inclusive range."""
    return trades.filter_range(call.stored_trades(), call.column, *call.between)


@commands.taking(
    *_MARKET_OPTIONS, "--as-of", "--lookback", "--width", "--database", "--out"
)
def book_bins(call: Call) -> DataFrame:
    """Read the snapshot count and last snapshot per time bin for one market's recent books."""
    recent_books = call.book_history.read(
        since=instant(call.as_of) - to_timedelta(call.lookback)
    )
    market_books = trades.filter_by_user_input(
        recent_books, symbol=call.symbol, exchange=call.exchange
    )
    return books.book_bins(market_books, call.width)


@commands.taking(
    "statement", "--value", "--database", "--candles", "--samples", "--out"
)
def sql(call: Call) -> DataFrame:
    """Run parameterized SQL against the history tables, stored candles and book samples."""
    tables = {"trades": call.trade_history.read(), "books": call.book_history.read()}
    tables |= read_summary_tables(call.spark, call.candles, call.samples)
    return run_sql(call.spark, tables, call.statement, dict(call.value))


@commands.taking("--database", "--as-of", "--lifetime")
def expire(call: Call) -> None:
    """Remove expired snapshots from the book history and list the files that can be deleted."""
    _print_retired_files(call.book_history.expire(call.as_of, call.lifetime))


@commands.taking("--database", "--since")
def compact(call: Call) -> None:
    """Compact and deduplicate the trade history, and list the files that can be deleted."""
    _print_retired_files(call.trade_history.compact(call.since))


def _print_retired_files(history: HistoryTable) -> None:
    for path in history.retired_files():
        print(path)
