"""Commands that maintain and query live views."""

import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.cli.options import SCHEDULE_OPTIONS, VIEWS, Call, CommandRegistry
from tickloom.functions.times import Duration, Instant, to_timedelta, instant
from tickloom.operators.trades import tick_counts
from tickloom.sources.tables import read_parquet_stream
from tickloom.streaming.book_views import NestedLadderJob
from tickloom.streaming.ingest import CandleJob
from tickloom.streaming.job import StreamJob
from tickloom.streaming.polling import LatestTicksJob
from tickloom.streaming.stitching import StitchedTradesJob, last_arrivals

commands = CommandRegistry()

_RECENT_HISTORY_OPTIONS = ("--database", "--as-of", "--lookback")
# Parsers for ``--set`` values, keyed by the type annotation of the target parameter.
_PARSERS_BY_TYPE = {
    int: int,
    bool: lambda text: text.lower() == "true",
    Duration: str,
    Sequence[str]: lambda text: text.split(","),
}


def _build_view_job(call: Call) -> StreamJob:
    job_class = VIEWS[call.view]
    parsers = {
        name: _PARSERS_BY_TYPE[parameter.annotation]
        for name, parameter in inspect.signature(job_class).parameters.items()
        if parameter.annotation in _PARSERS_BY_TYPE
    }
    if unknown := dict(call.set).keys() - parsers.keys():
        raise SystemExit(
            f"{call.view} has no {sorted(unknown)} to set, only {list(parsers)}"
        )
    job_kwargs = {name: parsers[name](text) for name, text in call.set}
    return job_class(call.spark, call.folder, **job_kwargs)


def _build_stitched_trades(call: Call, **options) -> StitchedTradesJob:
    start = instant(call.as_of)
    history = call.stored_trades(since=start - to_timedelta(call.lookback))
    return StitchedTradesJob(
        call.spark, call.folder, history, start, call.lookback, **options
    )


@commands.taking("view", "--set", "--topics", "--read", *SCHEDULE_OPTIONS)
def keep(call: Call) -> None:
    """Run the streaming job that maintains a live view."""
    call.run(_build_view_job(call), *map(call.consume, call.topics))


@commands.taking("view", "--set", "--folder", "--out")
def show(call: Call) -> DataFrame:
    """Read a live view, whether or not its job is running.

    Pass the same --set options as for the job. With --out, this writes a consistent snapshot.
    """
    return _build_view_job(call).view()


@commands.taking("bins", "--folder", "--as-of")
def advance_clock(call: Call) -> None:
    """Advance a binned view's clock so that the last bin of an idle source is emitted."""
    VIEWS[call.bins](call.spark, call.folder).advance_clock(call.as_of)


@commands.taking(
    "--topic",
    "--read",
    *_RECENT_HISTORY_OPTIONS,
    "--rows-per-symbol",
    *SCHEDULE_OPTIONS,
)
def stitch(call: Call) -> None:
    """Maintain one table of recent historical and live trades, with tick counts and last trades."""
    summaries = {"tick_counts": tick_counts, "last_trade": last_arrivals}
    job = _build_stitched_trades(
        call, rows_per_symbol=call.rows_per_symbol, summaries=summaries
    )
    call.run(job, call.consume(call.topic))


@commands.taking("--symbol", "--folder", *_RECENT_HISTORY_OPTIONS, "--out")
def dashboard(call: Call) -> DataFrame:
    """Read the dashboard panels from a stitch job's directory."""
    return _build_stitched_trades(call).dashboard(call.symbol)


@commands.taking("path", "--topic", "--read", *SCHEDULE_OPTIONS)
def backfill_candles(call: Call) -> None:
    """Backfill the 'candles' view from a Parquet snapshot of trades, then stream from the topic.

    The snapshot must not grow, because the job skips every message whose offset it contains.
    """
    history = call.spark.read.schema(schemas.TRADES_SCHEMA).parquet(call.path)
    call.run(
        CandleJob(call.spark, call.folder, history=history), call.consume(call.topic)
    )


@commands.taking("--symbols", "--ticks", "--database", *SCHEDULE_OPTIONS, "--out")
def poll_ticks(call: Call) -> DataFrame:
    """Poll the trade history to maintain a table of the latest trades; show it on exit."""

    def read_history(since: Instant | None) -> DataFrame:
        return call.trade_history.sync().read(since)

    job = LatestTicksJob(
        call.spark, call.folder, read_history, call.symbols, call.ticks
    )
    if call.once:
        job.refresh()
    else:
        call.run(job)
    return job.view()


@commands.taking("--source", *SCHEDULE_OPTIONS, "--out")
def nested_ladder(call: Call) -> DataFrame:
    """Maintain each symbol's price ladder from nested snapshot files; show it on exit."""
    job = NestedLadderJob(call.spark, call.folder)
    call.run(
        job, read_parquet_stream(call.spark, call.source, schemas.NESTED_BOOKS_SCHEMA)
    )
    return job.view()
