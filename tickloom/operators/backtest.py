"""Backtesting of trading strategies, with orders filled against historical order books.

Trades and books are first aggregated to one row per symbol and bin. A symbol's row count then
depends only on the time range, not on its volume, so each symbol is simulated in a single task.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    least,
    lit,
    signum,
    when,
)
from pyspark.sql.types import StructType

from tickloom.functions.columns import named_struct
from tickloom.functions.levels import SIDES
from tickloom.functions.times import Duration
from tickloom.operators import books, candles

# Maps a symbol's close price column and its time-ordered window to the target position.
Strategy = Callable[[Column, WindowSpec], Column]


def momentum_strategy(bins: int = 12, stake: float = 10_000) -> Strategy:
    """Hold ``stake`` long if the price rose over the last ``bins`` bins, and short if it fell."""

    def target_position(close: Column, window: WindowSpec) -> Column:
        return signum(close - lag(close, bins).over(window)) * stake / close

    return target_position


def run(
    trades: DataFrame,
    snapshots: DataFrame,
    strategy: Strategy,
    width: Duration = "5 minutes",
    starting_cash: float = 100_000,
) -> DataFrame:
    """Return position, cash and equity after each bin in which a symbol traded at a positive price.

    At the end of each bin, the position moves towards the strategy's ``target`` (0 if null),
    limited by the depth of the symbol's latest book. Any unfilled quantity is canceled. Orders do
    not deplete the books, and there are no fees.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("ts_bin")
    closes = candles.close_prices(trades.where(col("price") > 0), width)
    samples = books.with_levels(books.sample(snapshots, ["symbol"], width))
    orders = (
        closes.join(
            samples.select("symbol", "ts_bin", *SIDES), ["symbol", "ts_bin"], "full"
        )
        .repartition("symbol")
        .withColumns(
            {side: last(side, ignorenulls=True).over(symbol_window) for side in SIDES}
        )
        .where(isnotnull("closep"))
        .withColumn(
            "target",
            coalesce(strategy(col("closep"), symbol_window).cast("double"), lit(0.0)),
        )
        .withColumns({f"{side}_depth": _depth(side) for side in SIDES})
        .sortWithinPartitions("symbol", "ts_bin")
    )
    schema = StructType(
        [*orders.schema, *StructType.fromDDL("position double, bought double")]
    )
    fill_qty = col("bought")
    proceeds = when(fill_qty > 0, -_fill_notional(fill_qty, "ask")).otherwise(
        _fill_notional(-fill_qty, "bid")
    )
    cash = starting_cash + F.sum("proceeds").over(symbol_window)
    return (
        orders.mapInArrow(_simulate_positions, schema)
        .withColumn("proceeds", coalesce(proceeds, lit(0.0)))
        .select(
            "symbol",
            col("ts_bin").alias("candle_st"),
            "closep",
            "target",
            "position",
            cash.alias("cash"),
        )
        .withColumn("equity", col("cash") + col("position") * col("closep"))
    )


def _depth(side: str) -> Column:
    sizes = coalesce(col(side)["size"], array())
    return aggregate(sizes, lit(0.0), lambda total, size: total + size)


def _fill_notional(quantity: Column, side: str) -> Column:
    """Return the notional value of filling ``quantity`` against a side, best level first."""

    def fill_level(acc: Column, level: Column) -> Column:
        fill_qty = least(acc["open"], level["size"])
        return named_struct(
            open=acc["open"] - fill_qty, value=acc["value"] + fill_qty * level["price"]
        )

    return aggregate(side, named_struct(open=quantity, value=lit(0.0)), fill_level)[
        "value"
    ]


def _simulate_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each row's position and signed fill quantity (``bought``).

    Each position depends on the previous one, a recurrence that window functions cannot express.
    """
    current_symbol, position = None, 0.0
    for batch in batches:
        positions, fill_quantities = [], []
        columns = ("symbol", "target", "bid_depth", "ask_depth")
        for symbol, target, bid_depth, ask_depth in zip(
            *(batch[name].to_pylist() for name in columns)
        ):
            if symbol != current_symbol:
                current_symbol, position = symbol, 0.0
            fill_qty = min(max(target - position, -bid_depth), ask_depth)
            position = target if fill_qty == target - position else position + fill_qty
            positions.append(position)
            fill_quantities.append(fill_qty)
        batch = batch.append_column("position", pa.array(positions, pa.float64()))
        yield batch.append_column("bought", pa.array(fill_quantities, pa.float64()))
