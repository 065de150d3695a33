"""Column expressions for one side of an order book, an array of ``(price, size)`` entries.

The *levels* of a side are its entries with a positive price and size, sorted best first: bids by
descending price, asks by ascending price.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    forall,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    sort_array,
    when,
)

from tickloom.functions.columns import ColumnLike

Side = Literal["bid", "ask"]
SIDES: tuple[Side, Side] = ("bid", "ask")


def best_first(entries: ColumnLike, side: Side) -> Column:
    """Sort all entries with the best price first."""
    return sort_array(entries, asc=side == "ask")


def _filter_tradable_levels(entries: ColumnLike) -> Column:
    return F.filter(
        entries, lambda entry: (entry["price"] > 0.0) & (entry["size"] > 0.0)
    )


def levels(side: Side, depth: int | None = None) -> Column:
    """Return the top ``depth`` levels (default all) of the ``side`` column; empty if it is null."""
    sorted_levels = coalesce(best_first(_filter_tradable_levels(side), side), array())
    return sorted_levels if depth is None else F.slice(sorted_levels, 1, depth)


def best_level(side: Side) -> Column:
    """Return the best level of the ``side`` column without sorting, or null if it has none."""
    return (array_max if side == "bid" else array_min)(_filter_tradable_levels(side))


def total_notional(entries: ColumnLike) -> Column:
    """Sum the notional value of all entries, in the quote currency."""
    return aggregate(
        entries, lit(0.0), lambda acc, entry: acc + entry["price"] * entry["size"]
    )


def from_price_map(price_map: ColumnLike, side: Side) -> Column:
    """Convert a wire-format map of price string to size into entries sorted best first.

    Casts whole arrays at once to stay within codegen. Validate the result with ``is_valid_side``.
    """
    keys = map_keys(price_map)
    prices = when(
        ~array_join(keys, "").rlike("[^0-9.eE+-]"), keys.try_cast("array<double>")
    )
    return best_first(
        arrays_zip(prices.alias("price"), map_values(price_map).alias("size")), side
    )


def is_valid_side(side: Side) -> Column:
    """Return true only if every entry in the ``side`` column has a finite price and size."""
    return forall(
        side, lambda entry: F.abs(entry["price"]) + F.abs(entry["size"]) < float("inf")
    )


def to_price_map(entries: Column) -> Column:
    """Convert entries to a wire-format map of price string to size, preserving their order."""
    return map_from_arrays(entries["price"].cast("array<string>"), entries["size"])
