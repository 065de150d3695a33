"""Fill prices for orders of given sizes executed against one side of an order book.

Order sizes must be in ascending order. The result has one price per order that can be fully filled,
so it is shorter than the list of sizes when the side has insufficient liquidity.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, concat, get, lit, transform, when

from tickloom.functions.columns import ColumnLike, named_struct, relative_change

# Sizes have eight decimal places, so a shortfall below this is floating-point rounding error.
SIZE_TOLERANCE = 0.5e-8


def fills_by_notional(levels: ColumnLike, amounts: Sequence[float]) -> Column:
    """Compute fill prices for notional amounts in the quote currency.

    A fill price is the mean of the level prices, weighted by the notional filled at each level.
    This is slightly higher than total notional divided by total quantity.
    """
    return _compute_fill_prices(
        levels, amounts, lambda level: level["price"] * level["size"], slack=0.0
    )


def fills_by_quantity(levels: ColumnLike, quantities: Sequence[float]) -> Column:
    """Compute volume-weighted average fill prices for quantities in the base currency."""
    return _compute_fill_prices(
        levels, quantities, lambda level: level["size"], SIZE_TOLERANCE
    )


def slippage_bps(fill_price: ColumnLike, best_price: ColumnLike) -> Column:
    """Return slippage from the best price in basis points: <= 0 for bids, >= 0 for asks."""
    return relative_change(fill_price, best_price) * 10_000


def _compute_fill_prices(
    levels: ColumnLike,
    sizes: Sequence[float],
    get_liquidity: Callable[[Column], Column],
    slack: float,
) -> Column:
    """Walk the book in a single pass, pricing each order at the level that completes it.

    Accumulates offsets from the best price rather than absolute prices, so an order covered by the
    best level fills at exactly that price and rounding error never produces a better one.
    """
    if not sizes or sizes[0] <= 0 or list(sizes) != sorted(sizes):
        raise ValueError("order sizes must be positive and in rising order")
    order_sizes = lit([float(size) for size in sizes])
    best_price = get(levels, 0)["price"]

    def consume_level(acc: Column, level: Column) -> Column:
        price_offset = level["price"] - best_price
        liquidity = get_liquidity(level)
        max_fillable = acc["depth"] + liquidity + slack
        num_filled = F.size(acc["fills"])

        def compute_fill_price(size: Column) -> Column:
            return (
                best_price
                + (acc["excess"] + price_offset * (size - acc["depth"])) / size
            )

        newly_filled = F.filter(
            F.slice(order_sizes, num_filled + 1, len(sizes)),
            lambda size: size <= max_fillable,
        )
        updated_fills = concat(
            acc["fills"], transform(newly_filled, compute_fill_price)
        )
        return named_struct(
            depth=acc["depth"] + liquidity,
            excess=acc["excess"] + price_offset * liquidity,
            fills=when(
                get(order_sizes, num_filled) <= max_fillable, updated_fills
            ).otherwise(acc["fills"]),
        )

    initial_state = named_struct(
        depth=lit(0.0), excess=lit(0.0), fills=array().cast("array<double>")
    )
    return aggregate(levels, initial_state, consume_level)["fills"]
