"""Best-price order routing across a symbol's exchanges, using the consolidated order book."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    size,
)

from tickloom.functions.columns import compute_once, named_struct
from tickloom.functions.levels import SIDES
from tickloom.operators import books
from tickloom.schemas import MARKET_KEY_COLUMNS
from tickloom.workspace import materialize

# Target rows per task, counting both the levels to sort and the allocations to aggregate.
TASK_ROWS = 500_000


def split_orders(
    snapshots: DataFrame, amounts: Sequence[int], valid_seconds: int = 60
) -> DataFrame:
    """Allocate orders of the given notional amounts across exchanges, for each second with a book.

    Orders fill at the best levels of all active books, with price ties broken by exchange name.
    Any amount beyond the available depth is left unfilled. ``fill_price`` is notional-weighted.
    """
    samples = books.with_levels(books.sample(snapshots))
    pruned = compute_once(
        samples, **{side: _levels_to_fill(max(amounts), side) for side in SIDES}
    )
    pruned = materialize(pruned.select(*MARKET_KEY_COLUMNS, "ts", *SIDES))
    num_partitions = _estimate_partition_count(pruned, len(amounts), valid_seconds)
    sides = array(*(named_struct(side=lit(side), levels=side) for side in SIDES))
    price = col("price")
    level_notional = col("price") * col("size")
    book_keys = ["span", "symbol", "ts_bin", "side"]
    prior_levels_window = (
        Window.partitionBy(*book_keys)
        .orderBy(books.signed_by_side(price), "exchange")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_notional = least(level_notional, col("order_size") - col("spent"))
    return (
        books.in_force(pruned, valid_seconds, num_partitions)
        .select("span", "symbol", "ts_bin", "exchange", inline(sides))
        .select(*book_keys, "exchange", inline("levels"))
        .withColumn(
            "spent", coalesce(F.sum(level_notional).over(prior_levels_window), lit(0.0))
        )
        .withColumn("order_size", explode(lit(list(amounts)).cast("array<bigint>")))
        .where(filled_notional > 0)
        .groupBy(*book_keys, "order_size", "exchange")
        .agg(
            F.sum(filled_notional).alias("notional"),
            (F.sum(filled_notional * price) / F.sum(filled_notional)).alias(
                "fill_price"
            ),
        )
        .where(col("notional") >= 0.001)
        .drop("span")
    )


def _estimate_partition_count(
    samples: DataFrame, num_orders: int, valid_seconds: int
) -> int:
    """Estimate the number of partitions needed for the consolidated books.

    Spark would size partitions by the samples' size in bytes. However, each sample explodes into
    one row per level for every second it is active, so the exploded rows are counted first.
    """
    depths = samples.withColumns({side: size(side) for side in SIDES})
    row_count_expr = F.sum(sum(col(side) + num_orders for side in SIDES))
    num_rows = books.in_force(depths, valid_seconds).agg(row_count_expr).first()[0] or 0
    return max(
        ceil(num_rows / TASK_ROWS), samples.sparkSession.sparkContext.defaultParallelism
    )


def _levels_to_fill(amount: float, side: str) -> Column:
    """Return the top levels needed to fill ``amount`` from one book; deeper ones are never used."""

    def accumulate_level(acc: Column, level: Column) -> Column:
        count = acc["count"] + (acc["value"] < amount).cast("int")
        return named_struct(
            count=count, value=acc["value"] + level["price"] * level["size"]
        )

    initial = named_struct(count=lit(0), value=lit(0.0))
    return F.slice(side, 1, aggregate(side, initial, accumulate_level)["count"])
