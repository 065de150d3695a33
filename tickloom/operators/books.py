"""Downsampling, quotes and price ladders for order book snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from tickloom.functions.columns import basis_points, compute_once, named_struct
from tickloom.functions.levels import SIDES, Side, best_level, levels
from tickloom.functions.times import Duration, floor_time
from tickloom.operators import running
from tickloom.operators.ordering import last_by
from tickloom.schemas import MARKET_KEY_COLUMNS, TIME_ORDER_COLUMNS
from tickloom.workspace import materialize

SAMPLE_COLUMNS = ("ts", "ts_bin", "exchange", "symbol")
TOP_OF_BOOK_COLUMNS = ("bid_size", "ask_size", "bid", "ask")
QUOTE_COLUMNS = (*TOP_OF_BOOK_COLUMNS, "mid", "spread", "spread_bps")


def sample(
    books: DataFrame,
    by: Sequence[str] = MARKET_KEY_COLUMNS,
    width: Duration = "1 second",
) -> DataFrame:
    """Return the latest book for each key and time bin, with the bin's start as ``ts_bin``."""
    return last_by(books.withColumn("ts_bin", floor_time("ts", width)), ["ts_bin", *by])


def book_bins(books: DataFrame, width: Duration = "5 seconds") -> DataFrame:
    """Return each bin's book count, and the timestamp, bids and asks of its latest book."""
    last_book = max_by(struct("ts", "bid", "ask"), struct(*TIME_ORDER_COLUMNS))
    return (
        books.groupBy(floor_time("ts", width).alias("ts_bin"))
        .agg(count("*").alias("cnt"), last_book.alias("last"))
        .select("ts_bin", "cnt", col("last.ts").alias("max_ts"), "last.bid", "last.ask")
    )


def with_levels(books: DataFrame, depth: int | None = None) -> DataFrame:
    """Replace each side with its best ``depth`` levels, or all levels if ``depth`` is None."""
    return compute_once(books, **{side: levels(side, depth) for side in SIDES})


def top_of_book(books: DataFrame) -> DataFrame:
    """Replace each side with its best price, and add ``bid_size`` and ``ask_size``.

    The resulting rows are much smaller, so apply this before any shuffle.
    """
    best_levels = compute_once(books, **{side: best_level(side) for side in SIDES})
    sizes = {f"{side}_size": col(side)["size"] for side in SIDES}
    return best_levels.withColumns(
        {**sizes, **{side: col(side)["price"] for side in SIDES}}
    )


def with_spread(top_quotes: DataFrame) -> DataFrame:
    """Add ``mid``, ``spread`` and ``spread_bps``. A crossed book has a negative spread."""
    mid = (col("bid") + col("ask")) / 2
    spread = col("ask") - col("bid")
    return top_quotes.withColumns(
        {"mid": mid, "spread": spread, "spread_bps": basis_points(spread, mid)}
    )


def quotes(books: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return the latest top-of-book quote for each key and second."""
    return with_spread(sample(top_of_book(books), by)).select(
        *SAMPLE_COLUMNS, *QUOTE_COLUMNS
    )


def explode_sides(books: DataFrame, depth: int | None = None) -> DataFrame:
    """Explode each book into two rows, each with a ``side`` and its ``levels``."""
    sides = [named_struct(side=lit(side), levels=levels(side, depth)) for side in SIDES]
    return books.select("*", inline(array(*sides))).drop(*SIDES)


def signed_by_side(value: Column) -> Column:
    """Negate ``value`` on the bid side, so that both sides can share one axis."""
    return when(col("side") == "bid", -value).otherwise(value)


def ladder(samples: DataFrame, depth: int | None = 5) -> DataFrame:
    """Return one row per level, numbered from the best: 1, 2, ... for asks, -1, -2, ... for bids."""
    exploded_levels = explode_sides(samples, depth).select(
        "*", posexplode("levels").alias("place", "entry")
    )
    level = signed_by_side(col("place") + 1).alias("level")
    return exploded_levels.select(
        *SAMPLE_COLUMNS, "side", level, "entry.price", "entry.size"
    )


def cumulative_depth(samples: DataFrame) -> DataFrame:
    """Return the full ladder with cumulative size and notional, starting from the best level.

    The window's partition keys include the sampling keys, so the exploded levels are not shuffled.
    """
    cumulative_window = (
        Window.partitionBy("ts_bin", *MARKET_KEY_COLUMNS, "side")
        .orderBy(F.abs("level"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ladder(samples, depth=None).withColumns(
        {
            "cum_size": F.sum("size").over(cumulative_window),
            "cum_notional": F.sum(col("price") * col("size")).over(cumulative_window),
        }
    )


def in_force(
    samples: DataFrame, valid_seconds: int, num_partitions: int | None = None
) -> DataFrame:
    """Forward-fill each exchange's sides to every second (``ts_bin``) where the symbol has a sample.

    A sample is valid until its market's next one, for at most ``valid_seconds``. Time is bucketed
    into spans of that length and each sample is replicated into the next span, so a group holds at
    most two spans of samples per exchange. Grouping the result by ``span`` and ``symbol`` needs no
    further shuffle. If ``num_partitions`` is None, Spark chooses the partition count.
    """
    second = unix_seconds("ts")
    source_span = floor(second / valid_seconds)
    replicated = samples.select(
        *MARKET_KEY_COLUMNS,
        *SIDES,
        second.alias("since"),
        source_span.alias("own_span"),
        explode(array(source_span, source_span + 1)).alias("span"),
    )
    partition_keys = ("span", "symbol")
    replicated = (
        replicated.repartition(*partition_keys)
        if num_partitions is None
        else replicated.repartition(num_partitions, *partition_keys)
    )
    span_window = Window.partitionBy("span", "symbol")
    exchange_window = Window.partitionBy("span", "symbol", "exchange").orderBy("since")
    quoted_seconds = collect_set(when(col("span") == col("own_span"), col("since")))
    valid_until = least(
        lead("since").over(exchange_window), col("since") + valid_seconds
    )
    # Applying the windows in this order lets them share a single sort.
    intervals = replicated.withColumn("until", valid_until).withColumn(
        "seconds", quoted_seconds.over(span_window)
    )
    active_seconds = F.filter(
        "seconds", lambda ts: (ts >= col("since")) & (ts < col("until"))
    )
    return intervals.withColumn("second", explode(active_seconds)).select(
        "span", *MARKET_KEY_COLUMNS, timestamp_seconds("second").alias("ts_bin"), *SIDES
    )


def consolidated_quotes(books: DataFrame, valid_seconds: int = 60) -> DataFrame:
    """Return the best bid and offer across unexpired quotes, for each second a symbol is quoted."""

    def best_exchange(price: Column) -> Column:
        return F.min(when(price.isNotNull(), struct(price, "exchange")))["exchange"]

    best_quotes = (
        in_force(sample(top_of_book(books)), valid_seconds)
        .groupBy("span", "symbol", "ts_bin")
        .agg(
            count("*").cast("int").alias("num_exchanges"),
            F.max("bid").alias("bid"),
            best_exchange(-col("bid")).alias("bid_exchange"),
            F.min("ask").alias("ask"),
            best_exchange(col("ask")).alias("ask_exchange"),
        )
    )
    is_crossed = coalesce(col("bid") > col("ask"), lit(False))
    return best_quotes.drop("span").withColumn("is_crossed", is_crossed)


def order_flow(books: DataFrame, width: Duration = "1 minute") -> DataFrame:
    """Return top-of-book buy pressure, sell pressure and order flow imbalance per market and bin.

    Following Cont, Kukanov and Stoikov (2014), each two-sided book is compared with its market's
    previous one. Size added to the best bid or removed from the best ask is buy pressure, and the
    reverse is sell pressure. ``imbalance`` ranges from -1 to 1 and is null if both are zero.
    """
    top_quotes = materialize(top_of_book(books).dropna(subset=list(SIDES)))
    previous_quote = running.latest(struct("seq", *TOP_OF_BOOK_COLUMNS)).before()
    updates = running.with_running_aggregates(
        top_quotes, MARKET_KEY_COLUMNS, TIME_ORDER_COLUMNS, old=previous_quote
    )

    def net_flow(side: Side) -> Column:
        price, size = col(side), col(f"{side}_size")
        old_price = col(f"old.{side}")
        old_size = col(f"old.{side}_size")
        price_improved = price > old_price if side == "bid" else price < old_price
        price_change_flow = when(price_improved, size).otherwise(-old_size)
        return when(price == old_price, size - old_size).otherwise(price_change_flow)

    def sum_positive(*flows: Column) -> Column:
        return F.sum(sum(greatest(flow, lit(0.0)) for flow in flows))

    buy = col("buy_pressure")
    sell = col("sell_pressure")
    return (
        updates.where(col("seq") != col("old.seq"))
        .groupBy(*MARKET_KEY_COLUMNS, floor_time("ts", width).alias("ts_bin"))
        .agg(
            count("*").alias("num_updates"),
            sum_positive(net_flow("bid"), -net_flow("ask")).alias("buy_pressure"),
            sum_positive(-net_flow("bid"), net_flow("ask")).alias("sell_pressure"),
        )
        .withColumn("imbalance", try_divide(buy - sell, buy + sell))
    )
