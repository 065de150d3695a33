"""Transaction cost analysis: simulated fills, slippage, effective spreads and markouts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.columns import basis_points, compute_once
from tickloom.functions.fills import fills_by_notional, fills_by_quantity, slippage_bps
from tickloom.functions.levels import SIDES, Side, levels
from tickloom.functions.times import Duration, floor_time, micros
from tickloom.operators import books
from tickloom.operators.books import SAMPLE_COLUMNS, TOP_OF_BOOK_COLUMNS
from tickloom.operators.joins import asof_join
from tickloom.schemas import MARKET_KEY_COLUMNS

# Order sizes in quote currency, used for slippage curve points and curated book columns.
CURVE_AMOUNTS = (
    10_000,
    100_000,
    150_000,
    250_000,
    500_000,
    750_000,
    1_000_000,
    2_000_000,
    3_000_000,
)
CURATED_AMOUNTS = {"1k": 1_000, "10k": 10_000, "100k": 100_000, "250k": 250_000}
# Order sizes in base units.
BASE_QUANTITIES = (1, 2, 3, 5, 20)
# Maximum number of price levels per side that a slippage curve may consume.
CURVE_DEPTH = 200
# Time offsets after a trade at which markouts are measured.
MARKOUT_HORIZONS = ("1 second", "10 seconds", "60 seconds")


def simulate_fills(
    book_sides: DataFrame, amounts: Sequence[int] = CURVE_AMOUNTS
) -> DataFrame:
    """Return one row per ``amount`` that a row's ``levels`` can fill, with price and slippage."""
    amounts = sorted(amounts)
    fills_df = book_sides.withColumn("best_price", get("levels", 0)["price"]).select(
        "*",
        posexplode(fills_by_notional("levels", amounts)).alias("place", "fill_price"),
    )
    derived_cols = {
        "amount": get(lit(amounts), col("place")).cast("bigint"),
        "slippage": slippage_bps("fill_price", "best_price"),
    }
    return fills_df.withColumns(derived_cols).drop("levels", "place")


def slippage_curve(
    samples: DataFrame,
    amounts: Sequence[int] = CURVE_AMOUNTS,
    depth: int | None = CURVE_DEPTH,
) -> DataFrame:
    """Compute the fill price and slippage per book, side and fillable amount.

    ``order_size`` is negative on the bid side.
    """
    return simulate_fills(books.explode_sides(samples, depth), amounts).select(
        *SAMPLE_COLUMNS,
        "side",
        books.signed_by_side(col("amount")).alias("order_size"),
        "best_price",
        "fill_price",
        "slippage",
    )


def curate_books(
    samples: DataFrame, amounts: Mapping[str, int] = CURATED_AMOUNTS
) -> DataFrame:
    """Replace each book's sides with fill prices, slippage and round-trip cost per labelled amount.

    ``spread_<label>_bps`` is the cost of buying and immediately selling that amount. The full book
    depth may be consumed; amounts that cannot be filled yield null.
    """
    passthrough_cols = [name for name in samples.columns if name not in SIDES]
    sorted_amounts = sorted(amounts.values())
    fills_df = compute_once(
        books.with_levels(samples),
        **{f"best_{side}": get(side, 0)["price"] for side in SIDES},
        **{side: fills_by_notional(side, sorted_amounts) for side in SIDES},
    )
    mid = (col("best_bid") + col("best_ask")) / 2
    columns = {"mid": mid}
    for side in SIDES:
        fills = {
            label: get(side, sorted_amounts.index(amount))
            for label, amount in amounts.items()
        }
        columns |= {f"{side}_{label}": fill for label, fill in fills.items()}
        for label, fill in fills.items():
            columns[f"{side}_slippage_{label}"] = slippage_bps(fill, f"best_{side}")
    columns["spread_bps"] = basis_points(col("best_ask") - col("best_bid"), mid)
    for label in amounts:
        round_trip_cost = columns[f"ask_{label}"] - columns[f"bid_{label}"]
        columns[f"spread_{label}_bps"] = basis_points(round_trip_cost, mid)
    return fills_df.withColumns(columns).select(
        *passthrough_cols, "best_bid", "best_ask", *columns
    )


def quantity_fills(
    samples: DataFrame,
    side: Side = "bid",
    quantities: Sequence[float] = BASE_QUANTITIES,
    depth: int | None = 5,
) -> DataFrame:
    """Compute the average fill price and slippage per book and base quantity on one side."""
    best_level = get("levels", 0)
    quantities = sorted(quantities)
    orders = arrays_zip(
        lit(quantities).alias("base_qty"),
        fills_by_quantity("levels", quantities).alias("fill_price"),
    )
    fills_df = compute_once(samples, levels=levels(side, depth)).select(
        *SAMPLE_COLUMNS,
        best_level["price"].alias(f"best_{side}"),
        best_level["size"].alias(f"best_{side}_size"),
        inline(orders),
    )
    return fills_df.withColumn("slippage", slippage_bps("fill_price", f"best_{side}"))


def rank_venues(snapshots: DataFrame, amount: int = 100_000) -> DataFrame:
    """Rank each symbol's exchanges by the average round-trip cost of trading ``amount``."""
    venue_costs_df = (
        curate_books(books.sample(snapshots), {"order": amount})
        .groupBy("symbol", "exchange")
        .agg(
            count("*").alias("num_samples"),
            count("spread_order_bps").alias("num_fillable"),
            avg("spread_order_bps").alias("avg_cost_bps"),
        )
    )
    cost_window = Window.partitionBy("symbol").orderBy(
        asc_nulls_last("avg_cost_bps"), "exchange"
    )
    rank = when(col("num_fillable") > 0, row_number().over(cost_window))
    return venue_costs_df.withColumn("cost_rank", rank)


def with_prevailing_quote(
    trades: DataFrame, quotes: DataFrame, by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """As-of join each trade to the latest quote for its key, regardless of the quote's age.

    The quote's timestamp is added as ``quote_ts``.
    """
    quotes_df = quotes.select(*by, col("ts").alias("quote_ts"), *TOP_OF_BOOK_COLUMNS)
    return books.with_spread(asof_join(trades, quotes_df, by, "quote_ts"))


def with_market_quote(
    trades: DataFrame, snapshots: DataFrame, max_age: Duration | None = None
) -> DataFrame:
    """As-of join each trade to the best bid and ask of its market's latest two-sided book."""
    top_of_book_df = books.top_of_book(snapshots).dropna(subset=list(SIDES))
    quotes_df = top_of_book_df.select(
        *MARKET_KEY_COLUMNS, "seq", col("ts").alias("book_ts"), *SIDES
    )
    joined_df = asof_join(
        trades,
        quotes_df,
        MARKET_KEY_COLUMNS,
        "book_ts",
        tiebreak="seq",
        tolerance=max_age,
    )
    return books.with_spread(joined_df)


def effective_spread(
    trades: DataFrame,
    snapshots: DataFrame,
    max_age: Duration = "60 seconds",
    width: Duration = "1 hour",
) -> DataFrame:
    """Compute the size-weighted effective and quoted spreads per market and time bin."""
    effective_bps = basis_points(2 * _trade_sign() * (col("price") - col("mid")), "mid")
    return (
        with_market_quote(_filter_valid_trades(trades), snapshots, max_age)
        .groupBy("symbol", "exchange", floor_time("ts", width).alias("ts_hour"))
        .agg(
            count("*").alias("num_trades"),
            count("mid").alias("num_matched"),
            _size_weighted_mean(effective_bps).alias("effective_bps"),
            _size_weighted_mean(col("spread_bps")).alias("quoted_bps"),
        )
    )


def markouts(
    trades: DataFrame,
    snapshots: DataFrame,
    horizons: Sequence[Duration] = MARKOUT_HORIZONS,
    max_age: Duration = "60 seconds",
) -> DataFrame:
    """Compute the takers' size-weighted gain against the later mid price, per market and horizon.

    Each trade is shifted forward by every horizon, so a single as-of join covers all horizons.
    """
    shifted_trades_df = (
        _filter_valid_trades(trades)
        .withColumn(
            "horizon_us", explode(lit(list(map(micros, horizons))).cast("array<long>"))
        )
        .withColumn("ts", timestamp_micros(unix_micros("ts") + col("horizon_us")))
    )
    markout_bps = basis_points(_trade_sign() * (col("mid") - col("price")), "price")
    return (
        with_market_quote(shifted_trades_df, snapshots, max_age)
        .groupBy("symbol", "exchange", "horizon_us")
        .agg(
            count("*").alias("num_trades"),
            count("mid").alias("num_matched"),
            _size_weighted_mean(markout_bps).alias("markout_bps"),
        )
    )


def _filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a known side and a positive price and size, as needed to measure cost."""
    has_side = col("side").isin("buy", "sell")
    return trades.where(has_side & (col("price") > 0) & (col("size") > 0))


def _trade_sign() -> Column:
    return when(col("side") == "buy", 1).otherwise(-1)


def _size_weighted_mean(value: Column) -> Column:
    """Return the size-weighted mean over trades matched to a book, rounded to eight decimals."""
    matched_size = F.sum(when(isnotnull("mid"), col("size")))
    return F.round(F.sum(value * col("size")) / matched_size, 8)
