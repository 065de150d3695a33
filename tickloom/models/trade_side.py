"""Trade side classification from prices alone.

Features are the quote rule and tick test of Lee and Ready (1991): a trade above the mid, or above
the previous price, is probably a buy. The model learns each signal's weight and its decay with age.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    lit,
    signum,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.times import Instant, instant, micros, micros_between
from tickloom.models.linear import LinearModel, fit_logistic
from tickloom.operators import books, running
from tickloom.schemas import MARKET_KEY_COLUMNS, TIME_ORDER_COLUMNS
from tickloom.workspace import materialize

SIGNAL_SOURCES = ("quote", "tick")
AGE_THRESHOLDS = ("100 milliseconds", "10 seconds", "100 seconds", "1000 seconds")


def build_side_features(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per trade offset (``seq``) with two backward-looking signals and their ages.

    ``quote_sign`` compares the price with the mid of the market's last two-sided book, and
    ``tick_sign`` with the market's previous price. Neither uses the ``side`` label. Both are
    computed in one pass over the union of trades and quotes.
    """
    mids = books.with_spread(books.top_of_book(snapshots)).where(isnotnull("mid"))
    events = trades.withColumn("is_trade", lit(True)).unionByName(
        materialize(
            mids.select(*MARKET_KEY_COLUMNS, *TIME_ORDER_COLUMNS, "mid")
        ).withColumn("is_trade", lit(False)),
        allowMissingColumns=True,
    )
    is_trade = col("is_trade")
    price = col("price")
    enriched_events = running.with_running_aggregates(
        events,
        MARKET_KEY_COLUMNS,
        ["ts", "is_trade", "seq"],
        quote=running.latest(when(~is_trade, struct("ts", "mid"))).before(),
        tick=running.latest(when(is_trade, struct("ts", "seq", price))).before(),
    )
    is_duplicate = equal_null("seq", "tick.seq")
    return enriched_events.where(is_trade & ~is_duplicate).select(
        *("seq", "symbol", "ts", "side"),
        signum(price - col("quote.mid")).alias("quote_sign"),
        signum(price - col("tick.price")).alias("tick_sign"),
        *[
            micros_between(f"{source}.ts", "ts").alias(f"{source}_age")
            for source in SIGNAL_SOURCES
        ],
    )


def _features() -> dict[str, Column]:
    features = {"constant": lit(1.0)}
    for source in SIGNAL_SOURCES:
        sign = zeroifnull(f"{source}_sign")
        features[source] = sign
        for max_age in AGE_THRESHOLDS:
            is_fresh = col(f"{source}_age") <= micros(max_age)
            features[f"{source} within {max_age}"] = when(is_fresh, sign).otherwise(0.0)
    return features


def fit(examples: DataFrame) -> LinearModel:
    """Fit the probability of a buy on the ``build_side_features`` rows labeled buy or sell."""
    labeled = examples.where(col("side").isin("buy", "sell"))
    return fit_logistic(labeled, _features(), col("side") == "buy")


def predict_sides(trades: DataFrame, snapshots: DataFrame, split: Instant) -> DataFrame:
    """Train on trades before ``split`` and predict the side of trades at or after it."""
    examples = materialize(build_side_features(trades, snapshots))
    model = fit(examples.where(col("ts") < instant(split)))
    return (
        examples.where(col("ts") >= instant(split))
        .select("seq", "symbol", "side", model.probability().alias("p_buy"))
        .withColumn(
            "predicted_side", when(col("p_buy") >= 0.5, "buy").otherwise("sell")
        )
    )
