"""Forecasts of the next hour's price range.

As in the heterogeneous autoregressive (HAR) model of Corsi (2009), the forecast combines the mean
range over short, medium and long lookback windows. All symbols share one set of weights.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnotnull, lit, ln

from tickloom.functions.times import Instant, bin_number, floor_time, instant
from tickloom.models.linear import LinearModel, fit_least_squares
from tickloom.workspace import materialize

LOOKBACK_HOURS = {"prev_range_bps": 1, "recent_range_bps": 6, "daily_range_bps": 24}


def hourly_ranges(trades: DataFrame) -> DataFrame:
    """Return each symbol's hourly range and trailing means, where the previous hour had trades."""
    # The window runs over one row per hour, so partition size does not depend on trade volume.
    symbol_window = Window.partitionBy("symbol").orderBy(
        bin_number("ts_hour", "1 hour")
    )
    trailing_means = {
        name: avg("range_bps").over(symbol_window.rangeBetween(-lookback, -1))
        for name, lookback in LOOKBACK_HOURS.items()
    }
    return (
        trades.where(col("price") > 0)
        .groupBy("symbol", floor_time("ts", "1 hour").alias("ts_hour"))
        .agg((ln(F.max("price") / F.min("price")) * 10_000).alias("range_bps"))
        .withColumns(trailing_means)
        .where(isnotnull("prev_range_bps"))
    )


def fit(ranges: DataFrame) -> LinearModel:
    """Fit the HAR weights on the output of ``hourly_ranges``."""
    features = {"constant": lit(1.0), **{name: col(name) for name in LOOKBACK_HOURS}}
    return fit_least_squares(ranges, features, col("range_bps"))


def forecast_ranges(trades: DataFrame, split: Instant) -> DataFrame:
    """Train on hours that end by ``split`` and forecast those that start at or after it."""
    ranges = materialize(hourly_ranges(trades))
    model = fit(
        ranges.where(col("ts_hour") < floor_time(lit(instant(split)), "1 hour"))
    )
    forecast = greatest(model.score(), lit(0.0)).alias("forecast_bps")
    holdout = ranges.where(col("ts_hour") >= instant(split))
    return holdout.select("symbol", "ts_hour", "range_bps", "prev_range_bps", forecast)
