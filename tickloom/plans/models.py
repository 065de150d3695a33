"""Models trained on historical data."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import regimes, slippage, trade_side, volatility
from tickloom.sources.tables import read_table

# Train/test split: models are trained on data before this timestamp and applied to the rest.
TRAINING_END = "2024-02-29 00:00:00"


def liquidity_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster uncrossed order books into four liquidity regimes by spread and depth.

    Regimes let a strategy distinguish liquid from illiquid markets. They are fitted with k-means on
    the log spread and the log notional of the top five levels, and numbered starting from the
    tightest spread. Each row also includes its cluster centroid.
    """
    return regimes.liquidity_regimes(read_table(spark, sf_dir, "books"))


def learn_trade_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each trade after the training cutoff was a buy.

    Some trades lack a valid side, which volume and cost metrics require. A logistic regression is
    trained on earlier trades, using the price relative to the mid and to the previous price as
    features. Labels after the cutoff are held out, so ``side`` can be used for evaluation.
    """
    trades_df = read_table(spark, sf_dir, "trades")
    return trade_side.predict_sides(
        trades_df, read_table(spark, sf_dir, "books"), TRAINING_END
    )


def forecast_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual and forecast hourly price range per symbol after the training cutoff.

    A linear model is trained on earlier data, using the ranges over the previous 1, 6 and 24 hours
    as features. Ranges are in basis points and use positive prices only. ``prev_range_bps`` is the
    naive baseline. An hour is omitted if the previous hour had no trades.
    """
    return volatility.forecast_ranges(read_table(spark, sf_dir, "trades"), TRAINING_END)


def fit_slippage_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a power law of buy-order slippage against order size for each market.

    The two coefficients estimate an order's cost without an order book: slippage is approximately
    ``exp(intercept) * amount ** slope``. The regression uses the ask-side slippage curves of the
    deduplicated books, excluding points with near-zero slippage.
    """
    return slippage.fit_power_laws(read_table(spark, sf_dir, "books"))
