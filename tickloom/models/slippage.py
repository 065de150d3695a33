"""Power-law model of slippage as a function of order size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln, regr_intercept, regr_slope, when

from tickloom.functions.levels import levels
from tickloom.operators.costs import CURVE_AMOUNTS, CURVE_DEPTH, simulate_fills
from tickloom.operators.ordering import last_by
from tickloom.schemas import MARKET_KEY_COLUMNS

# In basis points. Smaller slippage values are uninformative and would dominate the log-scale fit.
MIN_SLIPPAGE = 0.001


def fit_power_laws(
    snapshots: DataFrame, amounts: Sequence[int] = CURVE_AMOUNTS
) -> DataFrame:
    """Fit ``ln(slippage) = intercept + slope * ln(amount)`` to each market's buy orders.

    Snapshots are deduplicated by ``seq``. Coefficients are null for a market with only one amount.
    """
    asks = snapshots.select(
        "seq", *MARKET_KEY_COLUMNS, levels("ask", CURVE_DEPTH).alias("levels")
    )
    fills = simulate_fills(last_by(asks, ["seq"], ["seq"]), amounts)
    x, y = ln("amount"), ln("slippage")
    has_multiple_amounts = F.min("amount") < F.max("amount")
    return (
        fills.where(col("slippage") >= MIN_SLIPPAGE)
        .groupBy(*MARKET_KEY_COLUMNS)
        .agg(
            count("*").alias("num_points"),
            when(has_multiple_amounts, regr_intercept(y, x)).alias("intercept"),
            when(has_multiple_amounts, regr_slope(y, x)).alias("slope"),
        )
    )
