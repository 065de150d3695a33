"""Candle-to-candle returns and statistics derived from them."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tickloom.functions.columns import relative_change
from tickloom.functions.times import Duration, bin_number
from tickloom.operators import running
from tickloom.operators.candles import close_prices
from tickloom.workspace import materialize

# Each task correlates two groups of about TILE_SYMBOLS symbols over TILE_BINS consecutive bins.
TILE_SYMBOLS = 64
TILE_BINS = 4096

_MOMENTS_SCHEMA = (
    "symbol_a string, symbol_b string, n bigint, cross double,"
    " mean_a double, squares_a double, low_a double, high_a double,"
    " mean_b double, squares_b double, low_b double, high_b double"
)
# Natural logs of the smallest positive double and of the decay allowed within one block.
_LOG_UNDERFLOW = -745.0
_LOG_BLOCK_DECAY = -250.0


def close_to_close(trades: DataFrame, width: Duration = "5 minutes") -> DataFrame:
    """Return each candle's close, its symbol's previous close and the close-to-close return.

    The previous close is used regardless of age. ``candle_no`` numbers a symbol's candles from 1.
    """
    with_prev_close = running.with_running_aggregates(
        materialize(close_prices(trades, width)),
        ["symbol"],
        ["ts_bin"],
        candle_no=running.count(),
        prev_closep=running.latest("closep").before(),
    )
    return with_prev_close.withColumn(
        "ret_c2c", relative_change("closep", "prev_closep")
    )


def ewma_volatility(
    trades: DataFrame, width: Duration = "1 minute", decay: float = 0.94
) -> DataFrame:
    """Compute the exponentially weighted volatility of each symbol's returns, in basis points.

    The variance is initialized to the first squared return and then follows
    ``v = decay * v + (1 - decay) * r * r``. This recurrence is a weighted sum, so blocks of candles
    are computed in parallel. Each block then adds the decayed totals of earlier blocks, looking
    back until their weight underflows to zero.
    """
    if not 0 < decay < 1:
        raise ValueError("the decay must lie between 0 and 1")
    block_rows = math.ceil(_LOG_BLOCK_DECAY / math.log(decay))
    lookback_blocks = math.ceil(_LOG_UNDERFLOW / _LOG_BLOCK_DECAY)

    def apply_decay(value: Column, steps: Column) -> Column:
        return value * F.pow(lit(decay), steps)

    weight = when(col("candle_no") == 2, 1.0).otherwise(1 - decay)
    terms = materialize(
        close_to_close(trades.where(col("price") > 0), width).select(
            *("symbol", "ts_bin", "closep"),
            floor(col("candle_no") / block_rows).alias("block"),
            (col("candle_no") % block_rows).alias("place"),
            (weight * col("ret_c2c") * col("ret_c2c")).alias("term"),
        )
    )
    sum_at_block_start = F.sum(apply_decay(col("term"), -col("place")))
    carryover_terms = (
        terms.groupBy("symbol", "block")
        .agg(apply_decay(sum_at_block_start, lit(block_rows)).alias("at_block_end"))
        .withColumn("skipped", explode(lit(list(range(lookback_blocks)))))
        .select(
            "symbol",
            (col("block") + col("skipped") + 1).alias("block"),
            lit(0).alias("place"),
            apply_decay(col("at_block_end"), col("skipped") * block_rows).alias("term"),
        )
    )
    block_window = Window.partitionBy("symbol", "block").orderBy("place")
    variance = apply_decay(sum_at_block_start.over(block_window), col("place"))
    return (
        terms.unionByName(carryover_terms, allowMissingColumns=True)
        .select(
            "symbol", "ts_bin", "closep", (sqrt(variance) * 10_000).alias("vol_bps")
        )
        .where(isnotnull("ts_bin"))
    )


def adjacent_returns(trades: DataFrame, width: Duration = "5 minutes") -> DataFrame:
    """Compute each symbol's return (``ret``) for every ``bin`` whose preceding bin has trades."""
    current_period = floor(col("bin") / TILE_BINS)
    next_bin_period = floor((col("bin") + 1) / TILE_BINS)
    prev_bin_window = (
        Window.partitionBy("symbol", "period").orderBy("bin").rangeBetween(-1, -1)
    )
    return (
        close_prices(trades.where(col("price") > 0), width)
        .withColumn("bin", bin_number("ts_bin", width))
        .withColumn("period", explode(sequence(current_period, next_bin_period)))
        .withColumn(
            "ret", relative_change("closep", F.max("closep").over(prev_bin_window))
        )
        .where((col("period") == current_period) & isnotnull("ret"))
        .select("symbol", "bin", "ret")
    )


def pairwise_correlations(
    returns: DataFrame, tile_symbols: int = TILE_SYMBOLS, tile_bins: int = TILE_BINS
) -> DataFrame:
    """Compute the Pearson correlation of returns for each symbol pair over their shared bins.

    The result is null for fewer than three bins or constant returns. To avoid a self-join on bin,
    the symbol-by-bin matrix is partitioned into tiles of bounded size. Each tile is reduced to one
    row of moments per pair, and the moments are merged as in Chan, Golub and LeVeque (1979).
    """
    returns = materialize(returns)
    num_symbols = returns.agg(approx_count_distinct("symbol")).first()[0]
    num_groups = max(1, math.ceil(num_symbols / tile_symbols))
    tiles = returns.select(
        "*",
        pmod(F.hash("symbol"), num_groups).alias("group"),
        explode(sequence(lit(0), lit(num_groups - 1))).alias("partner"),
    ).withColumns(
        {
            "period": floor(col("bin") / tile_bins),
            "low_group": least("group", "partner"),
            "high_group": greatest("group", "partner"),
        }
    )
    moments = tiles.groupBy("period", "low_group", "high_group").applyInPandas(
        _tile_moments, _MOMENTS_SCHEMA
    )
    return _merge_moments(moments)


def _tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute central moments for the symbol pairs assigned to this tile.

    Each pair is assigned to only one tile per period.
    """
    matrix = tile.pivot(index="symbol", columns="bin", values="ret").sort_index()
    symbol_groups = tile.drop_duplicates("symbol").set_index("symbol").loc[matrix.index]
    symbols = matrix.index.to_numpy()
    values = matrix.to_numpy()
    group = symbol_groups["group"].to_numpy()
    partner = symbol_groups["partner"].to_numpy()

    def iter_pair_moments() -> Iterator[tuple[np.ndarray, ...]]:
        for idx_a in range(len(symbols)):
            indices_b = idx_a + 1 + np.flatnonzero(group[idx_a + 1 :] == partner[idx_a])
            mask = ~np.isnan(values[idx_a]) & ~np.isnan(values[indices_b])
            indices_b = indices_b[mask.any(axis=1)]
            mask = mask[mask.any(axis=1)]
            centred_a, *stats_a = _centre(
                np.broadcast_to(values[idx_a], mask.shape), mask
            )
            centred_b, *stats_b = _centre(values[indices_b], mask)
            pair_symbols = (
                np.full(len(indices_b), symbols[idx_a], dtype=object),
                symbols[indices_b],
            )
            co_moment = (centred_a * centred_b).sum(axis=1)
            yield *pair_symbols, mask.sum(axis=1), co_moment, *stats_a, *stats_b

    return pd.DataFrame(dict(enumerate(map(np.concatenate, zip(*iter_pair_moments())))))


def _centre(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's deviations, mean, sum of squares, min and max where ``mask`` is true."""
    mean = values.sum(axis=1, where=mask) / mask.sum(axis=1)
    centred = np.where(mask, values - mean[:, None], 0.0)
    row_min = values.min(axis=1, where=mask, initial=np.inf)
    row_max = values.max(axis=1, where=mask, initial=-np.inf)
    return centred, mean, (centred * centred).sum(axis=1), row_min, row_max


def _merge_moments(moments: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    n = col("n")
    mean_shifts = {
        f"shift_{x}": col(f"mean_{x}")
        - F.sum(n * col(f"mean_{x}")).over(pair_window) / F.sum(n).over(pair_window)
        for x in "ab"
    }

    def pool_moment(moment: str, x: str, y: str) -> Column:
        return F.sum(col(moment) + n * col(f"shift_{x}") * col(f"shift_{y}"))

    is_defined = (
        (F.sum(n) >= 3)
        & (F.min("low_a") < F.max("high_a"))
        & (F.min("low_b") < F.max("high_b"))
    )
    denominator = sqrt(
        pool_moment("squares_a", "a", "a") * pool_moment("squares_b", "b", "b")
    )
    coefficient = F.round(try_divide(pool_moment("cross", "a", "b"), denominator), 10)
    return (
        moments.withColumns(mean_shifts)
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum(n).alias("num_bins"),
            when(is_defined, coefficient).alias("correlation"),
        )
    )
