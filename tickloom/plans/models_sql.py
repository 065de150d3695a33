"""DuckDB reference SQL for ``plans.models``: the closed-form fit and inputs to the other models."""

from tickloom.plans.shared_sql import (
    CURVE_AMOUNTS,
    fills,
    floor_time,
    last_rows,
    with_levels,
)

_DISTINCT_BOOKS = last_rows(with_levels("books"), "seq")

FIT_SLIPPAGE_MODEL = f"""
    SELECT exchange, symbol, count(*) AS num_points,
           if(min(amount) < max(amount), regr_intercept(ln(slippage), ln(amount)), NULL)
               AS intercept,
           if(min(amount) < max(amount), regr_slope(ln(slippage), ln(amount)), NULL) AS slope
    FROM {fills(_DISTINCT_BOOKS, CURVE_AMOUNTS, 200)}
    WHERE side = 'ask' AND slippage >= 0.001 GROUP BY 1, 2"""

LIQUIDITY_POINTS = f"""
    SELECT seq,
           ln((asks[1].price - bids[1].price) / ((asks[1].price + bids[1].price) / 2) * 10000)
               AS log_spread,
           ln(list_sum([e.price * e.size FOR e IN bids[1:5] || asks[1:5]])) AS log_depth
    FROM {_DISTINCT_BOOKS} WHERE asks[1].price > bids[1].price"""

RANGES_TO_FORECAST = f"""
    WITH ranges AS (
        SELECT symbol, {floor_time("ts", 3600)} AS ts_hour,
               ln(max(price) / min(price)) * 10000 AS range_bps
        FROM trades WHERE price > 0 GROUP BY 1, 2)
    SELECT this.*, previous.range_bps AS prev_range_bps
    FROM ranges AS this JOIN ranges AS previous
    ON previous.symbol = this.symbol AND epoch(previous.ts_hour) = epoch(this.ts_hour) - 3600
    WHERE this.ts_hour >= TIMESTAMPTZ '2024-02-29 00:00:00+00'"""
