"""DuckDB SQL reference queries for ``plans.candles``."""

from tickloom.plans.shared_sql import (
    LIVE_TRADES,
    OHLC_COLUMNS,
    VOLUME_COLUMNS,
    VWAP,
    WATCH_LIST,
    floor_time,
    stored_candles,
)


def _close_prices(bin_seconds: int, condition: str) -> str:
    return f"""(
        SELECT symbol, {floor_time("ts", bin_seconds)} AS ts_bin, last(price ORDER BY ts, seq) AS closep
        FROM trades WHERE {condition} GROUP BY 1, 2)"""


FIVE_MINUTE_CANDLES = f"""
    SELECT symbol, {floor_time("ts", 300)} AS candle_st, {OHLC_COLUMNS}, {VWAP},
           closep / nullif(openp, 0) - 1 AS ret_o2c, sum(size) AS volume,
           sum(if(side = 'buy', size, 0)) AS volume_buys,
           sum(if(side = 'buy', 0, size)) AS volume_sells, count(*) AS num_ticks,
           CASE WHEN lowp > 0 THEN pow(ln(highp / lowp), 2) / (4 * ln(2)) * 10000 END AS vola_pk_bps
    FROM trades GROUP BY 1, 2"""

LATEST_CANDLES = f"""
    SELECT row_number() OVER (ORDER BY candle_st, symbol DESC) AS row_no, *
    FROM (SELECT * FROM ({FIVE_MINUTE_CANDLES}) WHERE symbol IN {WATCH_LIST}
          ORDER BY candle_st DESC, symbol LIMIT 100)"""

CANDLE_PARTIALS = f"""
    SELECT {floor_time("broker_ts", 1)} AS block_ts, symbol, {floor_time("ts", 60)} AS ts_bin, {OHLC_COLUMNS},
           sum(price * size) AS notional, {VOLUME_COLUMNS},
           min(ts) AS ts_first, first(seq ORDER BY ts, seq) AS seq_first,
           max(ts) AS ts_last, last(seq ORDER BY ts, seq) AS seq_last
    FROM {LIVE_TRADES} GROUP BY 1, 2, 3"""

MERGE_CANDLES = stored_candles("trades", 900)

CLOSE_TO_CLOSE = f"""
    SELECT symbol, ts_bin AS candle_st, closep,
           lag(closep) OVER (PARTITION BY symbol ORDER BY ts_bin) AS prev_closep,
           closep / nullif(prev_closep, 0) - 1 AS ret_c2c
    FROM {_close_prices(300, "true")}"""

SMOOTHED_VOLATILITY = f"""
    WITH RECURSIVE returns AS MATERIALIZED (
        SELECT *, row_number() OVER minutes AS n, closep / lag(closep) OVER minutes - 1 AS r
        FROM {_close_prices(60, "price > 0")} WINDOW minutes AS (PARTITION BY symbol ORDER BY ts_bin)),
    smoothed AS (
        SELECT symbol, ts_bin, closep, n, NULL::DOUBLE AS v FROM returns WHERE n = 1
        UNION ALL
        SELECT step.symbol, step.ts_bin, step.closep, step.n,
               coalesce(0.94 * v + 0.06 * r * r, r * r)
        FROM smoothed JOIN returns AS step
        ON step.symbol = smoothed.symbol AND step.n = smoothed.n + 1)
    SELECT symbol, ts_bin, closep, sqrt(v) * 10000 AS vol_bps FROM smoothed"""

RETURN_CORRELATION = f"""
    WITH returns AS (
        SELECT symbol, ts_bin, closep / lag(closep) OVER bins - 1 AS r
        FROM {_close_prices(300, "price > 0")} WINDOW bins AS (PARTITION BY symbol ORDER BY ts_bin)
        QUALIFY epoch(ts_bin) - epoch(lag(ts_bin) OVER bins) = 300)
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS num_bins,
           CASE WHEN count(*) >= 3 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
                THEN round(corr(a.r, b.r), 10) END AS correlation
    FROM returns AS a JOIN returns AS b ON a.ts_bin = b.ts_bin AND a.symbol < b.symbol
    GROUP BY 1, 2"""
