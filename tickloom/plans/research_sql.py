"""DuckDB reference SQL for ``plans.research``. The backtest is checked against a replay instead."""

from tickloom.plans.shared_sql import (
    VWAP,
    floor_time,
    last_rows,
    quotes,
    explode_levels,
    with_levels,
)

_SAMPLES = last_rows(with_levels("books"), "exchange, symbol, ts_bin")

ALIGNED_PRICE_PANEL = f"""
    WITH events AS (
        SELECT *, epoch_us(ts) // 300000000 AS bin FROM (
            SELECT symbol, ts, seq, price, size, NULL AS mid FROM trades
            UNION ALL
            SELECT symbol, ts, seq, NULL, NULL, mid FROM {quotes(with_levels("books"))})),
    grid AS (
        SELECT symbol, unnest(generate_series(min(bin), (SELECT max(bin) FROM events))) AS bin
        FROM events GROUP BY symbol),
    totals AS (SELECT symbol, bin, count(size) AS n, sum(size) AS total FROM events GROUP BY 1, 2)
    SELECT symbol, make_timestamptz(bin * 300000000) AS ts_bin, coalesce(n, 0) AS num_ticks,
           coalesce(total, 0) AS volume, trade.price AS last_price, trade.ts AS trade_ts,
           quote.mid, quote.ts AS quote_ts
    FROM grid LEFT JOIN totals USING (symbol, bin)
    ASOF LEFT JOIN {last_rows("(FROM events WHERE price > 0)", "symbol, bin")} AS trade
        USING (symbol, bin)
    ASOF LEFT JOIN {last_rows("(FROM events WHERE mid > 0)", "symbol, bin")} AS quote
        USING (symbol, bin)"""

ROUTE_ACROSS_EXCHANGES = f"""
    WITH samples AS {_SAMPLES},
    in_force AS (
        SELECT moment.ts_bin, arg_max(seq, ts) AS seq
        FROM (SELECT DISTINCT symbol, ts_bin FROM samples) AS moment JOIN samples
        ON samples.symbol = moment.symbol
           AND epoch(moment.ts_bin) - epoch(samples.ts_bin) BETWEEN 0 AND 59
        GROUP BY moment.symbol, moment.ts_bin, exchange),
    merged AS (
        SELECT symbol, in_force.ts_bin, side, exchange, price, size, sum(price * size) OVER (
            PARTITION BY symbol, in_force.ts_bin, side ORDER BY sign * price, exchange
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spent
        FROM in_force JOIN {explode_levels("samples")} USING (seq)),
    spending AS (
        SELECT *, least(price * size, order_size - coalesce(spent, 0)) AS taken
        FROM (SELECT *, unnest([1000, 10000, 100000, 250000])::BIGINT AS order_size FROM merged))
    SELECT symbol, ts_bin, side, order_size, exchange, sum(taken) AS notional,
           sum(taken * price) / notional AS fill_price
    FROM spending WHERE taken > 0 GROUP BY 1, 2, 3, 4, 5 HAVING notional >= 0.001"""

SUMMARIES_SQL = f"""
    WITH trading AS (
        SELECT symbol, {floor_time("ts", 3600)} AS ts_hour, sum(size) AS total, {VWAP},
               count(DISTINCT {floor_time("ts", 60)}) AS minutes,
               last(price ORDER BY ts, seq) AS closep
        FROM trades GROUP BY 1, 2),
    quoting AS (
        SELECT symbol, {floor_time("ts", 3600)} AS ts_hour, count(*) AS samples,
               round(avg(spread_bps), 10) AS avg_spread_bps
        FROM {quotes(_SAMPLES)} GROUP BY 1, 2)
    SELECT symbol, ts_hour, coalesce(minutes, 0) AS num_candles, coalesce(total, 0) AS volume,
           closep, vwap, coalesce(samples, 0) AS num_samples, avg_spread_bps
    FROM trading FULL JOIN quoting USING (symbol, ts_hour)"""
