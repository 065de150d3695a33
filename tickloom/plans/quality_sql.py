"""DuckDB reference SQL for ``plans.quality``: exact results and ground truth for the estimates."""

from tickloom.plans.shared_sql import (
    LIVE_TRADES,
    TRADE_COLUMNS,
    TRADE_MESSAGES,
    floor_time,
    quotes,
    with_levels,
)

RECONCILE_HISTORY_LIVE = f"""
    WITH stored AS (
        SELECT seq, count(*) AS copies, first(row({TRADE_COLUMNS})) AS trade
        FROM trades GROUP BY seq),
    live AS (SELECT seq, is_sound, row({TRADE_COLUMNS}) AS trade FROM {TRADE_MESSAGES})
    SELECT seq, coalesce(copies, 0) AS stored_copies, CASE
        WHEN is_sound IS NULL THEN 'history_only'
        WHEN NOT is_sound THEN 'broken'
        WHEN copies IS NULL THEN 'live_only'
        WHEN stored.trade IS NOT DISTINCT FROM live.trade THEN 'equal'
        ELSE 'differs' END AS status
    FROM stored FULL JOIN live USING (seq)
    WHERE seq BETWEEN (SELECT min(seq) FROM trade_topic) AND (SELECT max(seq) FROM trades)"""

FEED_HEALTH = f"""
    WITH arrivals AS (
        SELECT *, max(ts) OVER (PARTITION BY exchange, symbol ORDER BY seq) AS newest,
               lag(broker_ts) OVER (PARTITION BY exchange ORDER BY broker_ts, seq) AS heard
        FROM {LIVE_TRADES})
    SELECT exchange, {floor_time("broker_ts", 3600)} AS ts_hour, count(*) AS num_trades,
           count(*) FILTER (epoch_us(broker_ts) - epoch_us(ts) > 60000000) AS num_late,
           count(*) FILTER (ts < newest) AS num_out_of_order,
           max(epoch_us(broker_ts) - epoch_us(heard)) AS max_silence_us
    FROM arrivals GROUP BY 1, 2"""

SPREADS_PER_MARKET = f"""
    SELECT exchange, symbol, list(spread_bps) AS observed
    FROM {quotes(with_levels("books"))} WHERE mid IS NOT NULL GROUP BY 1, 2"""

LATENCIES_PER_HOUR = f"""
    SELECT exchange, {floor_time("broker_ts", 3600)} AS ts_hour,
           list(epoch_us(broker_ts) - epoch_us(ts)) AS observed
    FROM {LIVE_TRADES} GROUP BY 1, 2"""

EXACT_DISTINCT_TRADES = """
    SELECT symbol, make_timestamp(epoch_us(ts))::DATE AS trade_date, count(*) AS num_ticks,
           count(DISTINCT (exchange, trade_id)) AS num_trades
    FROM trades WHERE trade_id IS NOT NULL GROUP BY symbol, ROLLUP (trade_date)"""
