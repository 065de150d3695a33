"""DuckDB SQL equivalents of the queries in ``plans.trades``."""

from tickloom.plans.shared_sql import (
    AS_OF,
    LOOKBACK_START,
    WATCH_LIST,
    floor_time,
    last_rows,
)

LATEST_TICKS = f"""
    SELECT row_number() OVER (ORDER BY ts, seq) AS row_no, *
    FROM (SELECT * FROM trades WHERE symbol IN {WATCH_LIST}
          ORDER BY ts DESC, seq DESC LIMIT 10000)"""

LAST_TRADE = f"SELECT * FROM {last_rows('trades', 'symbol')}"

TAIL_BY_MARKET = """
    SELECT *, row_number() OVER (
        PARTITION BY exchange, symbol ORDER BY ts DESC, seq DESC)::INTEGER AS recency
    FROM trades QUALIFY recency <= 30"""

RECENT_TRADES = f"SELECT * FROM trades WHERE ts >= {LOOKBACK_START}"

FILTER_TRADES = (
    "SELECT * FROM trades WHERE symbol = 'BTC-USD' AND exchange = 'NORTHPIER'"
)

FILTER_SIZE_RANGE = "SELECT * FROM trades WHERE size BETWEEN 1000 AND 10000"

TRADE_BLOTTER = """
    SELECT ts, exchange, symbol, side, price, size, price * size AS dollars, 1::BIGINT AS is_db,
           symbol = 'BTC-USD' AS highlighted
    FROM trades"""

HISTORY_SQL = f"""
    SELECT row_number() OVER (ORDER BY ts, seq) AS row_no, *
    FROM trades WHERE symbol = 'BTC-USD' AND ts >= {LOOKBACK_START}"""

ROW_POSITION_SQL = """
    SELECT row_number() OVER (ORDER BY ts, symbol DESC, seq) - 1 AS row_index,
           count(*) OVER () - 1 - row_index AS reverse_index, seq, symbol, ts
    FROM trades"""

DISTINCT_SYMBOLS_SQL = """
    SELECT row_number() OVER (ORDER BY symbol) AS row_no, symbol FROM trades GROUP BY symbol"""

MARKET_SUMMARY_SQL = """
    SELECT CASE grouping(exchange, symbol) WHEN 0 THEN 'market' WHEN 1 THEN 'exchange' ELSE 'all'
           END AS scope,
           symbol, exchange, count(*) AS num_ticks, min(ts) AS first_ts, max(size) AS max_size,
           max(price) AS max_price
    FROM trades GROUP BY ROLLUP (exchange, symbol) HAVING count(*) > 0"""

VOLUME_BY_EXCHANGE_SIDE_SQL = (
    "SELECT exchange, side, sum(size) AS volume FROM trades GROUP BY 1, 2"
)

ROLLUP_AVERAGES_SQL = """
    SELECT (2 - grouping(symbol) - grouping(exchange))::INTEGER AS depth, symbol, exchange,
           avg(size) AS avg_size, avg(price) AS avg_price, avg(price * size) AS avg_dollars
    FROM trades GROUP BY ROLLUP (symbol, exchange) HAVING count(*) > 0"""

TRAILING_VWAP_SQL = """
    SELECT symbol, row_number() OVER last_sells AS sell_no, seq, ts,
           sum(price * size) OVER last_sells / nullif(sum(size) OVER last_sells, 0) AS average_price
    FROM trades WHERE side = 'sell'
    WINDOW last_sells AS (PARTITION BY symbol ORDER BY ts, seq ROWS 99 PRECEDING)"""

CLOSED_BIN_TOTALS_SQL = f"""
    SELECT * FROM (
        SELECT {floor_time("ts", 5)} AS ts_bin, arg_max(ts, seq) AS ts_last, count(*) AS num_ticks,
               sum(size) AS volume,
               (SELECT {floor_time("arg_max(ts, seq)", 5)} FROM trades) AS last_bin
        FROM trades GROUP BY 1)
    WHERE ts_bin < last_bin OR epoch_us(last_bin) < epoch_us({AS_OF}) - 5000000"""

LAST_TRADE_CHANGES_SQL = f"""
    WITH earlier AS (SELECT * FROM trades WHERE ts < {LOOKBACK_START}),
    old_rows AS {last_rows("earlier", "exchange, symbol")},
    new_rows AS {last_rows("trades", "exchange, symbol")}
    SELECT 'added' AS change_type, * FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL
    SELECT 'removed', * FROM (FROM old_rows EXCEPT ALL FROM new_rows)"""
