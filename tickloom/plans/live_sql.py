"""DuckDB reference SQL for the final state of the views in ``plans.live``."""

from tickloom.plans.feeds_sql import SPLIT_NESTED_BOOKS
from tickloom.plans.shared_sql import (
    ALL_TRADES,
    LIVE_BOOKS,
    LIVE_TRADES,
    LOOKBACK_START,
    QUOTE_COLUMNS,
    TRADE_COLUMNS,
    curated,
    fills,
    floor_time,
    last_rows,
    quoted_trades,
    quotes,
    explode_levels,
    with_levels,
)

_ROLLING_DAY_BOOKS = last_rows(with_levels(LIVE_BOOKS), "symbol, ts_cycle", "seq DESC")
_TRADE_COLUMNS_WITHOUT_ID = "seq, symbol, ts, exchange, side, size, price"
_BIN_TOTALS = f"""(
    SELECT {floor_time("ts", 5)} AS ts_bin, arg_max(ts, seq) AS ts_last, count(*) AS num_ticks,
           sum(size) AS volume
    FROM {LIVE_TRADES} GROUP BY 1)"""
_CLOCK = f"(SELECT epoch({floor_time('max(broker_ts)', 10)}) FROM trade_topic)"

STITCH_HISTORY_LIVE = f"""
    SELECT {TRADE_COLUMNS}, 1::BIGINT AS is_db FROM trades
    WHERE ts >= {LOOKBACK_START} AND coalesce(ts < (SELECT min(ts) FROM {LIVE_TRADES}), true)
    UNION ALL
    SELECT {TRADE_COLUMNS}, 0 FROM {last_rows(LIVE_TRADES, "symbol", "seq DESC", 5000)}"""

LIVE_TICK_COUNTS = f"""
    SELECT symbol, exchange, count(*) AS num_ticks FROM ({STITCH_HISTORY_LIVE}) GROUP BY 1, 2"""

LIVE_LAST_TRADE = f"""
    WITH stitched AS ({STITCH_HISTORY_LIVE})
    FROM {last_rows("stitched", "symbol", "is_db, if(is_db = 1, ts, NULL) DESC, seq DESC")}"""

TRADE_DASHBOARD = f"""
    WITH stitched AS ({STITCH_HISTORY_LIVE})
    SELECT 'last' AS panel, {_TRADE_COLUMNS_WITHOUT_ID} FROM {last_rows("stitched", "symbol")}
    UNION ALL
    SELECT 'filtered', {_TRADE_COLUMNS_WITHOUT_ID} FROM stitched WHERE symbol = 'BTC-USD'
    UNION ALL
    SELECT 'stored', {_TRADE_COLUMNS_WITHOUT_ID} FROM trades
    WHERE symbol = 'BTC-USD' AND ts >= {LOOKBACK_START}"""

LIVE_TRADES_AND_QUOTES = quoted_trades(
    f"(SELECT {_TRADE_COLUMNS_WITHOUT_ID}, is_db FROM ({STITCH_HISTORY_LIVE}))",
    _ROLLING_DAY_BOOKS,
)

STREAM_ASOF_QUOTES = quoted_trades(
    f"(SELECT {_TRADE_COLUMNS_WITHOUT_ID} FROM {LIVE_TRADES})",
    last_rows(with_levels(LIVE_BOOKS), "symbol, ts_bin"),
)

REFRESH_LATEST_TICKS = f"""
    SELECT row_number() OVER (ORDER BY ts, seq) AS row_no, *
    FROM (SELECT * FROM {ALL_TRADES} WHERE symbol = 'BTC-USD'
          ORDER BY ts DESC, seq DESC LIMIT 1000)"""

STREAM_TAIL_BY = f"""
    SELECT {TRADE_COLUMNS},
           row_number() OVER (PARTITION BY symbol, side ORDER BY seq DESC)::INTEGER AS recency
    FROM {LIVE_TRADES} QUALIFY recency <= 30"""

CHANGE_FEED = f"""
    WITH arrivals AS (SELECT *, {floor_time("broker_ts", 1)} AS added FROM {LIVE_TRADES}),
    stays AS (
        SELECT *, (min(added, 5) OVER (
            PARTITION BY symbol ORDER BY seq DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[5] AS removed
        FROM arrivals QUALIFY removed IS NULL OR removed > added)
    SELECT added AS cycle_ts, 'added' AS change_type, seq, symbol, ts, price, size FROM stays
    UNION ALL
    SELECT removed, 'removed', seq, symbol, ts, price, size FROM stays WHERE removed IS NOT NULL"""


def _tail_changelog(table: str, by: str) -> str:
    """Build a changelog subquery for the last five rows per key.

    Cycle numbers are monotonic in the offset, so a row is evicted when the fifth subsequent row
    for its key arrives.
    """
    return f"""(
        SELECT '{table}' AS source, * EXCLUDE (added, removed),
               unnest([added, removed]) AS cycle_no, unnest(['added', 'removed']) AS change_type
        FROM (SELECT *, lead(added, 5) OVER (PARTITION BY {by} ORDER BY seq) AS removed
              FROM (SELECT *, seq // 100000 - (seq % 100000 < 0)::BIGINT AS added FROM {table})
              QUALIFY removed IS DISTINCT FROM added))"""


WATCH_ANY_TABLE = f"""
    FROM ({_tail_changelog("books", "exchange, symbol")}
          UNION ALL BY NAME {_tail_changelog("feed_messages", "NULL")})
    WHERE cycle_no IS NOT NULL"""

SELL_WATCH = f"""
    WITH sells AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS recency
        FROM {LIVE_TRADES} WHERE side = 'sell'),
    counts AS (
        SELECT symbol,
               list({{'exchange': exchange, 'num_ticks': n}} ORDER BY exchange) AS exchange_counts
        FROM (SELECT symbol, exchange, count(*) AS n FROM sells GROUP BY 1, 2) GROUP BY 1)
    SELECT symbol, exchange_counts, max(seq) AS last_seq, arg_max(ts, seq) AS last_ts,
           arg_max(price, seq) AS last_price, arg_max(size, seq) AS last_size,
           max(size) AS max_size, max(price) AS max_price,
           list(size ORDER BY seq) FILTER (recency <= 10) AS last_sizes,
           sum(price * size) FILTER (recency <= 100)
               / nullif(sum(size) FILTER (recency <= 100), 0) AS average_price
    FROM sells JOIN counts USING (symbol) GROUP BY 1, 2"""

SNAPSHOT_LIVE_TABLE = f"""
    WITH live AS {LIVE_TRADES}
    SELECT 'frozen' AS stage, exchange, side, sum(size) AS volume, count(*) AS num_ticks
    FROM live WHERE broker_ts < TIMESTAMPTZ '2024-03-01 00:00:00+00' GROUP BY 2, 3
    UNION ALL
    SELECT 'final', exchange, side, sum(size), count(*) FROM live GROUP BY 2, 3"""

PUBLISH_CLOSED_BINS = f"""
    SELECT * FROM (
        SELECT *, (SELECT {floor_time("arg_max(ts, seq)", 5)} FROM {LIVE_TRADES}) AS last_bin
        FROM {_BIN_TOTALS})
    WHERE ts_bin < last_bin OR epoch(last_bin) < {_CLOCK} - 5"""

STREAM_FINAL_BINS = f"""
    SELECT * FROM {_BIN_TOTALS}
    QUALIFY epoch(ts_bin) + 5 <= {_CLOCK} + 20 OR ts_bin < max(ts_bin) OVER ()"""

LIVE_QUOTES = f"""
    SELECT symbol, ts_cycle, ts, ts_bin, exchange, {QUOTE_COLUMNS} FROM {quotes(_ROLLING_DAY_BOOKS)}"""

LIVE_LADDER = f"""
    SELECT ts, ts_bin, exchange, symbol, side, level, price, size FROM {explode_levels(_ROLLING_DAY_BOOKS, 5)}"""

LIVE_SLIPPAGE_TAIL = f"""
    SELECT ts_bin, exchange, symbol, side, order_size, best_price, fill_price, slippage
    FROM {last_rows(fills(_ROLLING_DAY_BOOKS, "[100000]", 200), "symbol, side", "ts_bin DESC", 30)}"""

LIVE_CURATED_BOOKS = curated(
    last_rows(with_levels(LIVE_BOOKS), "exchange, symbol, ts_cycle", "seq DESC")
)

LATEST_NESTED_LADDER = f"""
    WITH split AS ({SPLIT_NESTED_BOOKS})
    SELECT row_number() OVER (ORDER BY ts, symbol, price DESC, side, qty) AS row_no, *
    FROM (SELECT ts, symbol, side, unnest(price) AS price, unnest(qty) AS qty
          FROM {last_rows("split", "symbol, side", "seq DESC")})"""
