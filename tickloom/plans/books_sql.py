"""DuckDB SQL reference queries for ``plans.books``."""

from tickloom.plans.shared_sql import (
    CURVE_AMOUNTS,
    MONTH_COLUMN,
    QUOTE_COLUMNS,
    curated,
    fills,
    floor_time,
    last_rows,
    quoted_trades,
    quotes,
    explode_levels,
    with_levels,
)

_SYMBOL_SAMPLES = last_rows(with_levels("books"), "symbol, ts_bin")
_MARKET_SAMPLES = last_rows(with_levels("books"), "exchange, symbol, ts_bin")
_SAMPLE_COLUMNS = "ts, ts_bin, exchange, symbol"

TIME_KEYS = f"""
    SELECT seq, ts, {floor_time("ts", 1)} AS ts_second, {floor_time("ts", 5)} AS ts_bin,
           {floor_time("ts", 60)} AS ts_minute, (epoch(ts_second) % 86400)::INTEGER AS ts_cycle,
           {MONTH_COLUMN}, ts_second + INTERVAL 1 HOUR AS expires_at, epoch_us(ts) * 1000 AS ts_ns
    FROM books"""

SAMPLE_BOOKS = f"""
    SELECT exchange, symbol, {floor_time("ts", 1)} AS ts_bin, seq, ts, bid, ask
    FROM {last_rows("books", f"exchange, symbol, {floor_time('ts', 1)}")}"""

RECENT_BOOK_BINS = f"""
    SELECT {floor_time("ts", 5)} AS ts_bin, count(*) AS cnt, max(ts) AS max_ts,
           last(bid ORDER BY ts, seq) AS bid, last(ask ORDER BY ts, seq) AS ask
    FROM books
    WHERE symbol = 'BTC-USD' AND exchange = 'NORTHPIER'
      AND ts >= TIMESTAMPTZ '2024-02-29 11:59:40+00'
    GROUP BY 1"""

QUOTES_L1 = f"SELECT {_SAMPLE_COLUMNS}, {QUOTE_COLUMNS} FROM {quotes(_SYMBOL_SAMPLES)}"

CONSOLIDATED_QUOTES = f"""
    WITH tops AS {quotes(_MARKET_SAMPLES)},
    candidates AS (
        SELECT moment.symbol, moment.ts_bin, exchange, ts, seq, bid, ask
        FROM (SELECT DISTINCT symbol, ts_bin FROM tops) AS moment JOIN tops
        ON tops.symbol = moment.symbol
        AND epoch(moment.ts_bin) - epoch(tops.ts_bin) BETWEEN 0 AND 59)
    SELECT symbol, ts_bin, count(*)::INTEGER AS num_exchanges, max(q.bid) AS bid,
           first(exchange ORDER BY q.bid DESC, exchange) FILTER (q.bid IS NOT NULL) AS bid_exchange,
           min(q.ask) AS ask,
           first(exchange ORDER BY q.ask, exchange) FILTER (q.ask IS NOT NULL) AS ask_exchange,
           coalesce(max(q.bid) > min(q.ask), false) AS is_crossed
    FROM {last_rows("candidates", "symbol, ts_bin, exchange")} AS q GROUP BY 1, 2"""

LADDER_L2 = f"SELECT {_SAMPLE_COLUMNS}, side, level, price, size FROM {explode_levels(_SYMBOL_SAMPLES, 5)}"

CUMULATIVE_DEPTH = f"""
    SELECT {_SAMPLE_COLUMNS}, side, level, price, size, cum_size, cum_notional
    FROM {explode_levels(_SYMBOL_SAMPLES)}"""

SLIPPAGE_CURVE = f"""
    SELECT {_SAMPLE_COLUMNS}, side, order_size, best_price, fill_price, slippage
    FROM {fills(_SYMBOL_SAMPLES, CURVE_AMOUNTS, 200)}"""

FILL_BY_QUANTITY = f"""
    WITH orders AS (
        SELECT seq, {_SAMPLE_COLUMNS}, bid AS best_bid, bid_size AS best_bid_size,
               unnest([1, 2, 3, 5, 20]) AS base_qty
        FROM {quotes(_SYMBOL_SAMPLES)}),
    filled AS (
        SELECT seq, base_qty,
               sum(price * greatest(0, least(size, base_qty - (cum_size - size)))) / base_qty
                   AS fill_price
        FROM orders JOIN {explode_levels(_SYMBOL_SAMPLES, 5)} USING (seq)
        WHERE side = 'bid' GROUP BY 1, 2 HAVING round(max(cum_size), 8) >= base_qty)
    SELECT * EXCLUDE (seq), (fill_price / best_bid - 1) * 10000 AS slippage
    FROM orders LEFT JOIN filled USING (seq, base_qty)"""

CURATED_BOOKS = curated(_MARKET_SAMPLES)

VENUE_COST_RANKING = f"""
    SELECT symbol, exchange, count(*) AS num_samples, count(spread_100k_bps) AS num_fillable,
           avg(spread_100k_bps) AS avg_cost_bps,
           CASE WHEN num_fillable > 0 THEN row_number() OVER (
               PARTITION BY symbol ORDER BY avg_cost_bps NULLS LAST, exchange)::INTEGER
           END AS cost_rank
    FROM ({CURATED_BOOKS}) GROUP BY 1, 2"""

ASOF_TRADES_QUOTES = quoted_trades("trades", _SYMBOL_SAMPLES)

LOOKUP_JOIN = f"""
    SELECT trade.seq, ts_bin, exchange, symbol, price, quote.ts AS book_ts, bid AS best_bid,
           ask AS best_ask
    FROM (SELECT *, {floor_time("ts", 1)} AS ts_bin FROM trades) AS trade
    LEFT JOIN {quotes(_MARKET_SAMPLES)} AS quote USING (ts_bin, exchange, symbol)"""


def _join_market_quote(trades: str) -> str:
    """Build an as-of join of valid trades to their market's latest two-sided quote.

    ``fresh`` is true if the quote is at most 60 seconds old.
    """
    two_sided_quotes = (
        f"(SELECT * FROM {quotes(with_levels('books'))} WHERE mid IS NOT NULL)"
    )
    return f"""(
        SELECT trade.*, mid, spread_bps, epoch_us(trade.ts) - epoch_us(book.ts) <= 60e6 AS fresh
        FROM {trades} AS trade
        ASOF LEFT JOIN {last_rows(two_sided_quotes, "exchange, symbol, ts")} AS book
        ON trade.symbol = book.symbol AND trade.exchange = book.exchange AND trade.ts >= book.ts
        WHERE side IN ('buy', 'sell') AND price > 0 AND size > 0)"""


EFFECTIVE_SPREAD = f"""
    SELECT symbol, exchange, {floor_time("ts", 3600)} AS ts_hour, count(*) AS num_trades,
           count(*) FILTER (fresh) AS num_matched,
           round(sum(if(side = 'buy', 2, -2) * (price - mid) / mid * 10000 * size) FILTER (fresh)
                 / sum(size) FILTER (fresh), 8) AS effective_bps,
           round(sum(spread_bps * size) FILTER (fresh) / sum(size) FILTER (fresh), 8) AS quoted_bps
    FROM {_join_market_quote("trades")} GROUP BY 1, 2, 3"""

TRADE_MARKOUTS = f"""
    WITH later AS (
        SELECT * REPLACE (make_timestamptz(epoch_us(ts) + horizon_us) AS ts)
        FROM (SELECT *, unnest([1, 10, 60]) * 1000000::BIGINT AS horizon_us FROM trades))
    SELECT symbol, exchange, horizon_us, count(*) AS num_trades,
           count(*) FILTER (fresh) AS num_matched,
           round(sum(if(side = 'buy', 1, -1) * (mid - price) / price * 10000 * size) FILTER (fresh)
                 / sum(size) FILTER (fresh), 8) AS markout_bps
    FROM {_join_market_quote("later")} GROUP BY 1, 2, 3"""

ORDER_FLOW_IMBALANCE = f"""
    WITH flows AS (
        SELECT exchange, symbol, ts,
               (bid >= lag(bid) OVER market)::INTEGER * bid_size
               - (bid <= lag(bid) OVER market)::INTEGER * lag(bid_size) OVER market AS to_bid,
               (ask <= lag(ask) OVER market)::INTEGER * ask_size
               - (ask >= lag(ask) OVER market)::INTEGER * lag(ask_size) OVER market AS to_ask
        FROM {quotes(last_rows(with_levels("books"), "seq"))} WHERE mid IS NOT NULL
        WINDOW market AS (PARTITION BY exchange, symbol ORDER BY ts, seq))
    SELECT exchange, symbol, {floor_time("ts", 60)} AS ts_bin, count(*) AS num_updates,
           sum(greatest(to_bid, 0) + greatest(-to_ask, 0)) AS buy_pressure,
           sum(greatest(-to_bid, 0) + greatest(to_ask, 0)) AS sell_pressure,
           (buy_pressure - sell_pressure) / nullif(buy_pressure + sell_pressure, 0) AS imbalance
    FROM flows WHERE to_bid IS NOT NULL GROUP BY 1, 2, 3"""
