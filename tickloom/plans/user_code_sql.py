"""DuckDB SQL equivalents of the queries in ``plans.user_code``."""

from tickloom.plans.shared_sql import with_levels

_SIDE_SIGN_SQL = "CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 END"

USER_SCALAR_COLUMN_SQL = f"""
    SELECT seq, symbol, side, {_SIDE_SIGN_SQL} * price * size + 0 AS signed_notional FROM trades"""

USER_STRUCT_COLUMN_SQL = f"""
    SELECT seq, symbol, coalesce(len(bids), 0)::INTEGER AS num_levels, bids[1].price AS best_price,
           coalesce([e.price FOR e IN bids[1:5]], []) AS top_prices,
           coalesce(list_sum([e.price * e.size FOR e IN bids]), 0) AS total_notional
    FROM {with_levels("books")}"""

USER_TABLE_ROWS_SQL = f"""
    SELECT seq, exchange, unnest(['base', 'quote']) AS leg,
           unnest(string_split(symbol, '-')) AS asset,
           unnest([size, -size * price]) * {_SIDE_SIGN_SQL} + 0 AS amount
    FROM trades WHERE side IN ('buy', 'sell') AND regexp_full_match(symbol, '[^-]+-[^-]+')"""

PER_SYMBOL_TRANSFORM_SQL = """
    WITH seen AS (
        SELECT DISTINCT symbol, ts, count(*) OVER (PARTITION BY symbol ORDER BY ts) AS n FROM books)
    SELECT trade.symbol, row_number() OVER so_far AS trade_no, seq,
           sum(size) OVER so_far AS cum_volume, coalesce(n, 0) AS books_seen
    FROM trades AS trade ASOF LEFT JOIN seen ON trade.symbol = seen.symbol AND trade.ts >= seen.ts
    WINDOW so_far AS (PARTITION BY trade.symbol ORDER BY trade.ts, seq ROWS UNBOUNDED PRECEDING)"""
