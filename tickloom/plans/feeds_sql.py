"""DuckDB SQL reference queries for ``plans.feeds``.

Queries that require a sequence check are validated against a message-by-message replay instead.
"""

from tickloom.plans.shared_sql import (
    EVENT_TIME,
    last_rows,
    number,
    entries_have_fields,
    text,
    with_json_body,
)

_FEED_MESSAGES = f"""(
    SELECT *, {text("type")} AS type, {text("product_id")} AS symbol, {EVENT_TIME} AS ts
    FROM {with_json_body("feed_messages")})"""

_TICKERS = f"""(
    SELECT *, TRY_CAST(body->>'best_bid' AS DOUBLE) AS bid,
           TRY_CAST(body->>'best_ask' AS DOUBLE) AS ask
    FROM {_FEED_MESSAGES} WHERE type = 'ticker' AND bid IS NOT NULL AND ask IS NOT NULL)"""


def _entries(field: str, side_expr: str) -> str:
    return f"""[
        {{'side': {side_expr}, 'price': TRY_CAST(e[-2] AS DOUBLE), 'size': TRY_CAST(e[-1] AS DOUBLE)}}
        FOR e IN TRY_CAST(body->'{field}' AS VARCHAR[][])]"""


_LEVEL_CHANGES = f"""
    listed AS (
        SELECT seq, symbol, type, ts, if(type = 'snapshot',
            {_entries("bids", "'bid'")} || {_entries("asks", "'ask'")},
            {_entries("changes", "if(e[1] = 'buy', 'bid', 'ask')")}) AS changes
        FROM {_FEED_MESSAGES} WHERE type IN ('snapshot', 'l2update') AND symbol IS NOT NULL),
    messages AS (
        SELECT *, max(seq) FILTER (type = 'snapshot') OVER (PARTITION BY symbol ORDER BY seq)
                      AS epoch_no
        FROM listed WHERE {entries_have_fields("changes", "price", "size")}),
    changes AS (
        SELECT * EXCLUDE (changes), generate_subscripts(changes, 1)::INTEGER AS change_no,
               unnest(changes, recursive := true)
        FROM messages WHERE epoch_no IS NOT NULL),
    settings AS (
        SELECT *, lag(size) OVER life AS old_size, lead(seq) OVER life AS next_seq
        FROM changes WHERE size >= 0 OR type = 'snapshot'
        WINDOW life AS (PARTITION BY epoch_no, side, price ORDER BY seq, change_no))"""


def _nested_side(field: str) -> str:
    return f"""[
        {{'price': {number("e->'price'")}, 'qty': {number("e->'qty'")}}}
        FOR e IN TRY_CAST(body->'{field}' AS JSON[])]"""


INSTRUMENT_CATALOG = f"""
    SELECT id AS symbol, id AS product_id, split_part(id, '-', 1) AS base_asset,
           split_part(id, '-', 2) AS quote_asset,
           TRY_CAST(quote_increment AS DECIMAL(28, 10)) AS tick_size, 'spot' AS instrument_type
    FROM {last_rows("products", "id", "entry_no DESC")}
    WHERE len(string_split(id, '-')) = 2 AND base_asset <> '' AND quote_asset <> ''"""

ROUTE_MESSAGES = f"""
    SELECT seq, type AS msg_type, symbol AS product_id, CASE
        WHEN body IS NULL THEN 'unparsable'
        WHEN type = 'ticker' THEN 'ticker'
        WHEN type IN ('match', 'last_match') THEN 'trade'
        WHEN type = 'snapshot' THEN 'l2_snapshot'
        WHEN type = 'l2update' THEN 'l2_update'
        WHEN type IN ('open', 'done', 'change', 'received') THEN 'order'
        WHEN type IS NULL OR type IN ('activate', 'subscriptions') THEN 'ignored'
        ELSE 'unknown' END AS route
    FROM {_FEED_MESSAGES}"""

NORMALIZE_TICKERS = f"""
    SELECT seq, 'NORTHPIER' AS exchange, symbol, bid, ask, ts, receipt_ts
    FROM {_TICKERS} WHERE symbol IN (SELECT id FROM products)"""

SPLIT_NESTED_BOOKS = f"""
    WITH snapshots AS (
        SELECT seq, ts, body->>'symbol' AS symbol, {_nested_side("bids")} AS bids,
               {_nested_side("asks")} AS asks
        FROM {with_json_body("nested_books")}),
    sides AS (
        SELECT seq, ts, symbol, unnest(['bid', 'ask']) AS side, unnest([bids, asks]) AS entries
        FROM snapshots
        WHERE symbol IS NOT NULL AND {entries_have_fields("bids", "price", "qty")}
          AND {entries_have_fields("asks", "price", "qty")})
    SELECT seq, ts, symbol, side, [e.price FOR e IN entries] AS price,
           [e.qty FOR e IN entries] AS qty
    FROM sides"""

REBUILD_L2 = f"""
    WITH {_LEVEL_CHANGES}
    SELECT symbol, side, (row_number() OVER best_first)::INTEGER AS level, price, size
    FROM settings
    WHERE next_seq IS NULL AND size > 0
      AND epoch_no IN (SELECT max(epoch_no) FROM messages GROUP BY symbol)
    WINDOW best_first AS (PARTITION BY symbol, side ORDER BY if(side = 'bid', -price, price))
    QUALIFY level <= 2000"""

L2_DELTAS = f"""
    WITH {_LEVEL_CHANGES}
    SELECT seq, change_no, symbol, ts, side, price, size
    FROM settings WHERE type = 'l2update' AND (size > 0 OR old_size > 0)"""

TICKER_BOOK_CHECK = f"""
    WITH {_LEVEL_CHANGES},
    probes AS (
        SELECT ticker.seq, ticker.symbol, bid, ask, epoch_no
        FROM {_TICKERS} AS ticker ASOF LEFT JOIN messages
        ON ticker.symbol = messages.symbol AND ticker.seq > messages.seq)
    SELECT probes.seq, probes.symbol, bid AS ticker_bid, ask AS ticker_ask,
           max(price) FILTER (side = 'bid') AS book_bid,
           min(price) FILTER (side = 'ask') AS book_ask,
           coalesce(bid = book_bid AND ask = book_ask, false) AS agrees
    FROM probes LEFT JOIN settings
    ON settings.epoch_no = probes.epoch_no AND size > 0 AND settings.seq < probes.seq
    AND (next_seq IS NULL OR next_seq > probes.seq)
    GROUP BY 1, 2, 3, 4"""
