"""DuckDB SQL reference queries for ``plans.ingestion``.

Queries that publish rebuilt books are validated against a message-by-message replay instead.
"""

from tickloom.plans.shared_sql import (
    ALL_TRADES,
    BOOK_MESSAGES,
    EVENT_TIME,
    LIVE_BOOKS,
    LIVE_TRADES,
    MONTH_COLUMN,
    TRADE_COLUMNS,
    floor_time,
    json_bigint,
    last_rows,
    stored_candles,
    with_json_body,
    with_levels,
)

_MATCHES = f"""(
    SELECT seq, 'NORTHPIER' AS exchange, body->>'product_id' AS symbol,
           if((body->>'side') = 'buy', 'sell', 'buy') AS side,
           TRY_CAST(body->>'price' AS DOUBLE) AS price, TRY_CAST(body->>'size' AS DOUBLE) AS size,
           ({json_bigint("body->'trade_id'")})::VARCHAR AS trade_id, {EVENT_TIME} AS ts, receipt_ts
    FROM {with_json_body("feed_messages")}
    WHERE (body->>'type') IN ('match', 'last_match') AND (body->>'side') IS NOT NULL
      AND price IS NOT NULL AND size IS NOT NULL AND trade_id IS NOT NULL
      AND symbol IN (SELECT id FROM products))"""

PUBLISH_TRADE_FEED = f"""
    SELECT * REPLACE (epoch_us(ts) * 1000 AS ts, epoch_us(receipt_ts) * 1000 AS receipt_ts)
    FROM {_MATCHES}"""

REPUBLISH_LATEST_BOOKS = f"""
    SELECT exchange, symbol, epoch_us(ts) * 1000 AS ts_latest, epoch_us(ts_bin) * 1000 AS ts_1sec,
           coalesce(bids, []) AS bid, coalesce(asks, []) AS ask
    FROM {last_rows(with_levels("books"), "exchange, symbol")}"""

INGEST_TRADES = f"SELECT {TRADE_COLUMNS}, ts_ns, {MONTH_COLUMN} FROM {LIVE_TRADES}"

INGEST_BOOKS = f"SELECT seq, exchange, symbol, ts, bid, ask, ts_ns, {MONTH_COLUMN} FROM {LIVE_BOOKS}"

STREAM_CANDLES = stored_candles(LIVE_TRADES)

BACKFILL_CANDLES = stored_candles(ALL_TRADES)

STREAM_SAMPLE_BOOKS = f"""
    SELECT exchange, symbol, {floor_time("ts", 1)} AS ts_bin, seq, ts, bid, ask
    FROM {last_rows(LIVE_BOOKS, f"exchange, symbol, {floor_time('ts', 1)}")}"""

FEED_TO_CANDLES = stored_candles(_MATCHES)

# Expected output of ``publish_in_order``, excluding the implementation-defined partitions and offsets.
RELAYED_MESSAGES = f"""
    SELECT *, row_number() OVER (PARTITION BY topic, exchange, symbol ORDER BY seq) AS message_no
    FROM (SELECT 'trades' AS topic, seq, exchange, symbol, payload FROM {LIVE_TRADES}
          UNION ALL
          SELECT 'orderbooks', seq, exchange, symbol, payload
          FROM {BOOK_MESSAGES} WHERE is_sound)"""
