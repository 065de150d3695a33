"""Schema definitions for the stored tables and message logs.

``seq`` is always the arrival order. Event time ``ts`` can be out of order and is not unique, so
chronological ordering uses ``(ts, seq)``.
"""

TIME_ORDER_COLUMNS = ("ts", "seq")
MARKET_KEY_COLUMNS = ("exchange", "symbol")

BOOK_SIDE_TYPE = "array<struct<price: double, size: double>>"

TRADE_COLUMNS = ("seq", "symbol", "ts", "exchange", "side", "size", "price", "trade_id")
TRADES_SCHEMA = (
    "seq bigint, symbol string, ts timestamp, exchange string, side string, size double,"
    " price double, trade_id bigint"
)

BOOK_COLUMNS = ("seq", "exchange", "symbol", "ts", "bid", "ask")
BOOKS_SCHEMA = f"seq bigint, exchange string, symbol string, ts timestamp, bid {BOOK_SIDE_TYPE}, ask {BOOK_SIDE_TYPE}"

TOPIC_SCHEMA = "seq bigint, topic_partition int, broker_ts timestamp, payload string"
REJECTED_SCHEMA = "seq bigint, broker_ts timestamp, reason string, payload string"
FEED_MESSAGES_SCHEMA = "seq bigint, receipt_ts timestamp, payload string"
ORDER_MESSAGES_SCHEMA = (
    "seq bigint, receipt_ts timestamp, snapshot_of string, payload string"
)
NESTED_BOOKS_SCHEMA = "seq bigint, ts timestamp, payload string"
PRODUCTS_SCHEMA = "entry_no bigint, id string, quote_increment string, status string"
STOCK_FILES_SCHEMA = "file_id bigint, content string"

CHAIN_TRANSACTIONS_SCHEMA = (
    "hash string, version bigint, size bigint, block_hash string, block_number bigint,"
    " index bigint, virtual_size bigint, lock_time bigint, input_count bigint,"
    " output_count bigint, is_coinbase boolean, output_value double, last_modified timestamp,"
    " fee double, input_value double"
)
