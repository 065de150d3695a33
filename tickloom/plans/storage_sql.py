"""DuckDB SQL equivalents of the queries in ``plans.storage``."""

from tickloom.plans.shared_sql import BOOK_MESSAGES, TRADE_MESSAGES

_REJECTION_REASON = """CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN body IS NULL THEN 'not_json'
    ELSE 'bad_field' END AS reason"""

EXPIRE_BOOKS = "SELECT * FROM books WHERE ts >= TIMESTAMPTZ '2024-02-29 11:00:01+00'"

COMPACT_TRADE_HISTORY = """
    SELECT *, count(*) OVER trade AS copies FROM trades
    WINDOW trade AS (PARTITION BY exchange, symbol, trade_id, if(trade_id IS NULL, seq, NULL))
    QUALIFY row_number() OVER (trade ORDER BY seq) = 1"""

REJECTED_MESSAGES = f"""
    SELECT 'trades' AS topic, seq, broker_ts, {_REJECTION_REASON}, payload
    FROM {TRADE_MESSAGES} WHERE NOT is_sound
    UNION ALL
    SELECT 'orderbooks', seq, broker_ts, {_REJECTION_REASON}, payload
    FROM {BOOK_MESSAGES} WHERE NOT is_sound"""

REPLACE_SYMBOL_PARTITIONS = """
    WITH newest AS (SELECT * FROM trades ORDER BY seq DESC LIMIT 1000)
    SELECT * FROM newest
    UNION ALL
    SELECT * FROM trades WHERE symbol NOT IN (SELECT symbol FROM newest)"""

FOLLOW_PARTITIONED_FOLDER = "SELECT * FROM trades WHERE symbol = 'BTC-USD'"

LOAD_CHAIN_TRANSACTIONS = """
    SELECT hash, version, size, block_hash, block_number, "index", virtual_size, lock_time,
           input_count, output_count, is_coinbase, output_value, last_modified, fee, input_value
    FROM chain_transactions"""
